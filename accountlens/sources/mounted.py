"""Write many small text files to a local or mounted folder directly from Spark tasks.

Without its native library, Hadoop spawns a ``chmod`` process for every folder, file and checksum file it creates
there, and the driver then moves each folder into place. For small files this overhead far exceeds the write time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from accountlens.functions.text import column_named

# Spark and Hive conventions for encoding values in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_partitioned_lines(
    df: DataFrame, keys: Sequence[str], line: Column, folder: str, suffix: str
) -> None:
    """Write each non-null ``line`` to its task's part file, using the same directory layout as ``partitionBy``.

    Rows must be sorted by ``keys`` within each task, and ``folder`` must be new. Files are renamed into place once
    complete, and a retried task reuses the same final names, so retries do not duplicate lines.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        file_name = f"part-{task.partitionId():05d}{suffix}"
        records = (
            record
            for batch in batches
            for record in zip(*(column.to_pylist() for column in batch.columns))
        )
        for key_values, group_records in groupby(records, lambda record: record[:-1]):
            partition_dir = Path(folder, *map(_format_partition_dir, keys, key_values))
            partition_dir.mkdir(parents=True, exist_ok=True)
            temp_path = partition_dir / f".{file_name}.{task.taskAttemptId()}"
            with temp_path.open("xb") as file:
                file.writelines(
                    record[-1] + b"\n"
                    for record in group_records
                    if record[-1] is not None
                )
            temp_path.replace(partition_dir / file_name)
        yield from ()

    lines_df = df.select(
        *[column_named(key).cast("string") for key in keys],
        line.cast("binary").alias("_line"),
    )
    lines_df.mapInArrow(write_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()


def _format_partition_dir(key: str, value: str | None) -> str:
    return "=".join(
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
        for text in (key, value or _HIVE_DEFAULT_PARTITION)
    )

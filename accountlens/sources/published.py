"""Publish results to an output folder and read them back.

Each result is stored in a subfolder named after it. Republishing adds a new version (see ``versions.py``), which
replaces the previous one for all readers as soon as the write completes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    concat,
    lit,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from accountlens.functions.money import TOTAL_TYPE
from accountlens.functions.text import column_named
from accountlens.operators.joins import lookup_join
from accountlens.session import get_parallelism
from accountlens.sources import filesystem
from accountlens.sources.csv_export import scan_csv
from accountlens.sources.datasets import SOURCE_ROW
from accountlens.sources.markers import MISSING_VALUE_MARKERS
from accountlens.sources.mounted import write_partitioned_lines
from accountlens.sources.versions import list_live_versions, next_version

# Array columns holding the names and values of a result's group-specific columns.
EXTRA_NAMES = "extra_names"
EXTRA_VALUES = "extra_values"

# Data types of the non-string output columns.
RESULT_TYPES = {
    "signup_date": "timestamp_ntz",
    "order_count": "bigint",
    "total_net_revenue": TOTAL_TYPE,
    "average_order_value": "double",
    "last_order_date": "timestamp_ntz",
    "ticket_count": "bigint",
    "avg_resolution_days": "double",
    "avg_satisfaction_score": "double",
    "risk_flag": "boolean",
    "customers": "bigint",
    "orders": "bigint",
    "count": "bigint",
    "value": "double",
}

# Standard UTF-8 CSV that preserves every character: quotes are escaped by doubling and whitespace is not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_csv(
    frame: DataFrame,
    folder: str,
    name: str,
    order_by: Sequence[Column | str] = (),
    one_file: bool = False,
) -> None:
    """Publish a new version of a result as CSV using :func:`write_csv_parts`."""
    with next_version(frame.sparkSession, folder, name) as path:
        write_csv_parts(frame, path, order_by, one_file)


def write_csv_parts(
    frame: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    one_file: bool = False,
) -> None:
    """Write CSV part files with headers to a new folder, dropping ``source_row``. Empty input writes only a header.

    Reading the part files in name order gives rows sorted by ``order_by``. Set ``one_file`` to write a result with a
    fixed row count as a single file.
    """
    if one_file:
        frame = frame.repartition(1)
    elif order_by:
        frame = frame.repartitionByRange(*order_by)
    if order_by:
        frame = frame.sortWithinPartitions(*order_by)
    string_df = frame.select(
        *[
            column_named(column).cast("string")
            for column in frame.drop(SOURCE_ROW).columns
        ]
    )
    string_df.write.csv(path, **_CSV_OPTIONS)


def write_csv_per_group(
    frame: DataFrame,
    groups: DataFrame,
    folder: str,
    name: str,
    order_by: Sequence[Column | str],
) -> None:
    """Publish a result as CSV with one subfolder for each of the ``groups``. Empty groups get a header-only file.

    ``groups`` contains the group key columns and, optionally, ``extra_names`` for group-specific columns, in which case
    each row of ``frame`` supplies the ``extra_values``. Spark's CSV writer supports only one header and skips empty
    groups, so headers are written as ordinary records, with one write per distinct column count. For local or mounted
    folders, tasks produce the same files with :func:`write_partitioned_lines`, which is much faster.
    """
    keys = groups.drop(EXTRA_NAMES).columns
    columns = frame.drop(*keys, SOURCE_ROW, EXTRA_NAMES, EXTRA_VALUES).columns
    names, values, column_counts = (
        lit(columns),
        array(*[column_named(column).cast("string") for column in columns]),
        [],
    )
    if EXTRA_NAMES in groups.columns:
        names, values = concat(names, EXTRA_NAMES), concat(values, EXTRA_VALUES)
        column_counts = sorted(
            column_count
            for (column_count,) in groups.select(array_size(names)).distinct().collect()
        )
    headers_df = groups.select(*keys, names.alias("_header"))
    records_df = frame.select(
        *keys, struct(*order_by).alias("_order"), values.alias("_values")
    )
    empty_groups_df = groups.select(*keys).join(
        frame.select(*keys).distinct(), keys, "left_anti"
    )
    records_df = records_df.unionByName(empty_groups_df, allowMissingColumns=True)
    column_counts = column_counts or [len(columns)]

    with next_version(frame.sparkSession, folder, name) as path:
        local_path = filesystem.mounted_path(frame.sparkSession, path)
        for column_count in column_counts:
            with_headers_df = lookup_join(
                records_df,
                headers_df.filter(array_size("_header") == column_count),
                keys,
                "inner",
            )
            lines_df, options = _build_part_lines(
                with_headers_df, keys, column_count
            ), {**_CSV_OPTIONS, "header": False}
            if local_path:
                line = to_csv(
                    struct(*map(column_named, lines_df.drop(*keys).columns)), options
                )
                write_partitioned_lines(
                    lines_df, keys, line, local_path, f"-{column_count}.csv"
                )
            else:
                lines_df.write.partitionBy(*keys).options(
                    **options, **{_SUCCESS_MARKER_SETTING: False}
                ).csv(path, mode="append")
        filesystem.mark_complete(frame.sparkSession, path)


def write_table(
    frame: DataFrame, folder: str, name: str, replace_by: str | None = None
) -> DataFrame:
    """Publish a result as Parquet and return a DataFrame that reads the published table.

    If ``replace_by`` is passed on every write, the table is partitioned by that column and only the partitions present
    in ``frame`` are replaced.
    """
    spark = frame.sparkSession
    with next_version(spark, folder, name, is_patch=replace_by is not None) as path:
        frame.write.parquet(path, partitionBy=replace_by)
    published_df = read_table(spark, folder, name, frame.schema)
    return (
        frame.limit(0)
        if published_df is None
        else published_df.select(*map(column_named, frame.columns))
    )


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame | None:
    """Read a published Parquet result. Return None if it is missing or is a partitioned table with no partitions."""
    version_dfs = [
        spark.read.load(paths, "parquet", schema, basePath=version_path)
        for version_path, paths in list_live_versions(spark, folder, name).items()
    ]
    return reduce(DataFrame.unionByName, version_dfs) if version_dfs else None


def read_output(
    spark: SparkSession,
    folder: str,
    name: str,
    markers: Sequence[str] = MISSING_VALUE_MARKERS,
) -> DataFrame | None:
    """Read a published CSV result with its types restored and row order in ``source_row``. Return None if missing."""
    if not (path := next(iter(list_live_versions(spark, folder, name)), None)):
        return None
    raw_df = scan_csv(spark, path, markers)
    columns_to_cast = [column for column in raw_df.columns if column in RESULT_TYPES]
    return raw_df.withColumns(
        {column: col(column).cast(RESULT_TYPES[column]) for column in columns_to_cast}
    )


def _build_part_lines(
    with_headers_df: DataFrame, keys: Sequence[str], column_count: int
) -> DataFrame:
    """Sort the records and insert a header row before each group's first record in every Spark partition."""
    # Writing many subfolders is slow regardless of data size, so keep small partitions from being coalesced.
    num_partitions = get_parallelism(with_headers_df.sparkSession)
    partitioned_df = with_headers_df.repartitionByRange(
        num_partitions, *keys, "_order"
    ).withColumn("_part", spark_partition_id())
    is_first_in_file = (
        row_number().over(Window.partitionBy("_part", *keys).orderBy("_order")) == 1
    )
    return (
        partitioned_df.repartitionById(num_partitions, "_part")
        .withColumn("_header", when(is_first_in_file, col("_header")))
        .select(
            *keys,
            "_order",
            posexplode(array_compact(array("_header", "_values"))).alias(
                "_turn", "_fields"
            ),
        )
        .sortWithinPartitions(*keys, "_order", "_turn")
        .select(*keys, *[col("_fields")[index] for index in range(column_count)])
    )

"""Read landing folders as streams and dispatch their micro-batches to job handlers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from accountlens.sources import filesystem
from accountlens.sources.stored import StoredTable
from accountlens.workspace import materialize, passing_step

BatchHandler = Callable[[DataFrame, int], None]
BatchTransform = Callable[[DataFrame], DataFrame]


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest first, with an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def unchanged(batch: DataFrame) -> DataFrame:
    """Return the batch as is, for streams that need no transform."""
    return batch


def process_batches(
    stream: DataFrame,
    transform: BatchTransform,
    handler: BatchHandler,
    output_table: StoredTable,
    every: str | None,
) -> StreamingQuery:
    """Apply ``transform`` to each batch, then call ``handler`` with the result and batch id to update ``output_table``.

    The transformed batch is materialized once and can be read repeatedly. It is bound to the caller's session,
    because Spark disables adaptive query execution, and with it skew handling, in the stream's own session.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with passing_step(spark):
            handler(materialize(transform(batch), reader=spark), batch_id)

    return _start_query(stream, process_batch, output_table, every)


def _start_query(
    stream: DataFrame,
    handler: BatchHandler,
    output_table: StoredTable,
    every: str | None,
) -> StreamingQuery:
    checkpoint_path = filesystem.join(
        output_table.folder, f"{output_table.name}_checkpoint"
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(handler)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()

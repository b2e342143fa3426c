"""Build ``source_row``, a struct that sorts in source order, for exports that lack the column.

The struct has the same fields for every format, so deliveries of one source can mix formats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from accountlens.operators.joins import lookup_join
from accountlens.sources.datasets import SOURCE_ROW
from accountlens.workspace import materialize


def position(file: Column, line: Column) -> Column:
    """Build a sortable position struct from a ``file`` and a ``line`` or row number."""
    return struct(file.alias("file"), line.cast("bigint").alias("line"))


def with_delivery_position(df: DataFrame, delivery_number: int) -> DataFrame:
    """Add ``delivery_number`` to ``source_row`` so rows sort after earlier deliveries, even if file names repeat.

    Line numbers are relative to each file's first record, so rereading a delivery gives the same positions.
    A ``source_row`` supplied by the export is assumed to be ordered across deliveries and is left unchanged.
    """
    if SOURCE_ROW not in df.columns or not isinstance(
        df.schema[SOURCE_ROW].dataType, StructType
    ):
        return df
    file = col(SOURCE_ROW)["file"]
    line = col(SOURCE_ROW)["line"]
    first_lines_df = materialize(
        df.groupBy(file.alias("_file")).agg(F.min(line).alias("_first_line"))
    )
    source_row = struct(
        lit(delivery_number).alias("delivery"),
        file.alias("file"),
        (line - col("_first_line")).alias("line"),
    )
    positioned_df = lookup_join(
        df.withColumn("_file", file), first_lines_df, ["_file"]
    ).withColumn(SOURCE_ROW, source_row)
    return positioned_df.drop("_file", "_first_line")

"""Read a large CSV export (a single file or a folder of part files) while tracking record order."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from accountlens.errors import UnreadableSourceError, reported_as
from accountlens.functions.text import column_named
from accountlens.operators.sequences import scan_in_order
from accountlens.sources import filesystem
from accountlens.sources.csv_lines import SURPLUS, field_names, read_records
from accountlens.sources.datasets import SOURCE_ROW, make_column_names_unique
from accountlens.sources.markers import MISSING_VALUE_MARKERS, null_if_marker
from accountlens.sources.positions import position
from accountlens.workspace import materialize

# Quotes are escaped by doubling; backslashes are literal. nullValue is a Unicode noncharacter, so markers control nulls.
_DIALECT = {"escape": '"', "nullValue": "\ufffe"}


def load_csv(
    spark: SparkSession, path: str, markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> DataFrame:
    """Validate and parse an export once, returning a ``source_row`` sort key followed by its columns as strings.

    All files use the same reader, with parallelism that scales with file size. Missing-value markers and missing
    trailing fields become null. Raises ``UnreadableSourceError`` if the header is missing or differs between part
    files, the text is not UTF-8, a quote is never closed, or a record has too many fields.
    """
    header = _read_header(spark, path)
    values = [col(name) for name in field_names(len(header))]
    is_mismatched_header = col("is_header") & (
        array(*[coalesce(value, lit("")) for value in values]) != lit(header)
    )
    with reported_as(UnreadableSourceError, f"Cannot read {path}"):
        records = read_records(spark, path, len(header))
        invalid_records = records.filter(
            col(SURPLUS).isNotNull() | is_mismatched_header
        ).select("position.*", "is_header")
        if first_invalid := invalid_records.orderBy("file", "line").first():
            reason = (
                "another header"
                if first_invalid.is_header
                else "more fields than the header"
            )
            raise UnreadableSourceError(
                f"Line {first_invalid.line} of {first_invalid.file} at {path} has {reason}"
            )
    columns = [
        null_if_marker(value, markers).alias(name)
        for value, name in zip(values, make_column_names_unique(header))
    ]
    data_columns = [
        column for column, name in zip(columns, header) if name != SOURCE_ROW
    ]
    return records.filter(~col("is_header")).select(
        col("position").alias(SOURCE_ROW), *data_columns
    )


def scan_csv(
    spark: SparkSession, path: str, markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> DataFrame:
    """Read like :func:`load_csv`, but lazily and without validation, for Spark's own well-formed, task-sized parts.

    ``source_row`` is safe as a sort key but not as a join key, because its values may change between evaluations.
    """
    header = _read_header(spark, path)
    column_names = make_column_names_unique(header)
    reader = spark.read.options(
        **_DIALECT, header=True, multiLine=True, enforceSchema=column_names != header
    )
    return reader.csv(
        str(path),
        StructType([StructField(name, StringType()) for name in column_names]),
    ).select(
        position(col("_metadata.file_name"), monotonically_increasing_id()).alias(
            SOURCE_ROW
        ),
        *[
            null_if_marker(column_named(name), markers).alias(name)
            for name in column_names
            if name != SOURCE_ROW
        ],
    )


def with_record_numbers(df: DataFrame, output_column: str = "position") -> DataFrame:
    """Replace a scan's ``source_row`` with a 1-based record number as the first column."""
    records = materialize(df).withColumn("_one", lit(1))
    numbered_records = scan_in_order(
        records, [], [SOURCE_ROW], sums={output_column: "_one"}
    )
    return numbered_records.select(
        output_column, *map(column_named, df.drop(SOURCE_ROW).columns)
    )


def _read_header(spark: SparkSession, path: str) -> list[str]:
    header = None
    if first_file := next(
        (file for file in filesystem.iter_entries(spark, path) if file.size), None
    ):
        with filesystem.open_lines(spark, first_file.path) as lines:
            try:
                header = next(
                    filter(
                        None,
                        csv.reader(
                            line.removeprefix("\ufeff") + "\n" for line in lines
                        ),
                    ),
                    None,
                )
            except csv.Error as error:
                raise UnreadableSourceError(
                    f"Cannot read the header of {path}: {error}"
                ) from error
    if not header:
        raise UnreadableSourceError(f"{path} has no header")
    return header

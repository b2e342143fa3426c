"""Read a large export split across multiple workbooks, each with its own header row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    posexplode_outer,
    struct,
    when,
)

from accountlens.errors import MissingSourceError, UnreadableSourceError
from accountlens.sources.datasets import (
    DATASETS,
    SOURCE_ROW,
    Sources,
    make_column_names_unique,
)
from accountlens.sources.decoding import (
    blocks_to_table,
    decode_files,
    get_file_outcomes,
    scan_files,
)
from accountlens.sources.deliveries import decode_all
from accountlens.sources.markers import MISSING_VALUE_MARKERS
from accountlens.sources.positions import position
from accountlens.workspace import materialize

# Column limit of a sheet. Workbooks with more distinct columns in total cannot belong to a single table.
_MAX_COLUMNS = 16_384


def scan_xlsx(
    spark: SparkSession, path: str, markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> DataFrame:
    """Read the first sheet of a workbook, or of every workbook in a folder, as ``source_row`` plus string columns.

    Workbooks are decoded in parallel and their columns are matched by name. An unreadable workbook raises an error,
    and files without the ``.xlsx`` extension are ignored.
    """
    blocks_df = materialize(decode_files(_filter_workbooks(scan_files(spark, path))))
    return _blocks_to_export(
        blocks_df, path, concat_ws("/", "folder_id", "file_name"), (), markers
    )


def load_sources_from_workbooks(files_df: DataFrame) -> Sources:
    """Load the three exports from a DataFrame of files, where ``folder_id`` identifies each file's export.

    Source order is by file name, ``file_id``, then sheet row. Each export has all its expected columns (null where a
    workbook lacks one), followed by any extra columns. Raise if an export has no workbook or an unreadable one.
    """
    stems = [dataset.stem for dataset in DATASETS]
    blocks_df = materialize(
        decode_all(_filter_workbooks(files_df).filter(col("folder_id").isin(stems)))
    )
    file_key = struct("file_name", "file_id")
    exports = []
    for dataset in DATASETS:
        export_df = _blocks_to_export(
            blocks_df.filter(col("folder_id") == dataset.stem),
            dataset.stem,
            file_key,
            dataset.columns,
        )
        exports.append(export_df if dataset.ordered else export_df.drop(SOURCE_ROW))
    return Sources(*exports)


def _filter_workbooks(files_df: DataFrame) -> DataFrame:
    return files_df.filter(col("file_name").endswith(".xlsx"))


def _blocks_to_export(
    blocks_df: DataFrame,
    location: str,
    file_key: Column,
    expected_columns: Sequence[str],
    markers: Sequence[str] = MISSING_VALUE_MARKERS,
) -> DataFrame:
    file_error = when(col("problem").isNotNull(), struct("file_name", "problem"))
    header_fields = (
        get_file_outcomes(blocks_df)
        .select(
            file_error.alias("broken"),
            posexplode_outer("header").alias("place", "name"),
        )
        .groupBy("name")
        .agg(F.min("place").alias("place"), F.min("broken").alias("broken"))
        .orderBy(asc_nulls_last("broken"), "place", "name")
        .take(_MAX_COLUMNS + 1)
    )
    if not header_fields:
        raise MissingSourceError(f"There is no workbook in {location}")
    if first_error := header_fields[0].broken:
        raise UnreadableSourceError(
            f"Cannot read {first_error.file_name} at {location}: {first_error.problem}"
        )
    if len(header_fields) > _MAX_COLUMNS:
        raise UnreadableSourceError(
            f"The workbooks in {location} have more than {_MAX_COLUMNS} different columns"
        )

    column_names = [
        *expected_columns,
        *(
            row.name
            for row in header_fields
            if row.name not in (None, SOURCE_ROW, *expected_columns)
        ),
    ]
    df = blocks_to_table(
        blocks_df.withColumn("_file", file_key), ["_file"], column_names, markers
    )
    df = df.toDF("_file", "_row", *make_column_names_unique(column_names))
    return df.select(position(col("_file"), col("_row")).alias(SOURCE_ROW), "*").drop(
        "_file", "_row"
    )

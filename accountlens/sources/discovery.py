"""Discover exports in a data folder by name and load them in any supported format."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from accountlens.errors import MissingSourceError
from accountlens.session import run_concurrently
from accountlens.sources import filesystem
from accountlens.sources.csv_export import load_csv
from accountlens.sources.datasets import DATASETS, SOURCE_ROW, Dataset, Sources
from accountlens.sources.positions import position
from accountlens.sources.workbook_export import scan_xlsx


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, deriving ``source_row`` from the file path and row index if the column is missing."""
    df = spark.read.parquet(str(path))
    if SOURCE_ROW in df.columns:
        return df
    return df.select(
        position(col("_metadata.file_path"), col("_metadata.row_index")).alias(
            SOURCE_ROW
        ),
        "*",
    )


# In order of preference.
READERS = {".csv": load_csv, ".xlsx": scan_xlsx, ".parquet": scan_parquet}


def resolve_source(
    spark: SparkSession, folder: str, dataset: Dataset, required: bool = True
) -> DataFrame | None:
    """Load a dataset from the first format found in the folder, with no fallback if that file is corrupt.

    If no file exists, raise an error listing every path tried, or return None if the source is not ``required``.
    """
    candidates = {
        filesystem.join(folder, dataset.stem + extension): reader
        for extension, reader in READERS.items()
    }
    for path, reader in candidates.items():
        if filesystem.exists(spark, path):
            source_df = reader(spark, path)
            return source_df if dataset.ordered else source_df.drop(SOURCE_ROW)
    if required:
        raise MissingSourceError(
            f"No {dataset.name} source. Looked for: {', '.join(candidates)}"
        )
    return None


def load_sources(spark: SparkSession, folder: str) -> Sources:
    """Load the raw orders, customers and tickets from a data folder."""
    return Sources(
        *run_concurrently(
            spark,
            *[partial(resolve_source, spark, folder, dataset) for dataset in DATASETS],
        )
    )


def source_summary(sources: Sources) -> DataFrame:
    """Return the ``row_count`` and comma-separated ``column_names`` of each source."""
    summaries = [
        df.agg(count("*").alias("row_count")).select(
            lit(dataset.name).alias("dataset"),
            "row_count",
            lit(",".join(df.drop(SOURCE_ROW).columns)).alias("column_names"),
        )
        for dataset, df in zip(DATASETS, sources)
    ]
    return reduce(DataFrame.unionByName, summaries)

"""Load delivered data folders, one per business, from a single DataFrame of files.

The DataFrame has the columns of :func:`accountlens.sources.decoding.scan_files`. All folders are processed by the
same Spark jobs, and a corrupt or missing file is reported as a status instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from accountlens.session import get_parallelism
from accountlens.sources.datasets import DATASETS, Dataset
from accountlens.sources.decoding import decode_files, get_file_outcomes

# In order of preference.
EXTENSIONS = (".csv", ".xlsx")


def get_accepted_file_names(dataset: Dataset) -> list[str]:
    """Return the file names accepted for a dataset in a delivery folder."""
    return [dataset.stem + extension for extension in EXTENSIONS]


def decode_all(files: DataFrame) -> DataFrame:
    """Decode all ``files`` into blocks, repartitioning first because decoding is CPU-bound."""
    return decode_files(
        files.repartition(get_parallelism(files.sparkSession), "file_id")
    )


def decode_sources(
    files: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Decode the preferred file for each folder and dataset into blocks tagged with their ``dataset``.

    The CSV file takes precedence over the workbook, even if it is unreadable.
    """
    dataset_name = coalesce(
        *[
            when(col("file_name").isin(*get_accepted_file_names(d)), d.name)
            for d in datasets
        ]
    )
    source_files = files.withColumn("dataset", dataset_name).dropna(subset="dataset")
    candidates = source_files.repartition(
        get_parallelism(files.sparkSession), "folder_id", "dataset"
    )
    is_preferred_format = col("file_name").endswith(EXTENSIONS[0])
    is_only_candidate = count("*").over(Window.partitionBy("folder_id", "dataset")) == 1
    return decode_files(
        candidates.withColumn("chosen", is_preferred_format | is_only_candidate)
        .filter("chosen")
        .drop("chosen")
    )


def compute_source_status(files: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the status (``loaded``, ``missing`` or ``unreadable``) and any error for each folder and dataset."""

    def build_expected_source(dataset: Dataset) -> Column:
        missing_message = "found neither " + " nor ".join(
            get_accepted_file_names(dataset)
        )
        return struct(
            lit(dataset.name).alias("dataset"), lit(missing_message).alias("absence")
        )

    expected_sources = (
        files.select("folder_id")
        .distinct()
        .select("*", inline(array(*map(build_expected_source, DATASETS))))
    )
    is_missing = col("file_name").isNull()
    status = (
        when(is_missing, "missing")
        .when(col("problem").isNotNull(), "unreadable")
        .otherwise("loaded")
    )
    return expected_sources.join(
        get_file_outcomes(blocks), ["folder_id", "dataset"], "left"
    ).select(
        "folder_id",
        "dataset",
        "file_name",
        status.alias("status"),
        "row_count",
        "header",
        when(is_missing, col("absence")).otherwise(col("problem")).alias("problem"),
    )

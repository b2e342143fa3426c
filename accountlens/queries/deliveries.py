"""Reports on the delivered folders of CSV files and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountlens.jobs import folders
from accountlens.plans import delivered
from accountlens.queries.warehouse import Warehouse, cast_decimals_to_double
from accountlens.sources.datasets import ORDERS
from accountlens.sources.deliveries import decode_sources
from accountlens.workspace import generate_temp_path


def load_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Report the file and load status for each source in each delivered folder."""
    return folders.inspect_folders(
        Warehouse(spark, folder).files, generate_temp_path(spark, "load_sources")
    )


def read_csv_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all cells from every readable CSV file."""
    return folders.extract_cells(
        Warehouse(spark, folder).files,
        ".csv",
        generate_temp_path(spark, "read_csv_sources"),
    )


def read_xlsx_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all cells from the first sheet of every readable workbook."""
    return folders.extract_cells(
        Warehouse(spark, folder).files,
        ".xlsx",
        generate_temp_path(spark, "read_xlsx_sources"),
    )


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect missing, extra, duplicate and reordered columns in the delivered sources, with file counts."""
    return delivered.detect_schema_drift(decode_sources(Warehouse(spark, folder).files))


def clean_drifting_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each delivered folder's orders, tolerating schema drift."""
    return cast_decimals_to_double(
        delivered.clean_delivered_orders(
            decode_sources(Warehouse(spark, folder).files, [ORDERS])
        )
    )


def batch_run_per_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch job for every delivered folder, and return each folder's outcome."""
    return cast_decimals_to_double(
        folders.run_folders(
            Warehouse(spark, folder).files,
            generate_temp_path(spark, "batch_run_per_folder"),
        )
    )


def folder_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the profile of every delivered folder, including any extra columns in its CRM file."""
    files = Warehouse(spark, folder).files
    return cast_decimals_to_double(
        folders.publish_folder_profiles(
            files, generate_temp_path(spark, "folder_profiles")
        )
    )

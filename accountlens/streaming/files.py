"""Ingest and audit each order file exactly once as it arrives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from accountlens.plans.delivered import DELIVERED_ORDER_COLUMNS, run_file_checks
from accountlens.plans.quality import CHECKS
from accountlens.session import run_concurrently
from accountlens.sources.datasets import ORDERS
from accountlens.sources.decoding import blocks_to_table, get_file_outcomes
from accountlens.sources.deliveries import decode_all, get_accepted_file_names
from accountlens.sources.stored import StoredTable
from accountlens.streaming.runtime import process_batches

_FILE_KEYS = ["file_id", "folder_id"]


def get_landed_orders_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of raw rows from readable files, with their file ID, ``row_no`` and any ``other_fields``."""
    return StoredTable(spark, folder, "landed_orders")


def unreadable_files(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of rejected files, with each file's error in ``problem``."""
    return StoredTable(spark, folder, "unreadable_files")


def file_audits(spark: SparkSession, folder: str) -> StoredTable:
    """Return the audit table: one row per file, with a ``readable`` flag and the quality report's order checks."""
    return StoredTable(spark, folder, "file_audits")


def start_order_files(
    files: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start ingesting order files from a stream of delivered files. An unreadable file does not fail the query."""
    order_files_df = files.filter(
        col("file_name").isin(*get_accepted_file_names(ORDERS))
    )
    audits_table = file_audits(files.sparkSession, folder)
    return process_batches(
        order_files_df, decode_all, partial(_load_batch, folder), audits_table, every
    )


def _load_batch(folder: str, blocks: DataFrame, batch_id: int) -> None:
    spark = blocks.sparkSession
    checks = CHECKS[ORDERS.name]
    orders_df = blocks_to_table(
        blocks, _FILE_KEYS, DELIVERED_ORDER_COLUMNS, rest="other_fields"
    )
    unreadable_df = (
        get_file_outcomes(blocks)
        .dropna(subset="problem")
        .select(*_FILE_KEYS, "file_name", "problem")
    )
    audits_df = run_file_checks(blocks, _FILE_KEYS, checks).select(
        *_FILE_KEYS,
        col("total_rows").isNotNull().alias("readable"),
        *[check.name for check in checks],
    )
    run_concurrently(
        spark,
        lambda: get_landed_orders_table(spark, folder).append(batch_id, orders_df),
        lambda: unreadable_files(spark, folder).append(batch_id, unreadable_df),
        lambda: file_audits(spark, folder).append(batch_id, audits_df),
    )

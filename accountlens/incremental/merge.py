"""Merge overlapping, duplicate or out-of-order batches into stored tables.

Row precedence depends only on ``source_row``, never on arrival order. Merges are therefore idempotent,
and an interrupted merge is resumed by replaying its batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from accountlens.operators.joins import lookup_join, split_by_bloom_filter
from accountlens.plans.cleaning import clean_customers, clean_orders, type_orders
from accountlens.plans.profile import get_current_customers
from accountlens.session import run_concurrently
from accountlens.sources.datasets import CUSTOMERS, ORDERS, SOURCE_ROW
from accountlens.sources.stored import REPLACES, StoredTable
from accountlens.workspace import materialize, passing_step

_CleanFn = Callable[[DataFrame], DataFrame]


def get_orders_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of cleaned orders, with one row per order id."""
    return StoredTable(spark, folder, "orders", ["order_id"], lookup_by="order_id")


def customer_master(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table holding the latest cleaned CRM row for each customer id."""
    return StoredTable(
        spark, folder, "customer_master", ["customer_id"], lookup_by="customer_id"
    )


def get_unidentified_customers_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the quarantine table for raw CRM rows without a customer id."""
    return StoredTable(spark, folder, "unidentified_customers", lookup_by=SOURCE_ROW)


def merge_orders(batch: DataFrame, folder: str) -> None:
    """Clean and merge a batch of raw orders, keeping the row with the lowest ``source_row`` for each order id."""
    ORDERS.check_columns(batch)
    batch = ORDERS.conform(batch)
    _upsert_batch(
        get_orders_table(batch.sparkSession, folder),
        batch,
        type_orders,
        clean_orders,
        later_row_wins=False,
    )


def upsert_customers(batch: DataFrame, folder: str) -> None:
    """Clean and upsert a batch of CRM rows. The latest row for each id overwrites all columns, even with nulls."""
    CUSTOMERS.check_columns(batch)
    spark, batch = batch.sparkSession, CUSTOMERS.conform(batch)
    rows_with_id = batch.dropna(subset="customer_id")
    run_concurrently(
        spark,
        lambda: _upsert_batch(
            customer_master(spark, folder),
            rows_with_id,
            clean_customers,
            _clean_latest_customers,
            later_row_wins=True,
        ),
        lambda: _quarantine_rows(
            get_unidentified_customers_table(spark, folder),
            batch.filter(col("customer_id").isNull()),
        ),
    )


def _clean_latest_customers(customers: DataFrame) -> DataFrame:
    return clean_customers(get_current_customers(customers))


def _upsert_batch(
    table: StoredTable,
    batch: DataFrame,
    clean: _CleanFn,
    deduplicate_and_clean: _CleanFn,
    later_row_wins: bool,
) -> None:
    """Upsert each key's highest-precedence row if it is new or supersedes the stored row.

    Only keys and source positions are read from the table. They identify conflict-free rows and unchanged keys, so
    only the remaining rows need full deduplication. ``deduplicate_and_clean`` keeps one of those rows per key and
    applies the same cleaning that ``clean`` applies to every row.
    """
    batch_id = table.last_batch() + 1
    keys = table.keys
    incoming_pos = col(SOURCE_ROW)
    stored_pos = col("_held_row")
    agg_fn, supersedes = (
        (F.max, incoming_pos > stored_pos)
        if later_row_wins
        else (F.min, incoming_pos < stored_pos)
    )
    should_upsert = stored_pos.isNull() | supersedes
    with passing_step(table.spark):
        incoming = batch.select(*keys, SOURCE_ROW)
        existing = table.lookup(batch_id, incoming, batch.select(*keys).distinct())
        existing = materialize(existing.withColumnRenamed(SOURCE_ROW, "_held_row"))
        key_stats = materialize(
            incoming.unionByName(existing, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                agg_fn(incoming_pos).alias(SOURCE_ROW),
                agg_fn(stored_pos).alias("_held_row"),
                count("*").alias("rivals"),
            )
            .select(*keys, "rivals", should_upsert.alias("changes"))
        )
        conflict_free, possible_conflicts = split_by_bloom_filter(
            batch, key_stats.filter(col("rivals") > 1), keys
        )
        _, candidates = split_by_bloom_filter(
            possible_conflicts, key_stats.filter("changes"), keys
        )
        joined = lookup_join(
            deduplicate_and_clean(candidates), existing, keys, match_nulls=True
        )
        upserts = (
            joined.filter(should_upsert)
            .withColumn(REPLACES, stored_pos.isNotNull())
            .drop("_held_row")
        )
        table.append(
            batch_id,
            upserts.unionByName(clean(conflict_free).withColumn(REPLACES, lit(False))),
        )


def _quarantine_rows(table: StoredTable, df: DataFrame) -> None:
    batch_id = table.last_batch() + 1
    existing = table.lookup(
        batch_id, df.select(SOURCE_ROW), matching=df.select(SOURCE_ROW)
    )
    table.append(batch_id, df.distinct().join(existing, SOURCE_ROW, "left_anti"))

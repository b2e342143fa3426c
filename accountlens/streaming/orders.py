"""Streaming jobs for cleaned orders and daily revenue by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from accountlens.functions.aggregates import total
from accountlens.operators.joins import hint_sort_merge_if_large
from accountlens.plans.cleaning import type_orders
from accountlens.plans.profile import get_current_customers
from accountlens.sources.datasets import SOURCE_ROW
from accountlens.sources.stored import StoredTable
from accountlens.streaming.repeats import deduplicate_batch, get_seen_orders_table
from accountlens.streaming.runtime import process_batches, unchanged
from accountlens.workspace import materialize


def get_emitted_orders_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the append-only table of cleaned orders emitted so far."""
    return StoredTable(spark, folder, "clean_orders")


def start_clean_orders(
    orders: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that cleans orders and appends the first row per order id to :func:`get_emitted_orders_table`."""
    table = get_emitted_orders_table(orders.sparkSession, folder)

    def append_batch(typed_orders: DataFrame, batch_id: int) -> None:
        table.append(
            batch_id,
            deduplicate_batch(typed_orders, batch_id, get_seen_orders_table(table)),
        )

    return process_batches(orders, type_orders, append_batch, table, every)


def daily_region_revenue(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of order counts and net revenue per order day and region."""
    return StoredTable(spark, folder, "daily_region_revenue", ["order_day", "region"])


def start_daily_region_revenue(
    orders: DataFrame, customers: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates :func:`daily_region_revenue`. Late orders count toward their order date.

    The region comes from the customer's latest record in the static ``customers`` table. Orders without a date
    or a region are excluded. Each batch is pre-aggregated per customer before the region join, which a
    stream-static join would not allow, so a skewed customer key does not overload one task.
    """
    table = daily_region_revenue(orders.sparkSession, folder)
    regions = materialize(
        get_current_customers(customers).select("customer_id", "region").dropna()
    )
    regions = hint_sort_merge_if_large(regions, regions.count())

    def upsert_batch(typed_orders: DataFrame, batch_id: int) -> None:
        customer_totals = materialize(
            _aggregate_by_customer_and_day(
                deduplicate_batch(typed_orders, batch_id, get_seen_orders_table(table))
            )
        )
        increments = customer_totals.join(regions, "customer_id").drop("customer_id")
        previous_totals = table.lookup(
            batch_id,
            increments,
            matching=customer_totals.select("order_day").distinct(),
        )
        sums = [F.sum(name).alias(name) for name in ("orders", "net_revenue")]
        table.append(
            batch_id,
            increments.unionByName(previous_totals).groupBy(*table.keys).agg(*sums),
        )

    projected_orders = type_orders(orders).select(
        SOURCE_ROW, "order_id", "customer_id", "order_date", "net_revenue"
    )
    return process_batches(projected_orders, unchanged, upsert_batch, table, every)


def _aggregate_by_customer_and_day(orders: DataFrame) -> DataFrame:
    return (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", col("order_date").cast("date").alias("order_day"))
        .agg(
            count("order_id").alias("orders"), total("net_revenue").alias("net_revenue")
        )
    )

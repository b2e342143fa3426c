"""Emit an alert for the order that first takes a customer's running revenue into a higher value tier."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from accountlens.functions.aggregates import or_zero, total
from accountlens.functions.money import NARROW_TOTAL_TYPE
from accountlens.functions.rules import DEFAULT_RULES, Rules
from accountlens.operators.joins import lookup_join, split_by_bloom_filter
from accountlens.operators.ranking import keep_first
from accountlens.operators.sequences import scan_in_order
from accountlens.plans.cleaning import type_orders
from accountlens.sources.datasets import SOURCE_ROW
from accountlens.sources.stored import StoredTable
from accountlens.streaming.repeats import deduplicate_batch, get_seen_orders_table
from accountlens.streaming.runtime import process_batches, unchanged
from accountlens.workspace import materialize

_ALERT_KEYS = ["customer_id", "value_tier"]


def tier_alerts(spark: SparkSession, folder: str) -> StoredTable:
    """Return the alerts table: one row per customer and tier, with the triggering order and the revenue after it."""
    return StoredTable(spark, folder, "tier_alerts", lookup_by="customer_id")


def start_tier_alerts(
    orders: DataFrame,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each alert to :func:`tier_alerts` in the batch that triggers it.

    An alert fires once per customer and tier, even if the customer drops below the tier and reaches it again.
    """
    alerts = tier_alerts(orders.sparkSession, folder)
    typed_orders_df = type_orders(orders).select(
        SOURCE_ROW, "order_id", "customer_id", "net_revenue"
    )
    return process_batches(
        typed_orders_df, unchanged, partial(_emit_alerts, alerts, rules), alerts, every
    )


def _emit_alerts(
    alerts: StoredTable, rules: Rules, batch: DataFrame, batch_id: int
) -> None:
    """Append a batch's alerts. Orders are sorted and summed once, and only for customers who could reach a new tier."""

    def reaches_tier(revenue: Column) -> Column:
        return revenue >= when(
            col("value_tier") == "High", rules.high_revenue
        ).otherwise(rules.medium_revenue)

    orders_df = deduplicate_batch(
        batch, batch_id, get_seen_orders_table(alerts)
    ).dropna(subset=["customer_id", "net_revenue"])
    reachable_tiers_df = (
        _update_running_revenue(orders_df, batch_id, alerts.folder)
        .withColumn("value_tier", explode(lit(["Medium", "High"])))
        .filter(reaches_tier(col("revenue_before") + col("gain")))
        .select(*_ALERT_KEYS, "revenue_before")
    )
    existing_alerts_df = alerts.lookup(
        batch_id,
        reachable_tiers_df.select(*_ALERT_KEYS),
        matching=reachable_tiers_df.select(*_ALERT_KEYS),
    )
    candidate_customers_df = materialize(
        reachable_tiers_df.join(existing_alerts_df, _ALERT_KEYS, "left_anti")
        .groupBy("customer_id", "revenue_before")
        .agg(collect_list("value_tier").alias("tiers"))
    )
    _, candidate_orders_df = split_by_bloom_filter(
        orders_df, candidate_customers_df, ["customer_id"]
    )
    running_revenue_df = scan_in_order(
        lookup_join(
            candidate_orders_df, candidate_customers_df, ["customer_id"], "inner"
        ),
        ["customer_id"],
        [SOURCE_ROW],
        sums={"added": "net_revenue"},
    ).withColumn(
        "running_revenue", col("revenue_before") + col("added").cast(NARROW_TOTAL_TYPE)
    )
    qualifying_df = running_revenue_df.withColumn(
        "value_tier", explode("tiers")
    ).filter(reaches_tier(col("running_revenue")))
    new_alerts_df = keep_first(
        qualifying_df.select(*_ALERT_KEYS, SOURCE_ROW, "order_id", "running_revenue"),
        _ALERT_KEYS,
        SOURCE_ROW,
    )
    alerts.append(batch_id, new_alerts_df)


def _update_running_revenue(orders: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Upsert the running revenue of each customer in the batch.

    Return the revenue before and after the batch, plus ``gain``, an upper bound on its increase during the batch.
    """
    revenue_table = StoredTable(
        orders.sparkSession,
        folder,
        "customer_standings",
        ["customer_id"],
        lookup_by="customer_id",
    )
    batch_totals_df = orders.groupBy("customer_id").agg(
        F.sum("net_revenue").cast(NARROW_TOTAL_TYPE).alias("revenue"),
        total("net_revenue", where=col("net_revenue") > 0)
        .cast(NARROW_TOTAL_TYPE)
        .alias("gain"),
    )
    previous_df = revenue_table.lookup(
        batch_id,
        batch_totals_df.drop("gain"),
        matching=batch_totals_df.select("customer_id"),
    )
    revenue_before = or_zero("revenue_before")
    updated_df = batch_totals_df.join(
        previous_df.withColumnRenamed("revenue", "revenue_before"),
        "customer_id",
        "left",
    ).withColumns(
        {
            "revenue_before": revenue_before,
            "revenue": (revenue_before + col("revenue")).cast(NARROW_TOTAL_TYPE),
        }
    )
    return revenue_table.append_and_read(batch_id, updated_df)

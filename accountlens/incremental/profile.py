"""Incrementally update the stored customer profile from new orders, customers and tickets.

Two state tables support later increments: the order ids seen so far, and the running sums and counts per
customer id from which means are derived. Earlier raw rows are never reread, and only the profile rows of
customers affected by an increment are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from accountlens.errors import SkippedIncrementError
from accountlens.functions.aggregates import safe_divide
from accountlens.functions.rules import DEFAULT_RULES, Rules
from accountlens.plans.cleaning import clean_customers, clean_tickets, type_orders
from accountlens.plans.profile import flag_risks, join_summary, mean_score, score_parts
from accountlens.sources.datasets import DATASETS, SOURCE_ROW, Sources
from accountlens.sources.positions import with_delivery_position
from accountlens.sources.stored import StoredTable
from accountlens.streaming.repeats import deduplicate_batch
from accountlens.workspace import materialize, passing_step


def get_profile_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the profile table covering all applied increments, with one row per CRM row."""
    return StoredTable(
        spark, folder, "customer_profile", [SOURCE_ROW], lookup_by="customer_id"
    )


def refresh_profile(
    increment: Sources, batch_id: int, folder: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Apply the increment with the given zero-based ``batch_id``. Orders must arrive in ascending ``source_row``.

    The profile is written last, so it never reflects a partial increment. Reapplying an increment completes it
    if it was interrupted, and is otherwise a no-op.
    """
    spark = increment.orders.sparkSession
    profile = get_profile_table(spark, folder)
    expected_id = profile.last_batch() + 1
    if batch_id < expected_id:
        return
    if batch_id > expected_id:
        raise SkippedIncrementError(
            f"Increment {expected_id} has to be applied before increment {batch_id}"
        )
    seen_orders = StoredTable(spark, folder, "counted_orders", lookup_by="order_id")
    totals = StoredTable(
        spark, folder, "customer_totals", ["customer_id"], lookup_by="customer_id"
    )

    increment.check_columns()
    increment = Sources(
        *(
            with_delivery_position(dataset.conform(df), batch_id)
            for dataset, df in zip(DATASETS, increment)
        )
    )
    customers = clean_customers(increment.customers)
    tickets = clean_tickets(increment.tickets)
    with passing_step(spark):
        new_orders = type_orders(
            deduplicate_batch(increment.orders, batch_id, seen_orders)
        )
        deltas = materialize(
            _aggregate_totals(_build_deltas(new_orders, customers, tickets))
        )
        previous_totals = totals.lookup(
            batch_id, deltas, matching=deltas.select("customer_id")
        )
        updated_totals = totals.append_and_read(
            batch_id, _aggregate_totals(deltas.unionByName(previous_totals))
        )

    affected = profile.lookup(
        batch_id, customers, matching=updated_totals.select("customer_id")
    ).unionByName(customers)
    profile.append(
        batch_id,
        flag_risks(
            join_summary(affected, _summarize_totals(updated_totals), rules), rules
        ),
    )


def _build_deltas(
    orders: DataFrame, customers: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return each row's contribution to its customer's totals. CRM rows only trigger a lookup of existing totals."""

    def non_null_indicator(column: str, alias: str) -> Column:
        return col(column).isNotNull().cast("bigint").alias(alias)

    order_deltas = orders.select(
        "customer_id",
        col("order_date").alias("last_order_date"),
        non_null_indicator("order_id", "order_count"),
        col("net_revenue").alias("revenue_sum"),
        non_null_indicator("net_revenue", "revenue_count"),
    )
    ticket_deltas = tickets.select(
        "customer_id",
        non_null_indicator("ticket_id", "ticket_count"),
        col("resolution_days").alias("days_sum"),
        non_null_indicator("resolution_days", "days_count"),
        *[part.alias(name) for name, part in score_parts().items()],
    )
    deltas = order_deltas.unionByName(ticket_deltas, allowMissingColumns=True)
    return deltas.unionByName(
        customers.select("customer_id"), allowMissingColumns=True
    ).dropna(subset="customer_id")


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in totals.columns
        if name.endswith(("_sum", "_count"))
    ]
    return totals.groupBy("customer_id").agg(
        F.max("last_order_date").alias("last_order_date"), *sums
    )


def _summarize_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "customer_id",
        "order_count",
        col("revenue_sum").alias("total_net_revenue"),
        safe_divide("revenue_sum", "revenue_count").alias("average_order_value"),
        "last_order_date",
        "ticket_count",
        safe_divide("days_sum", "days_count").alias("avg_resolution_days"),
        mean_score().alias("avg_satisfaction_score"),
    )

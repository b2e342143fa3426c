"""The customer profile: every CRM row with its revenue, support metrics, value tier and risk flag.

Orders and tickets are each aggregated to one row per customer before any join. Even a heavily skewed customer
therefore yields one partial aggregate per task, and joining orders to tickets never fans out. All functions take
cleaned tables; ``scope`` lists additional grouping and join keys for tables that hold several businesses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from accountlens.functions.aggregates import (
    split_for_exact_sum,
    mean_from_split_sums,
    or_zero,
    safe_divide,
    total,
)
from accountlens.functions.rules import DEFAULT_RULES, Rules, risk_flag, value_tier
from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import keep_last
from accountlens.operators.reshape import apply_where_present, column_or_null
from accountlens.sources.datasets import SOURCE_ROW

# Columns added by the profile. They replace any CRM columns of the same name.
COMPUTED_COLUMNS = (
    "order_count",
    "total_net_revenue",
    "average_order_value",
    "last_order_date",
    "ticket_count",
    "avg_resolution_days",
    "avg_satisfaction_score",
    "value_tier",
    "risk_flag",
)
# Filled with 0 for customers without orders or tickets. The last order date and ticket averages stay null.
ZERO_FILL_COLUMNS = (
    "order_count",
    "total_net_revenue",
    "average_order_value",
    "ticket_count",
)
SCORE_SUM_COLUMNS = ("score_millionths_sum", "score_rest_sum", "score_count")


def get_known_customer_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null customer ids in the CRM."""
    return customers.select("customer_id").dropna().distinct()


def get_current_customers(customers: DataFrame) -> DataFrame:
    """Return the latest CRM row for each non-null customer id."""
    return keep_last(
        customers.dropna(subset="customer_id"), ["customer_id"], SOURCE_ROW
    )


def order_summary(orders: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute order count, revenue, average order value and last order date per buyer, whether in the CRM or not."""
    aggregates = [
        count("order_id").alias("order_count"),
        total("net_revenue").alias("total_net_revenue"),
        safe_divide(F.sum("net_revenue"), count("net_revenue")).alias(
            "average_order_value"
        ),
    ]
    if "order_date" in orders.columns:
        aggregates.append(F.max("order_date").alias("last_order_date"))
    return _aggregate_by_customer(orders, scope, aggregates)


def score_parts() -> dict[str, Column]:
    """Return the per-ticket terms of the three sums used by :func:`mean_score`."""
    score = col("satisfaction_score")
    return dict(
        zip(
            SCORE_SUM_COLUMNS,
            (*split_for_exact_sum(score), score.isNotNull().cast("bigint")),
        )
    )


def score_sums() -> list[Column]:
    """Return the aggregate expressions that sum :func:`score_parts` over tickets."""
    return [F.sum(part).alias(name) for name, part in score_parts().items()]


def mean_score() -> Column:
    """Compute the mean satisfaction score from :func:`score_sums`. The result is independent of summation order."""
    return mean_from_split_sums(*map(col, SCORE_SUM_COLUMNS))


def summarize_tickets(tickets: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute ticket count (including open tickets), average resolution days and average score per customer."""
    aggregates = [
        count("ticket_id").alias("ticket_count"),
        avg("resolution_days").alias("avg_resolution_days"),
        *score_sums(),
    ]
    return (
        _aggregate_by_customer(tickets, scope, aggregates)
        .withColumn("avg_satisfaction_score", mean_score())
        .drop(*SCORE_SUM_COLUMNS)
    )


def fill_zero_metrics(profile: DataFrame) -> DataFrame:
    """Fill null counts and revenue metrics with 0 for customers without activity."""
    return apply_where_present(profile, dict.fromkeys(ZERO_FILL_COLUMNS, or_zero))


def join_summary(
    customers: DataFrame,
    summary: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Left-join the summary metrics onto the customer rows and derive the value tier.

    Rows with a duplicate id each get the full metrics. Metrics for ids missing from the CRM are dropped.
    """
    joined = fill_zero_metrics(
        lookup_join(customers.drop(*COMPUTED_COLUMNS), summary, [*scope, "customer_id"])
    )
    return joined.withColumn("value_tier", value_tier(col("total_net_revenue"), rules))


def flag_risks(profile: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``risk_flag``. If the CRM has no active flag, risk is based on support metrics alone."""
    signals = (
        col("avg_satisfaction_score"),
        col("avg_resolution_days"),
        column_or_null(profile, "active_flag"),
    )
    return profile.withColumn("risk_flag", risk_flag(*signals, rules))


def revenue_profile(
    orders: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the profile without support metrics or the risk flag, for outputs that do not need to read tickets."""
    return join_summary(customers, order_summary(orders), rules)


def customer_profile(
    orders: DataFrame,
    customers: DataFrame,
    tickets: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Enrich each customer row with the order and ticket summaries, ``value_tier`` and ``risk_flag``."""
    summary = order_summary(orders, scope).join(
        summarize_tickets(tickets, scope), [*scope, "customer_id"], "full"
    )
    return flag_risks(join_summary(customers, summary, rules, scope), rules)


def _aggregate_by_customer(
    facts: DataFrame, scope: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    return (
        facts.filter(col("customer_id").isNotNull())
        .groupBy(*scope, "customer_id")
        .agg(*aggregates)
    )

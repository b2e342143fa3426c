"""Summary tables that the batch job publishes alongside the profile.

Their revenue totals differ by design: category revenue covers all cleaned orders, the KPIs cover only customers
in the CRM, and region revenue covers only customers with a region.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, avg, col, count, count_distinct, lit

from accountlens.functions.aggregates import total

# Maps each KPI to its profile column and aggregate function. Both averages are means of
# per-customer means, so every customer row has equal weight.
KPIS: dict[str, tuple[str, Callable[[str], Column]]] = {
    "customers": ("customer_id", count_distinct),
    "total_net_revenue": ("total_net_revenue", total),
    "average_order_value": ("average_order_value", avg),
    "average_satisfaction_score": ("avg_satisfaction_score", avg),
}


class Summaries(NamedTuple):
    """The three summary tables. Field names match the published table names."""

    kpi_summary: DataFrame
    region_revenue: DataFrame
    category_revenue: DataFrame


def build_summaries(profile: DataFrame, orders: DataFrame) -> Summaries:
    """Build all summary tables from a profile and its underlying cleaned orders."""
    return Summaries(
        kpi_summary(profile), region_revenue(profile), category_revenue(orders)
    )


def compute_kpis(
    profile: DataFrame,
    group_keys: Sequence[str] = (),
    more_figures: Sequence[Column] = (),
) -> DataFrame:
    """Compute the KPIs in wide format, one row per group. A KPI defaults to 0 if its source column is missing."""
    kpi_exprs = [
        (agg_func(column) if column in profile.columns else lit(0)).alias(name)
        for name, (column, agg_func) in KPIS.items()
    ]
    return profile.groupBy(*group_keys).agg(*kpi_exprs, *more_figures)


def unpivot_metrics(metrics: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot metric columns into ``metric`` and ``value`` rows."""
    value_cols = [
        col(name).cast("double").alias(name)
        for name in metrics.columns
        if name not in id_cols
    ]
    return metrics.unpivot(list(id_cols), value_cols, "metric", "value")


def kpi_summary(profile: DataFrame) -> DataFrame:
    """Return the four KPIs as ``metric`` and ``value`` rows."""
    return unpivot_metrics(compute_kpis(profile))


def metric_sort_key() -> Column:
    """Return a sort key that orders the rows of :func:`kpi_summary` as in ``KPIS``."""
    return array_position(lit(list(KPIS)), col("metric"))


def region_revenue(profile: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Sum revenue and count profile rows with a customer id, by non-null region."""
    return (
        profile.filter(col("region").isNotNull())
        .groupBy(*group_keys, "region")
        .agg(
            total("total_net_revenue").alias("total_net_revenue"),
            count("customer_id").alias("customers"),
        )
    )


def category_revenue(orders: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Sum revenue and count orders with an order id, by non-null product category."""
    return (
        orders.filter(col("product_category").isNotNull())
        .groupBy(*group_keys, "product_category")
        .agg(
            total("net_revenue").alias("total_net_revenue"),
            count("order_id").alias("orders"),
        )
    )

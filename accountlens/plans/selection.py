"""Dashboard filter selections and the metrics computed for a selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bround, col, count, count_if, lit, row_number, when

from accountlens.functions.aggregates import total
from accountlens.operators.joins import lookup_join
from accountlens.operators.reshape import column_or_null
from accountlens.plans.cleaning import type_orders
from accountlens.plans.profile import get_known_customer_ids
from accountlens.plans.summaries import KPIS, unpivot_metrics, compute_kpis

FILTER_COLUMNS = ("region", "value_tier")


@dataclass(frozen=True)
class Selection:
    """The selected values of each dashboard filter. An empty filter matches all rows."""

    regions: Sequence[str] = ()
    value_tiers: Sequence[str] = ()
    risk_only: bool = False
    segments: Sequence[str] = ()
    industries: Sequence[str] = ()


def filter_values(
    profile: DataFrame, column: str, values: Sequence[str] | None
) -> DataFrame:
    """Keep rows where ``column`` exactly matches one of ``values``; no-op if the values or the column are missing."""
    if not values or column not in profile.columns:
        return profile
    return profile.filter(col(column).isin(*values))


def filter_risk(profile: DataFrame, risk_only: bool) -> DataFrame:
    """Keep only at-risk rows if ``risk_only`` is set and ``risk_flag`` exists; otherwise return all rows."""
    return (
        profile.filter("risk_flag")
        if risk_only and "risk_flag" in profile.columns
        else profile
    )


def select_customers(profile: DataFrame, selection: Selection) -> DataFrame:
    """Return the profile rows that match every filter in the selection."""
    return (
        profile.transform(filter_values, "region", selection.regions)
        .transform(filter_values, "value_tier", selection.value_tiers)
        .transform(filter_values, "segment", selection.segments)
        .transform(filter_values, "industry", selection.industries)
        .transform(filter_risk, selection.risk_only)
    )


def apply_default_filters(profile: DataFrame) -> DataFrame:
    """Apply the dashboard's initial filters, with every option selected.

    Null is not an option, so rows with a null in a filter column are dropped unless that column has no options.
    """
    has_options = profile.agg(
        *[count(column_or_null(profile, name)) > 0 for name in FILTER_COLUMNS]
    ).first()
    return profile.dropna(
        subset=[
            name for name, is_active in zip(FILTER_COLUMNS, has_options) if is_active
        ]
    )


def get_filter_options(
    profile: DataFrame, columns: Sequence[str] = FILTER_COLUMNS
) -> DataFrame:
    """Return the distinct non-null values of each filter, numbered in lexicographic order."""
    value_cols = [column_or_null(profile, name).alias(name) for name in columns]
    options = (
        profile.unpivot([], value_cols, "filter_name", "option_value")
        .dropna()
        .distinct()
    )
    filter_window = Window.partitionBy("filter_name").orderBy("option_value")
    return options.withColumn("position", row_number().over(filter_window))


def filter_orders_by_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Semi-join orders to ``customers`` on customer id, without normalizing the ids on the orders."""
    return lookup_join(
        orders, get_known_customer_ids(customers), ["customer_id"], "left_semi"
    )


def round_metric(metric: Column) -> Column:
    """Round a metric for display to two decimal places, using half-even rounding."""
    return bround(metric, 2)


def compute_filtered_kpis(
    filtered_profile: DataFrame, *extra_metrics: Column
) -> DataFrame:
    """Return the filtered profile's rounded KPIs, plus any extra metrics, as ``metric`` and ``value`` rows."""
    metrics = compute_kpis(filtered_profile, more_figures=extra_metrics)
    return unpivot_metrics(
        metrics.withColumns({name: round_metric(col(name)) for name in KPIS})
    )


def compute_filtered_region_revenue(filtered_profile: DataFrame) -> DataFrame:
    """Sum the filtered profile's revenue by non-null region."""
    return (
        filtered_profile.dropna(subset="region")
        .groupBy("region")
        .agg(total("total_net_revenue").alias("total_net_revenue"))
    )


def compute_filtered_category_revenue(
    orders: DataFrame, filtered_profile: DataFrame
) -> DataFrame:
    """Sum the selected customers' order revenue by product category.

    Orders are not cleaned here. The dashboard passes raw orders, so duplicates are counted and whitespace-padded
    ids do not match; pass cleaned orders for totals that reconcile with the profile.
    """
    return (
        filter_orders_by_customers(
            sum_revenue_by_customer_and_category(orders), filtered_profile
        )
        .groupBy("product_category")
        .agg(total("net_revenue").alias("total_net_revenue"))
    )


def sum_revenue_by_customer_and_category(orders: DataFrame) -> DataFrame:
    """Sum net revenue by untrimmed customer id and category, excluding null keys."""
    keyed_orders = orders.withColumnRenamed("customer_id", "_buyer").dropna(
        subset=["_buyer", "product_category"]
    )
    return (
        type_orders(keyed_orders)
        .groupBy(col("_buyer").alias("customer_id"), "product_category")
        .agg(total("net_revenue").alias("net_revenue"))
    )


def count_risk_rows(filtered_profile: DataFrame) -> DataFrame:
    """Return the number of at-risk rows as ``risk_rows``."""
    return filtered_profile.agg(_risk_row_count())


def compute_dashboard_metrics(
    filtered_profile: DataFrame, orders: DataFrame | None
) -> DataFrame:
    """Return all dashboard metrics as ``panel``, ``label`` and ``value`` rows.

    A panel is omitted if its source or column is missing. The KPIs and the risk count share one aggregation.
    """
    risk_metrics = (
        [_risk_row_count()] if "risk_flag" in filtered_profile.columns else []
    )
    panels = [
        (
            when(col("label").isin(*KPIS), "kpi").otherwise("risk"),
            compute_filtered_kpis(filtered_profile, *risk_metrics),
        )
    ]
    if "region" in filtered_profile.columns:
        panels.append(
            (lit("region"), compute_filtered_region_revenue(filtered_profile))
        )
    if orders is not None and "customer_id" in filtered_profile.columns:
        panels.append(
            (
                lit("category"),
                compute_filtered_category_revenue(orders, filtered_profile),
            )
        )
    panel_dfs = [
        metrics.toDF("label", "value").select(
            panel.alias("panel"), "label", col("value").cast("double")
        )
        for panel, metrics in panels
    ]
    return reduce(DataFrame.unionByName, panel_dfs)


def _risk_row_count() -> Column:
    return count_if("risk_flag").alias("risk_rows")

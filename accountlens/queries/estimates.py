"""Approximate reports that accept a bounded error to greatly reduce shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountlens.plans import estimates
from accountlens.plans.cleaning import type_orders
from accountlens.queries.warehouse import REPORTING_PERIOD, Warehouse


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate, for each day, how many customers ordered in the trailing 30 days. Orders are not deduplicated."""
    return estimates.active_customers(
        type_orders(Warehouse(spark, folder).raw_orders), REPORTING_PERIOD
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value by category."""
    return estimates.estimate_order_value_quantiles(Warehouse(spark, folder).orders)


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: customers with about 1% or more of a category's order rows, including duplicates."""
    return estimates.find_heavy_hitter_customers(
        type_orders(Warehouse(spark, folder).raw_orders)
    )

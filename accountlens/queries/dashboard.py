"""Reports for the dashboard's filters, drill-downs and risk views."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from accountlens.plans import precomputed, risk, selection
from accountlens.queries.warehouse import Warehouse, cast_decimals_to_double
from accountlens.workspace import materialize

SCORE_THRESHOLDS = tuple(map(Decimal, ("2.0", "2.5", "3.0", "3.5", "4.0")))
DAYS_THRESHOLDS = (3, 5, 7, 10, 14)


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the options for the region and value tier filters."""
    return selection.get_filter_options(Warehouse(spark, folder).revenue_profile)


def selection_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the KPIs and risk count for every saved selection."""
    warehouse = Warehouse(spark, folder)
    return cast_decimals_to_double(
        precomputed.selection_kpis(warehouse.profile, warehouse.selections)
    )


def selection_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue by region for every saved selection."""
    warehouse = Warehouse(spark, folder)
    return cast_decimals_to_double(
        precomputed.selection_region_revenue(warehouse.profile, warehouse.selections)
    )


def selection_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue by product category for every saved selection, using raw orders to match the dashboard."""
    warehouse = Warehouse(spark, folder)
    return cast_decimals_to_double(
        precomputed.selection_category_revenue(
            warehouse.profile, warehouse.raw_orders, warehouse.selections
        )
    )


def selected_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw order rows for customers in the High tier."""
    warehouse = Warehouse(spark, folder)
    customers = selection.select_customers(
        warehouse.revenue_profile, selection.Selection(value_tiers=["High"])
    )
    return selection.filter_orders_by_customers(
        warehouse.raw_orders, materialize(customers.select("customer_id"))
    )


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the KPIs for every combination of region, segment, industry and tier."""
    return cast_decimals_to_double(
        precomputed.dashboard_cube(Warehouse(spark, folder).profile)
    )


def risk_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return at-risk customers with the reasons they were flagged."""
    return cast_decimals_to_double(
        risk.risk_customers(Warehouse(spark, folder).profile)
    )


def account_owner_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize customers and at-risk revenue by account owner."""
    return cast_decimals_to_double(
        risk.account_owner_scorecard(Warehouse(spark, folder).profile)
    )


def risk_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute risk exposure under alternative thresholds for satisfaction score and days to resolution."""
    sweep = risk.risk_threshold_sweep(
        Warehouse(spark, folder).profile, SCORE_THRESHOLDS, DAYS_THRESHOLDS
    )
    return cast_decimals_to_double(sweep, keep_exact=("score_below",))


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic stratified sample of 25 profiles per tier and risk group."""
    return cast_decimals_to_double(
        risk.draw_stratified_sample(Warehouse(spark, folder).profile)
    )

"""Revenue and customer lifecycle reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountlens.plans import lifecycle, revenue
from accountlens.queries.warehouse import (
    REPORTING_PERIOD,
    Warehouse,
    cast_decimals_to_double,
)


def top_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by revenue in each region."""
    warehouse = Warehouse(spark, folder)
    return cast_decimals_to_double(
        revenue.top_customers_by_region(warehouse.orders, warehouse.raw_customers)
    )


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by revenue, with their cumulative share and ABC class."""
    warehouse = Warehouse(spark, folder)
    return cast_decimals_to_double(
        revenue.revenue_concentration(warehouse.orders, warehouse.raw_customers)
    )


def monthly_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue per category, with month-over-month and year-over-year comparisons."""
    return cast_decimals_to_double(
        revenue.monthly_category_trend(
            Warehouse(spark, folder).orders, REPORTING_PERIOD
        )
    )


def revenue_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the quarter-over-quarter revenue change by type of customer movement."""
    return cast_decimals_to_double(
        revenue.revenue_movements(Warehouse(spark, folder).orders, REPORTING_PERIOD)
    )


def discount_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sales rep's discounts with the sales channel's baseline."""
    return cast_decimals_to_double(
        revenue.discount_leakage(Warehouse(spark, folder).orders)
    )


def receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each customer's unpaid orders by currency and aging bucket."""
    return cast_decimals_to_double(
        revenue.receivables_aging(Warehouse(spark, folder).orders, REPORTING_PERIOD.end)
    )


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return cast_decimals_to_double(
        lifecycle.rfm_scores(Warehouse(spark, folder).orders, REPORTING_PERIOD)
    )


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return each signup cohort's monthly retention (share of customers who ordered) and revenue."""
    warehouse = Warehouse(spark, folder)
    return cast_decimals_to_double(
        lifecycle.signup_cohort_retention(
            warehouse.orders, warehouse.customers, REPORTING_PERIOD
        )
    )


def trailing_customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return trailing 365-day revenue and value tier for each customer and order date."""
    return cast_decimals_to_double(
        lifecycle.trailing_customer_revenue(Warehouse(spark, folder).orders)
    )


def tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer migration between value tiers from the first year of the reporting period to the second."""
    warehouse = Warehouse(spark, folder)
    year = REPORTING_PERIOD.start.year
    return cast_decimals_to_double(
        lifecycle.tier_migration(
            warehouse.orders, warehouse.raw_customers, year, year + 1
        )
    )


def overdue_reorders(spark: SparkSession, folder: str) -> DataFrame:
    """Find repeat buyers who are well past their usual reorder interval."""
    return lifecycle.overdue_reorders(Warehouse(spark, folder).orders, REPORTING_PERIOD)

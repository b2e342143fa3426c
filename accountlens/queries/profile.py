"""Reports for each pipeline stage, from the raw exports to the customer profile and its summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountlens.jobs.audit import audit_sources
from accountlens.plans import cleaning, profile, summaries
from accountlens.queries.warehouse import Warehouse, cast_decimals_to_double
from accountlens.sources import discovery
from accountlens.workspace import generate_temp_path


def source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and columns of each source that the batch job discovers in the folder."""
    return discovery.source_summary(discovery.load_sources(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the defect counts from ten data quality checks on the raw exports."""
    return audit_sources(
        Warehouse(spark, folder).raw, generate_temp_path(spark, "quality_report")
    )


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed orders with net revenue, deduplicated by keeping the first row per order id."""
    return cast_decimals_to_double(
        cleaning.clean_stored_orders(Warehouse(spark, folder).raw_orders)
    )


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every CRM row with a title-cased name and a parsed signup date."""
    return Warehouse(spark, folder).customers


def clean_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return every support ticket with typed columns and its resolution time in whole days."""
    return Warehouse(spark, folder).tickets


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's order count, revenue, average order value and last order date."""
    return cast_decimals_to_double(
        profile.order_summary(Warehouse(spark, folder).orders)
    )


def ticket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's ticket count, average days to resolution and average satisfaction score."""
    return profile.summarize_tickets(Warehouse(spark, folder).tickets)


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer profile with value metrics and a risk flag, one row per CRM row."""
    return cast_decimals_to_double(Warehouse(spark, folder).profile)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four KPIs."""
    return summaries.kpi_summary(Warehouse(spark, folder).profile)


def region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and customer count by region."""
    return cast_decimals_to_double(
        summaries.region_revenue(Warehouse(spark, folder).revenue_profile)
    )


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and order count by product category."""
    return cast_decimals_to_double(
        summaries.category_revenue(Warehouse(spark, folder).orders)
    )

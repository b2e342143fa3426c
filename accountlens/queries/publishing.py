"""Reports that run a publishing job end to end and return its published output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountlens.functions.dates import shift_months
from accountlens.jobs import backfill, batch, dashboard, quarantine
from accountlens.plans.profile import COMPUTED_COLUMNS
from accountlens.plans.selection import Selection
from accountlens.queries.warehouse import (
    REPORTING_PERIOD,
    Warehouse,
    cast_decimals_to_double,
)
from accountlens.sources.csv_export import with_record_numbers
from accountlens.sources.datasets import CUSTOMERS, SOURCE_ROW
from accountlens.sources.workbook_export import load_sources_from_workbooks
from accountlens.workspace import generate_temp_path

VALUABLE_AT_RISK = Selection(
    regions=("Lakelands", "Amber Coast"), value_tiers=("High", "Medium"), risk_only=True
)


def batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch job and compute control totals from its five published outputs."""
    output_path = generate_temp_path(spark, "batch_run")
    batch.run_batch(spark, folder, output_path)
    return batch.compute_control_totals(batch.read_results(spark, output_path))


def batch_run_from_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch job on multi-workbook exports and return the customer profile in CRM row order."""
    raw_sources = load_sources_from_workbooks(Warehouse(spark, folder).workbooks)
    profile = batch.publish_results(
        raw_sources, generate_temp_path(spark, "batch_run_from_xlsx")
    ).customer_profile
    return cast_decimals_to_double(
        with_record_numbers(
            profile.select(SOURCE_ROW, *CUSTOMERS.columns, *COMPUTED_COLUMNS)
        )
    )


def publish_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the profile as CSV and read it back, with records numbered in file order."""
    output_path = generate_temp_path(spark, "publish_profile")
    dashboard.publish_profile(Warehouse(spark, folder).profile, output_path)
    return cast_decimals_to_double(
        with_record_numbers(dashboard.read_profile(spark, output_path))
    )


def dashboard_page(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the profile and return all metrics shown on the dashboard's initial load."""
    output_path = generate_temp_path(spark, "dashboard_page")
    dashboard.publish_profile(Warehouse(spark, folder).profile, output_path)
    return dashboard.open_dashboard(spark, folder, output_path)


def export_selected_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Export the high- and medium-value at-risk customers in two regions as CSV, and return them."""
    output_path = generate_temp_path(spark, "export_selected_customers")
    return cast_decimals_to_double(
        dashboard.export_selected(
            Warehouse(spark, folder).profile, VALUABLE_AT_RISK, output_path
        )
    )


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid orders and return the rejection reasons for each."""
    warehouse = Warehouse(spark, folder)
    result = quarantine.quarantine_orders(
        warehouse.raw_orders,
        warehouse.raw_customers,
        generate_temp_path(spark, "quarantine"),
    )
    return result.quarantined.select(SOURCE_ROW, "order_id", "reasons")


def profile_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return quarter-end snapshots of each customer's metrics for the reporting period."""
    snapshot_dates = [
        shift_months(REPORTING_PERIOD.start, months)
        for months in range(3, REPORTING_PERIOD.months + 1, 3)
    ]
    return cast_decimals_to_double(
        backfill.backfill_profile(
            Warehouse(spark, folder).cleaned,
            snapshot_dates,
            generate_temp_path(spark, "backfill"),
        )
    )

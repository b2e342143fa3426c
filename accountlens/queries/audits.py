"""Data quality reports on the source exports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from accountlens.functions.parsing import COMMON_DATE_FORMATS
from accountlens.plans import audits, changes, screening
from accountlens.queries.warehouse import Warehouse, cast_decimals_to_double


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records that cleaning excludes, corrects or leaves invalid."""
    return audits.build_cleaning_audit(Warehouse(spark, folder).raw)


def parse_mixed_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each order date with the first matching format, which recovers slash-separated dates."""
    return audits.parse_order_dates(
        Warehouse(spark, folder).raw_orders, COMMON_DATE_FORMATS
    )


def duplicate_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report conflicts between rows with the same order id, and the revenue dropped by keeping only the first."""
    return cast_decimals_to_double(
        audits.duplicate_order_conflicts(Warehouse(spark, folder).raw_orders)
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer ids on orders and tickets that are missing from the CRM, and suggest repairs."""
    return cast_decimals_to_double(
        audits.orphan_references(Warehouse(spark, folder).cleaned)
    )


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile order counts and revenue across pipeline stages to explain why the published totals differ."""
    warehouse = Warehouse(spark, folder)
    return cast_decimals_to_double(
        audits.revenue_reconciliation(warehouse.raw_orders, warehouse.raw_customers)
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw column: nulls, distinct values, padding, length and most frequent value."""
    return audits.profile_text_columns(Warehouse(spark, folder).raw)


def normalize_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Map each category, payment status, currency, region and segment variant to its canonical spelling."""
    warehouse = Warehouse(spark, folder)
    order_mapping = audits.build_canonical_spelling_map(
        warehouse.raw_orders, ["product_category", "payment_status", "currency"]
    )
    return order_mapping.unionByName(
        audits.build_canonical_spelling_map(
            warehouse.raw_customers, ["region", "segment"]
        )
    )


def defect_rates_by_system(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the invalid amount rate by source system and month, and flag anomalous months."""
    return audits.defect_rates_by_system(Warehouse(spark, folder).raw_orders)


def suspected_double_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate orders entered under different ids."""
    return cast_decimals_to_double(
        screening.suspected_double_orders(Warehouse(spark, folder).orders)
    )


def order_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose amount is an outlier for their category."""
    return cast_decimals_to_double(
        screening.order_amount_outliers(Warehouse(spark, folder).orders)
    )


def repaired_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profile after repairing ids, spellings, dates, duplicates and invalid values."""
    return cast_decimals_to_double(Warehouse(spark, folder).repaired_profile)


def repair_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customers whose revenue, tier or risk flag the repairs would change."""
    warehouse = Warehouse(spark, folder)
    affected = changes.with_revenue_change(
        changes.profile_changes(
            warehouse.profile, warehouse.repaired_profile, Decimal(0)
        )
    )
    return cast_decimals_to_double(
        affected.drop("changed_columns", "revenue_before", "revenue_after")
    )


def profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff two published profiles to find customers that were added, removed, or changed in tier, risk or revenue."""
    return changes.profile_changes(*Warehouse(spark, folder).published_profiles)

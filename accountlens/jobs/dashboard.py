"""Dashboard data layer: the published profile, metrics for a filter selection, and the CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountlens.errors import NotPublishedError
from accountlens.plans.selection import (
    Selection,
    compute_dashboard_metrics,
    select_customers,
    apply_default_filters,
)
from accountlens.sources.datasets import ORDERS, SOURCE_ROW
from accountlens.sources.discovery import resolve_source
from accountlens.sources.published import read_output, write_csv
from accountlens.workspace import materialize

PROFILE_NAME = "customer_profile"
EXPORT_NAME = "selected_customers"


def publish_profile(profile: DataFrame, output_folder: str) -> None:
    """Publish only the profile, preserving the row order of the CRM export."""
    write_csv(materialize(profile), output_folder, PROFILE_NAME, [SOURCE_ROW])


def read_profile(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the published profile, raising ``NotPublishedError`` if there is none."""
    profile = read_output(spark, output_folder, PROFILE_NAME)
    if profile is None:
        raise NotPublishedError(
            f"No customer profile is published in {output_folder}. Run the batch job first."
        )
    return profile


def export_selected(
    profile: DataFrame, selection: Selection | None, export_folder: str
) -> DataFrame:
    """Write the selected profile rows as CSV and return them. ``None`` selects every filter option."""
    # The default filters scan the profile twice, so materialize it before filtering rather than after.
    if selection is None:
        selected = apply_default_filters(materialize(profile))
    else:
        selected = materialize(select_customers(profile, selection))
    write_csv(
        selected,
        export_folder,
        EXPORT_NAME,
        [SOURCE_ROW] if SOURCE_ROW in selected.columns else [],
    )
    return selected


def open_dashboard(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    selection: Selection | None = None,
) -> DataFrame:
    """Export the selected rows of the published profile to ``output_folder`` and return their dashboard metrics.

    Revenue by category is computed from the raw orders in ``data_folder`` and is omitted if there are none.
    """
    selected = export_selected(
        read_profile(spark, output_folder), selection, output_folder
    )
    return compute_dashboard_metrics(
        selected, resolve_source(spark, data_folder, ORDERS, required=False)
    )

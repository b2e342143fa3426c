"""Report profile changes between runs to account owners, since every run overwrites the whole profile."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from accountlens.jobs.dashboard import read_profile
from accountlens.plans.changes import (
    REVENUE_TOLERANCE,
    profile_changes,
    with_revenue_change,
)
from accountlens.sources.published import write_csv
from accountlens.workspace import materialize


def compare_runs(
    spark: SparkSession,
    previous_folder: str,
    current_folder: str,
    min_difference: Decimal = REVENUE_TOLERANCE,
) -> DataFrame:
    """Diff the profiles of two runs and publish the result as ``profile_changes`` in ``current_folder``."""
    before = read_profile(spark, previous_folder)
    after = read_profile(spark, current_folder)
    changes = materialize(
        with_revenue_change(profile_changes(before, after, min_difference))
    )
    write_csv(changes, current_folder, "profile_changes", ["customer_id"])
    return changes

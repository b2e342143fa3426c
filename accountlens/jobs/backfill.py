"""Backfill historical snapshots of the profile, which the batch job overwrites on every run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from accountlens.functions.rules import DEFAULT_RULES, Rules
from accountlens.plans.lifecycle import profile_snapshots
from accountlens.sources.datasets import Sources
from accountlens.sources.published import write_table


def backfill_profile(
    cleaned: Sources,
    dates: Sequence[date],
    output_folder: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a snapshot per date to ``profile_snapshots`` and return that table. Other partitions are unchanged."""
    return write_table(
        profile_snapshots(cleaned, dates, rules),
        output_folder,
        "profile_snapshots",
        "as_of",
    )

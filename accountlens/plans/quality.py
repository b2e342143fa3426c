"""The data quality report: defect counts for the raw exports, computed in a single pass per table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count_distinct,
    count_if,
    least,
    lit,
)

from accountlens.functions.money import to_amount
from accountlens.functions.parsing import to_number
from accountlens.functions.rules import is_true
from accountlens.sources.datasets import DATASETS, Sources


class Check(NamedTuple):
    """A data quality check that counts over one raw column, or over whole rows if ``column`` is None."""

    name: str
    column: str | None
    count: Callable[[Column], Column]


def is_invalid_amount(raw_amount: Column) -> Column:
    """Return whether an amount is missing, non-numeric or negative. Zero is valid."""
    return ~is_true(to_amount(raw_amount) >= 0)


def _count_nulls(value: Column) -> Column:
    return count_if(value.isNull())


def _count_duplicates(key: Column) -> Column:
    """Count the rows beyond the first for each key, treating all nulls as one key."""
    return F.count("*") - count_distinct(key) - least(_count_nulls(key), lit(1))


CHECKS = {
    "orders": (
        Check("total_rows", None, F.count),
        Check("duplicate_order_id", "order_id", _count_duplicates),
        Check("missing_customer_id", "customer_id", _count_nulls),
        Check(
            "invalid_order_amounts",
            "order_amount",
            lambda amount: count_if(is_invalid_amount(amount)),
        ),
    ),
    "customers": (
        Check("total_rows", None, F.count),
        Check("duplicate_customer_id", "customer_id", _count_duplicates),
        Check("missing_customer_id", "customer_id", _count_nulls),
    ),
    "tickets": (
        Check("total_rows", None, F.count),
        Check("missing_resolved_date", "resolved_date", _count_nulls),
        Check(
            "invalid_satisfaction_score",
            "satisfaction_score",
            lambda score: _count_nulls(to_number(score)),
        ),
    ),
}


def run_checks(
    raw_df: DataFrame, checks: Sequence[Check], scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``scope`` with a count column per check. A check on a missing column returns 0."""

    def build_count_column(check: Check) -> Column:
        if check.column is None:
            return check.count(lit(1))
        return (
            check.count(col(check.column))
            if check.column in raw_df.columns
            else lit(0).cast("bigint")
        )

    return raw_df.groupBy(*scope).agg(
        *[build_count_column(check).alias(check.name) for check in checks]
    )


def unpivot_checks(
    counts: DataFrame, dataset: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the check columns into rows of ``dataset``, ``check`` and ``count``."""
    check_columns = [name for name in counts.columns if name not in scope]
    return counts.withColumn("dataset", lit(dataset)).unpivot(
        [*scope, "dataset"], check_columns, "check", "count"
    )


def quality_report(raw: Sources, distinct_order_count: int | None = None) -> DataFrame:
    """Run the ten checks on the three raw exports.

    If the number of distinct order ids (null counting as one) is known, pass ``distinct_order_count`` to avoid a shuffle.
    """

    def apply_precomputed_count(check: Check) -> Check:
        is_precomputed = (
            distinct_order_count is not None and check.name == "duplicate_order_id"
        )
        return (
            check._replace(count=lambda _: F.count("*") - distinct_order_count)
            if is_precomputed
            else check
        )

    reports = [
        unpivot_checks(
            run_checks(df, list(map(apply_precomputed_count, CHECKS[dataset.name]))),
            dataset.name,
        )
        for dataset, df in zip(DATASETS, raw)
    ]
    return reduce(DataFrame.unionByName, reports)


def report_sort_key() -> Column:
    """Return a sort key that puts report rows in the order of ``CHECKS``."""
    labels = [
        f"{dataset}.{check.name}"
        for dataset, checks in CHECKS.items()
        for check in checks
    ]
    return array_position(lit(labels), concat_ws(".", "dataset", "check"))

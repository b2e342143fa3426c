"""Exact percentiles that, unlike Spark's ``percentile``, never collect a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from accountlens.operators.sequences import count_below


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, Decimal]
) -> DataFrame:
    """Return one row per group with its non-null count, ``group_rows``, and one percentile column per fraction.

    The percentile is the value at index ``fraction * (n - 1)`` of the sorted values, interpolated linearly between
    adjacent values. Decimal inputs give exact decimal results.
    """
    percentiles = [
        _interpolate(col(value_col), fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return (
        count_below(df, keys, value_col).groupBy(*keys, "group_rows").agg(*percentiles)
    )


def _interpolate(value: Column, fraction: Decimal) -> Column:
    position = (col("group_rows") - 1) * lit(fraction)
    lower = F.max(when(col("rows_below") <= floor(position), value))
    upper = F.max(when(col("rows_below") <= ceil(position), value))
    return lower + (upper - lower) * (position % lit(Decimal(1)))

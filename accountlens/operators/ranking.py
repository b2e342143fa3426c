"""Top-N per group and ordered deduplication.

Spark applies a limit on ``row_number`` both before and after the shuffle, so each input partition shuffles at
most ``limit`` rows per group, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number in ``rank_col``."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order_by``. Null is treated as a regular key.

    Unlike ``dropDuplicates``, this keeps the same row regardless of partitioning.
    """
    return top_per_group(df, keys, [order_by], 1, "_position").drop("_position")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by``."""
    return keep_first(df, keys, desc(order_by))

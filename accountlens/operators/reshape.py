"""Reshaping helpers for optional columns, constant tables and gap filling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from accountlens.functions.text import column_named


def apply_where_present(
    frame: DataFrame, rules: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Replace each named column with the result of its rule, skipping columns missing from ``frame``."""
    existing_cols = set(frame.columns)
    return frame.withColumns(
        {
            name: apply_rule(frame, name, rule)
            for name, rule in rules.items()
            if name in existing_cols
        }
    )


def apply_rule(frame: DataFrame, name: str, rule: Callable[[Column], Column]) -> Column:
    """Apply ``rule`` to the named column, or to a null string literal if the column is missing.

    Building a parsing expression takes hundreds of JVM calls, and every report and batch needs the same ones, so
    the expressions are cached.
    """
    return _build_rule_expr(
        frame.sparkSession.sparkContext, name if name in frame.columns else None, rule
    )


@lru_cache(maxsize=256)
def _build_rule_expr(
    _: SparkContext, name: str | None, rule: Callable[[Column], Column]
) -> Column:
    return rule(col(name) if name else lit(None).cast("string"))


def column_or_null(frame: DataFrame, name: str) -> Column:
    """Return the named column, or a null string literal if it is missing."""
    return col(name) if name in frame.columns else lit(None).cast("string")


def computed_once(frame: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows with the expensive ``columns`` evaluated once, however many later filters use them.

    Predicate pushdown inlines the expression behind every column that a filter references.
    Spark cannot push a filter past the generator that produces the column, so the generator acts as a barrier.
    """
    other_cols = map(column_named, frame.drop(*columns).columns)
    return frame.select(*other_cols, inline(array(struct(*columns)))).select(
        *map(column_named, frame.columns)
    )


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals embedded in the query plan, so that no Python worker is needed."""
    records = array(*[struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows])
    return spark.range(0, 1, numPartitions=1).select(inline(records))


def fill_gaps(
    frame: DataFrame,
    keys: Sequence[str],
    step_col: str,
    first_step: int,
    last_step: int,
) -> DataFrame:
    """Add zero-filled rows so that each group covers every ``step_col`` value from ``first_step`` to ``last_step``.

    ``frame`` must have at most one row per group and step, all within that range, which bounds the group size.
    """
    window = Window.partitionBy(*keys).orderBy(step_col)
    spans = frame.withColumns(
        {
            "_from": when(lag(step_col).over(window).isNull(), first_step).otherwise(
                col(step_col)
            ),
            "_to": coalesce(lead(step_col).over(window) - 1, lit(last_step)),
        }
    )
    filled = spans.withColumn("_step", explode(sequence("_from", "_to")))
    is_original = col("_step") == col(step_col)
    measure_cols = [name for name in frame.columns if name not in (*keys, step_col)]
    return filled.select(
        *keys,
        col("_step").alias(step_col),
        *[
            when(is_original, col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ],
    )

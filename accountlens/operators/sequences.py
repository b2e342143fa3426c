"""Running sums, previous values and as-of joins over groups of any size.

A window processes each group in one task, which fails when a single customer accounts for a third of all rows
or when the whole table is one group. These operators range-partition the rows into slices of about equal size,
so a large group spans many slices. Each slice is scanned independently, and the state from a group's earlier
slices is joined in from a carryover table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    last,
    lead,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from accountlens.functions.aggregates import or_zero
from accountlens.operators.joins import lookup_join
from accountlens.session import get_parallelism
from accountlens.workspace import materialize

_SLICE = "_slice"
_IS_SLICE_START = "_opens_slice"
_IS_SLICE_END = "_closes_slice"
_GLOBAL_KEY = "_whole_table"


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and previous non-null values within each group, in ascending ``order_by`` order.

    ``sums`` maps each output column to the source column of its running sum, which includes the current row and treats
    nulls as 0. ``previous`` maps each output column to the source column whose last non-null value before the current
    row it takes. ``order_by`` must be unique within a group. If ``keys`` is empty, the whole table is one group.
    """
    if not keys:
        with_global_key = df.withColumn(_GLOBAL_KEY, lit(True))
        return scan_in_order(
            with_global_key, [_GLOBAL_KEY], order_by, sums, previous
        ).drop(_GLOBAL_KEY)
    sums, previous = sums or {}, previous or {}

    # The window requires a shuffle on its key. Partition by ID, since hashing would put several slices in one task.
    sliced = (
        df.repartitionByRange(*keys, *order_by)
        .withColumn(_SLICE, spark_partition_id())
        .repartitionById(get_parallelism(df.sparkSession), _SLICE)
    )
    group_window = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
    slice_window = Window.partitionBy(_SLICE).orderBy(*keys, *order_by)
    boundary_flags = {
        _IS_SLICE_START: lag(_SLICE).over(slice_window).isNull(),
        _IS_SLICE_END: lead(_SLICE).over(slice_window).isNull(),
    }
    scanned = materialize(
        sliced.withColumns(boundary_flags).withColumns(
            _build_window_columns(group_window, sums, previous)
        )
    )

    # Safe to broadcast: with one row per slice, its size is bounded by the number of shuffle partitions.
    carryover = broadcast(_compute_slice_carryover(scanned, keys, sums, previous))
    output_cols = {
        **{
            name: _add_preserving_scale(
                name, _carryover_column_name(name), scanned.schema[name].dataType
            )
            for name in sums
        },
        **{name: coalesce(name, _carryover_column_name(name)) for name in previous},
    }
    joined = lookup_join(scanned, carryover, [_SLICE, *keys], match_nulls=True)
    return joined.withColumns(output_cols).drop(
        _SLICE, *boundary_flags, *map(_carryover_column_name, output_cols)
    )


def count_below(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``rows``, ``rows_below`` and total ``group_rows`` for each distinct non-null value in a group."""
    # Also count every row under a null sentinel, which sorts first so the group size can be forward-filled from it.
    is_total = col(value_col).isNull()
    counts = (
        df.dropna(subset=value_col)
        .select(*keys, explode(array(value_col, lit(None))).alias(value_col))
        .groupBy(*keys, value_col)
        .agg(count(value_col).alias("rows"), when(is_total, count("*")).alias("_total"))
    )
    running_counts = scan_in_order(
        counts,
        keys,
        [value_col],
        sums={"rows_below": "rows"},
        previous={"group_rows": "_total"},
    )
    return (
        running_counts.filter(~is_total)
        .withColumn("rows_below", col("rows_below") - col("rows"))
        .drop("_total")
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    moment: str,
    history_moment: str,
    tie_break: str,
) -> DataFrame:
    """Join each row to the latest ``history`` row with the same keys at or before its ``moment`` timestamp.

    Timestamp ties in ``history`` are resolved by the highest ``tie_break``. Rows with no match, a null key or a null
    timestamp are kept, with null history columns. Both sides are unioned into one timeline to avoid a range join.
    """
    payload_cols = [name for name in history.columns if name not in keys]
    history_events = history.dropna(subset=[*keys, history_moment]).select(
        *keys,
        col(history_moment).alias(moment),
        lit(False).alias("_asks"),
        col(tie_break).alias("_tie_break"),
        struct(*payload_cols).alias("_payload"),
    )
    probes = df.select(*keys, moment).dropna().distinct().withColumn("_asks", lit(True))
    timeline = history_events.unionByName(probes, allowMissingColumns=True)
    scanned = scan_in_order(
        timeline,
        keys,
        [moment, "_asks", "_tie_break"],
        previous={"_latest": "_payload"},
    )
    return lookup_join(
        df, scanned.filter("_asks").select(*keys, moment, "_latest.*"), [*keys, moment]
    )


def _build_window_columns(
    window: WindowSpec, sums: Mapping[str, str], previous: Mapping[str, str]
) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: F.sum(source).over(cumulative_window) for name, source in sums.items()
        },
        **{
            name: last(source, ignorenulls=True).over(preceding_window)
            for name, source in previous.items()
        },
    }


def _compute_slice_carryover(
    scanned: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Compute the state carried into each slice's first group. Only a slice's last group can span later slices."""
    state_cols = {name: col(name) for name in sums} | {
        name: coalesce(source, name) for name, source in previous.items()
    }
    is_slice_end = col("_end") == 1
    boundaries = (
        scanned.filter(col(_IS_SLICE_START) | col(_IS_SLICE_END))
        .select(
            "*",
            posexplode(array(_IS_SLICE_START, _IS_SLICE_END)).alias("_end", "_applies"),
        )
        .filter("_applies")
        .select(
            _SLICE,
            "_end",
            *keys,
            *[
                when(is_slice_end, state).alias(name)
                for name, state in state_cols.items()
            ],
        )
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE, "_end")
    carryover_cols = _build_window_columns(
        cross_slice_window,
        {_carryover_column_name(name): name for name in sums},
        {_carryover_column_name(name): name for name in previous},
    )
    return (
        boundaries.withColumns(carryover_cols)
        .filter(~is_slice_end)
        .select(_SLICE, *keys, *carryover_cols)
    )


def _carryover_column_name(name: str) -> str:
    return f"_carried_{name}"


def _add_preserving_scale(left: str, right: str, data_type: DataType) -> Column:
    """Add two columns, capping decimal precision at 37 because full-precision addition would lose a digit of scale."""
    if isinstance(data_type, DecimalType):
        data_type = DecimalType(min(data_type.precision, 37), data_type.scale)
    return or_zero(left).cast(data_type) + or_zero(right).cast(data_type)

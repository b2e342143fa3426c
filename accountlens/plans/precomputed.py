"""Precomputed dashboard metrics for every saved selection or every combination of filters.

The profile is pre-aggregated into cube *cells*, one per combination of filter values, and only the cells are
matched to filter settings, so customer-level work does not grow with the number of settings. Sums are additive
across cells. So are distinct customer counts, except for the few ids whose duplicate CRM rows span several
cells: those ids are retained as ``split_id`` and aggregated with a distinct count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from accountlens.functions.aggregates import safe_divide, total
from accountlens.functions.rules import is_true
from accountlens.operators.joins import lookup_join
from accountlens.plans.selection import sum_revenue_by_customer_and_category

CUBE_COLUMNS = ("region", "segment", "industry", "value_tier")

_SELECTION_COLUMNS = ("region", "value_tier", "risk_flag")
_SELECTED_VALUE_COLUMNS = tuple(f"ticked_{name}" for name in _SELECTION_COLUMNS)


def dashboard_cube(
    profile: DataFrame, dimensions: Sequence[str] = CUBE_COLUMNS
) -> DataFrame:
    """Compute the KPIs and risk count for every grouping set of ``dimensions``.

    ``rolled_up`` has one bit per dimension, most significant first, set when that dimension is not grouped by.
    """
    cube = (
        _aggregate_cube_cells(profile, dimensions)
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *_kpi_aggregates())
    )
    return cube.select(
        "rolled_up", *[name for name in cube.columns if name != "rolled_up"]
    )


def selection_kpis(profile: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the KPIs and risk count for every saved selection, including those that match no rows.

    ``selections`` has ``selection_id``, the arrays ``regions`` and ``value_tiers``, and ``risk_only``.
    """
    matched_cells = _match_selections(
        _aggregate_cube_cells(profile, _SELECTION_COLUMNS), selections
    )
    all_selections = matched_cells.unionByName(
        selections.select("selection_id"), allowMissingColumns=True
    )
    return all_selections.groupBy("selection_id").agg(*_kpi_aggregates())


def selection_region_revenue(profile: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute revenue per saved selection and non-null region."""
    revenue = total("total_net_revenue").alias("total_net_revenue")
    cells = profile.dropna(subset="region").groupBy(*_SELECTION_COLUMNS).agg(revenue)
    return (
        _match_selections(cells, selections)
        .groupBy("selection_id", "region")
        .agg(revenue)
    )


def selection_category_revenue(
    profile: DataFrame, orders: DataFrame, selections: DataFrame
) -> DataFrame:
    """Compute revenue per saved selection and product category, using ``orders`` as is.

    Each order counts once per selection, even if the selection matches several of its customer's rows.
    """
    split_id = when(array_size("cells") > 1, col("customer_id"))
    customer_cells = (
        profile.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(collect_set(struct(*_SELECTION_COLUMNS)).alias("cells"))
        .select("customer_id", split_id.alias("split_id"), inline("cells"))
    )
    cells = (
        sum_revenue_by_customer_and_category(orders)
        .join(customer_cells, "customer_id")
        .groupBy(*_SELECTION_COLUMNS, "split_id", "product_category")
        .agg(F.sum("net_revenue").alias("net_revenue"))
    )
    # Every cell of a split id holds that customer's full revenue, so take just one to avoid double counting.
    deduplicated_revenue = when(
        col("split_id").isNull(), F.sum("net_revenue")
    ).otherwise(F.max("net_revenue"))
    return (
        _match_selections(cells, selections)
        .groupBy("selection_id", "product_category", "split_id")
        .agg(deduplicated_revenue.alias("net_revenue"))
        .groupBy("selection_id", "product_category")
        .agg(total("net_revenue").alias("total_net_revenue"))
    )


def _mark_multi_cell_ids(customer_cells: DataFrame) -> DataFrame:
    """Set ``split_id`` for ids in several cells. Expects one row per id and cell, which bounds the window size."""
    cell_count = count("*").over(Window.partitionBy("customer_id"))
    return customer_cells.withColumn(
        "split_id", when(cell_count > 1, col("customer_id"))
    )


def _aggregate_cube_cells(profile: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    aggregates = {
        "rows": count("*"),
        "revenue": F.sum("total_net_revenue"),
        "order_value_sum": F.sum("average_order_value"),
        "score_sum": F.sum("avg_satisfaction_score"),
        "scored_rows": count("avg_satisfaction_score"),
        "flagged_rows": count_if("risk_flag"),
    }
    customer_cells = profile.groupBy("customer_id", *dimensions).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    single_cell_id_count = count(when(col("split_id").isNull(), col("customer_id")))
    return (
        _mark_multi_cell_ids(customer_cells)
        .groupBy(*dimensions, "split_id")
        .agg(
            single_cell_id_count.alias("whole_ids"),
            *[F.sum(name).alias(name) for name in aggregates],
        )
    )


def _kpi_aggregates() -> list[Column]:
    return [
        (total("whole_ids") + count_distinct("split_id")).alias("customers"),
        total("revenue").alias("total_net_revenue"),
        safe_divide(F.sum("order_value_sum"), F.sum("rows")).alias(
            "average_order_value"
        ),
        safe_divide(F.sum("score_sum"), F.sum("scored_rows")).alias(
            "average_satisfaction_score"
        ),
        total("flagged_rows").alias("risk_rows"),
    ]


def _match_selections(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row per cell and matching selection, using an equi-join.

    Each selection is exploded into its combinations of selected values, with null as a wildcard for an unset filter.
    Each cell is exploded into join keys covering both its own value and null for every filter column.
    """
    selection_keys = (
        selections.withColumn("ticked_region", explode(_selected_values("regions")))
        .withColumn("ticked_value_tier", explode(_selected_values("value_tiers")))
        .withColumn("ticked_risk_flag", when(col("risk_only"), True))
        .select("selection_id", *_SELECTED_VALUE_COLUMNS)
    )
    for name, join_key in zip(_SELECTION_COLUMNS, _SELECTED_VALUE_COLUMNS):
        cells = cells.withColumn(
            join_key, explode(array_distinct(array(col(name), lit(None))))
        )
    return lookup_join(
        cells, selection_keys, _SELECTED_VALUE_COLUMNS, "inner", match_nulls=True
    ).drop(*_SELECTED_VALUE_COLUMNS)


def _selected_values(name: str) -> Column:
    wildcard = array(lit(None).cast("string"))
    return when(
        is_true(array_size(name) > 0), array_distinct(array_compact(name))
    ).otherwise(wildcard)

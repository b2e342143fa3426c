"""Audit and clean delivered files, each of which may have a different schema.

The functions take the file blocks produced by :mod:`accountlens.sources.decoding`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    map_from_arrays,
    nullif,
    sort_array,
    when,
)

from accountlens.functions.aggregates import or_zero
from accountlens.plans.cleaning import clean_orders
from accountlens.plans.quality import Check, run_checks
from accountlens.sources.datasets import DATASETS, ORDERS, Dataset
from accountlens.sources.decoding import blocks_to_table, get_file_outcomes

# Some billing systems add the buyer's name to their export.
DELIVERED_ORDER_COLUMNS = (*ORDERS.columns, "customer_name")


def run_file_checks(
    blocks: DataFrame, keys: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    """Run ``checks`` and return one row per file, identified by ``keys``, with a column per check.

    A check on a column missing from the file returns 0. All checks return null for an unreadable file.
    """
    checked_columns = list(
        dict.fromkeys(check.column for check in checks if check.column)
    )
    counts = run_checks(blocks_to_table(blocks, keys, checked_columns), checks, keys)

    def build_result_column(check: Check) -> Column:
        is_applicable = (
            array_contains("header", check.column) if check.column else lit(True)
        )
        return when(
            col("problem").isNull(), or_zero(when(is_applicable, col(check.name)))
        ).alias(check.name)

    return (
        get_file_outcomes(blocks)
        .join(counts, list(keys), "left")
        .select(*keys, *map(build_result_column, checks))
    )


def clean_delivered_orders(blocks: DataFrame) -> DataFrame:
    """Clean each folder's orders independently. Files without an order id column are not deduplicated."""
    blocks = blocks.withColumn("has_ids", array_position("header", "order_id") > 0)
    orders = blocks_to_table(blocks, ["folder_id", "has_ids"], DELIVERED_ORDER_COLUMNS)
    orders = orders.withColumn("kept_apart", when(~col("has_ids"), col("row_no")))
    cleaned = clean_orders(orders, scope=["folder_id", "kept_apart"], order_by="row_no")
    return cleaned.select(
        "folder_id", "row_no", *ORDERS.columns, "net_revenue", "customer_name"
    )


def compute_folder_status(source_statuses: DataFrame) -> DataFrame:
    """Aggregate source statuses per folder to show whether it can be processed and list every ``problem``.

    In order of precedence, ``status`` is ``missing_source``, ``unreadable_source``, ``missing_column``
    or ``ok``.
    """
    missing = array_except(_column_names_for_dataset(attrgetter("required")), "header")
    has_missing_columns = array_size(missing) > 0
    problem = coalesce(
        "problem",
        when(has_missing_columns, concat(lit("lacks "), array_join(missing, ", "))),
    )
    problems = sort_array(collect_list(concat("dataset", lit(": "), problem)))
    status = (
        when(bool_or(col("status") == "missing"), "missing_source")
        .when(bool_or(col("status") == "unreadable"), "unreadable_source")
        .when(bool_or(has_missing_columns), "missing_column")
        .otherwise("ok")
    )
    return source_statuses.groupBy("folder_id").agg(
        status.alias("status"),
        nullif(array_join(problems, "; "), lit("")).alias("problem"),
    )


def detect_schema_drift(blocks: DataFrame) -> DataFrame:
    """Count the readable files in which each dataset column is ``absent``, ``unknown``, ``repeated`` or ``moved``.

    A column has moved if it is not in its expected position among the known columns present in the file.
    ``stops_run`` is true only for missing required columns. Files with identical headers are evaluated as a group.
    """
    header_groups = (
        get_file_outcomes(blocks)
        .dropna(subset="header")
        .groupBy("dataset", "header")
        .agg(
            count("*").alias("files"),
            F.sum("row_count").alias("row_count"),
            F.min("folder_id").alias("folder_id"),
        )
    )
    header = array_compact("header")
    expected = _column_names_for_dataset(attrgetter("columns"))
    expected_order = array_intersect(expected, header)
    drifted_columns = {
        "absent": array_except(expected, header),
        "unknown": array_except(header, expected),
        "repeated": array_distinct(
            F.filter(header, lambda name, index: array_position(header, name) <= index)
        ),
        "moved": F.filter(
            array_intersect(header, expected),
            lambda name, index: name != expected_order[index],
        ),
    }
    drift_map = map_from_arrays(
        lit(list(drifted_columns)), array(*drifted_columns.values())
    )
    is_required = array_contains(
        _column_names_for_dataset(attrgetter("required")), col("column_name")
    )
    return (
        header_groups.select("*", explode(drift_map).alias("drift", "names"))
        .withColumn("column_name", explode("names"))
        .groupBy(
            "dataset",
            "column_name",
            "drift",
            ((col("drift") == "absent") & is_required).alias("stops_run"),
        )
        .agg(
            *[F.sum(name).alias(name) for name in ("files", "row_count")],
            F.min("folder_id").alias("first_folder"),
        )
    )


def _column_names_for_dataset(get_names: Callable[[Dataset], Sequence[str]]) -> Column:
    """Return an array of the column names that ``get_names`` selects for the row's ``dataset``."""
    return coalesce(
        *[
            when(col("dataset") == dataset.name, lit(list(get_names(dataset))))
            for dataset in DATASETS
        ]
    )

"""Identify customers eligible for data erasure and filter them out of the raw exports."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, nullif, struct

from accountlens.functions.dates import start_of_day
from accountlens.functions.parsing import to_datetime
from accountlens.functions.rules import DEFAULT_RULES, Rules, is_inactive, is_true
from accountlens.functions.text import normalize_token
from accountlens.operators.joins import lookup_join
from accountlens.sources.datasets import SOURCE_ROW, Sources

_ROW_COUNT_COLUMNS = ("customer_rows", "order_rows", "ticket_rows")


def customer_key() -> Column:
    """Normalize the customer id's case and padding so that all its variants match. Blank ids become null."""
    return nullif(normalize_token(col("customer_id")), lit(""))


def closed_accounts(
    raw: Sources, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return row counts for each ``customer_key`` with an inactive latest CRM row and no activity since ``cutoff``.

    Any raw order or ticket, including duplicates, with a parseable date on or after the cutoff counts as activity.
    """

    def is_recent(column: str) -> Column:
        return to_datetime(col(column)) >= start_of_day(cutoff)

    def select_indicators(
        df: DataFrame, count_column: str, **indicators: Column
    ) -> DataFrame:
        columns = {"customer_key": customer_key(), count_column: lit(1), **indicators}
        return df.select(*[column.alias(name) for name, column in columns.items()])

    account_status = struct(
        SOURCE_ROW, is_inactive(col("active_flag"), rules).alias("inactive")
    )
    indicator_dfs = [
        select_indicators(raw.customers, "customer_rows", standing=account_status),
        select_indicators(raw.orders, "order_rows", recent=is_recent("order_date")),
        select_indicators(
            raw.tickets,
            "ticket_rows",
            recent=is_recent("created_date") | is_recent("resolved_date"),
        ),
    ]
    is_closed = F.max("standing")["inactive"] & ~is_true(bool_or("recent"))
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), indicator_dfs)
        .groupBy("customer_key")
        .agg(
            is_closed.alias("is_closed"),
            *[count(name).alias(name) for name in _ROW_COUNT_COLUMNS],
        )
        .filter(col("is_closed") & col("customer_key").isNotNull())
        .drop("is_closed")
    )


def exclude_customers(df: DataFrame, erased_keys: DataFrame) -> DataFrame:
    """Drop rows whose normalized id matches a ``customer_key`` in ``erased_keys``, leaving the rest unchanged."""
    keyed = df.withColumn("_key", customer_key())
    return lookup_join(
        keyed,
        erased_keys.select(col("customer_key").alias("_key")),
        ["_key"],
        "left_anti",
    ).drop("_key")

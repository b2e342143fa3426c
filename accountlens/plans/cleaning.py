"""Clean raw exports into typed tables.

Invalid values are set to null and their rows are kept; only rows with a duplicate order id are dropped.
Rules for missing columns are skipped, and columns without a rule pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from accountlens.errors import MissingColumnError
from accountlens.functions.dates import resolution_days
from accountlens.functions.money import default_discount, net_revenue, to_amount
from accountlens.functions.parsing import ISO, to_datetime, to_number
from accountlens.functions.text import title_case, trim_key
from accountlens.operators.joins import split_by_bloom_filter
from accountlens.operators.ranking import keep_first
from accountlens.operators.reshape import apply_where_present, apply_rule
from accountlens.sources.datasets import SOURCE_ROW, Sources


def type_orders(orders: DataFrame, date_formats: Sequence[str] = (ISO,)) -> DataFrame:
    """Trim the customer id, parse numbers and dates, and add ``net_revenue``. No rows are dropped."""
    rules = {
        "customer_id": trim_key,
        "customer_name": title_case,
        "order_date": _get_date_parser(*date_formats),
    }
    numeric_columns = {
        "order_amount": apply_rule(orders, "order_amount", to_amount),
        "discount_pct": apply_rule(orders, "discount_pct", default_discount),
        "quantity": apply_rule(orders, "quantity", to_number),
    }
    typed = apply_where_present(orders, rules).withColumns(numeric_columns)
    return typed.withColumn(
        "net_revenue", net_revenue(col("order_amount"), col("discount_pct"))
    )


def deduplicate_orders(
    orders: DataFrame, scope: Sequence[str] = (), order_by: str = SOURCE_ROW
) -> DataFrame:
    """Keep the first row per order id, valid or not. Rows with a null id are treated as duplicates of each other.

    ``scope`` lists additional deduplication key columns, for tables that hold several businesses.
    """
    if "order_id" not in orders.columns:
        return orders
    if order_by not in orders.columns:
        raise MissingColumnError(
            f"Orders need the column {order_by} to tell which repeat of an id came first"
        )
    return keep_first(orders, [*scope, "order_id"], order_by)


def clean_orders(
    orders: DataFrame,
    scope: Sequence[str] = (),
    order_by: str = SOURCE_ROW,
    date_formats: Sequence[str] = (ISO,),
) -> DataFrame:
    """Return one typed row per order id, with its net revenue.

    Parsing runs first so that the shuffle carries compact values and downstream filters do not re-parse the strings.
    """
    return deduplicate_orders(type_orders(orders, date_formats), scope, order_by)


def clean_stored_orders(orders: DataFrame) -> DataFrame:
    """Return the same rows as :func:`clean_orders`. Use when the table is cheap to rescan and all columns are needed.

    Duplicate ids are found first by scanning only the id column, so the other rows skip the sort and shuffle.
    """
    duplicate_ids = orders.groupBy("order_id").count().filter(col("count") > 1)
    unique_orders, possible_duplicates = split_by_bloom_filter(
        orders, duplicate_ids, ["order_id"]
    )
    return type_orders(unique_orders).unionByName(clean_orders(possible_duplicates))


def clean_customers(
    customers: DataFrame, date_formats: Sequence[str] = (ISO,)
) -> DataFrame:
    """Title-case the name and parse the signup date. Ids are neither trimmed nor deduplicated."""
    rules = {
        "customer_name": title_case,
        "signup_date": _get_date_parser(*date_formats),
    }
    return apply_where_present(customers, rules)


def clean_tickets(
    tickets: DataFrame, date_formats: Sequence[str] = (ISO,)
) -> DataFrame:
    """Parse both dates and the score, and add ``resolution_days``, the number of whole days between the dates."""
    parse_date = _get_date_parser(*date_formats)
    rules = {
        "created_date": parse_date,
        "resolved_date": parse_date,
        "satisfaction_score": to_number,
    }
    typed = apply_where_present(tickets, rules)
    if not {"created_date", "resolved_date"} <= set(tickets.columns):
        return typed
    return typed.withColumn(
        "resolution_days", resolution_days(col("created_date"), col("resolved_date"))
    )


def clean_sources(
    raw: Sources, scope: Sequence[str] = (), date_formats: Sequence[str] = (ISO,)
) -> Sources:
    """Clean all three exports."""
    return Sources(
        clean_orders(raw.orders, scope, date_formats=date_formats),
        clean_customers(raw.customers, date_formats),
        clean_tickets(raw.tickets, date_formats),
    )


@cache
def _get_date_parser(*formats: str) -> Callable[[Column], Column]:
    """Return a cached parser for ``formats``, so that its expressions are built only once."""
    return partial(to_datetime, formats=formats)

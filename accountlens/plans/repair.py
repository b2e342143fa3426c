"""A stricter alternative to cleaning that also fixes the issues found by the audits.

Standard cleaning trusts the exported values: a lowercase id is a different customer, a duplicate CRM row or ticket
counts twice, and an out-of-range score of 10 is averaged in. Repair fixes these and produces the same schemas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lit,
    nullif,
    struct,
    upper,
    when,
)

from accountlens.functions.money import to_percent
from accountlens.functions.parsing import COMMON_DATE_FORMATS
from accountlens.functions.text import column_named, trim_key
from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import keep_first
from accountlens.operators.reshape import apply_where_present, computed_once
from accountlens.plans.audits import build_canonical_spelling_map
from accountlens.plans.cleaning import clean_customers, clean_tickets, type_orders
from accountlens.sources.datasets import SOURCE_ROW, Sources
from accountlens.workspace import materialize


def canonical_id(identifier: Column) -> Column:
    """Trim and uppercase an id, returning null if the result is empty."""
    return nullif(upper(trim_key(identifier)), lit(""))


def normalize_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each label in ``columns`` with its most frequent spelling. Missing columns are skipped."""
    columns = [name for name in columns if name in df.columns]
    if not columns:
        return df
    variants = materialize(
        build_canonical_spelling_map(df, columns).filter(
            col("raw_value") != col("canonical_value")
        )
    )
    for name in columns:
        spelling_lookup = (
            variants.filter(col("column_name") == name)
            .select("raw_value", "canonical_value")
            .toDF(name, "_usual")
        )
        df = (
            lookup_join(df, spelling_lookup, [name])
            .withColumn(name, coalesce("_usual", name))
            .drop("_usual")
        )
    return df


def repair_orders(
    orders: DataFrame, date_formats: Sequence[str] = COMMON_DATE_FORMATS
) -> DataFrame:
    """Keep the first row per order id and all rows with a null id. Discounts outside 0 to 100 are ignored."""
    transforms = {
        "order_id": canonical_id,
        "customer_id": canonical_id,
        "discount_pct": lambda discount: when(
            to_percent(discount).between(0, 100), discount
        ),
    }
    typed = type_orders(
        apply_where_present(
            normalize_spellings(orders, ["product_category"]), transforms
        ),
        date_formats,
    )
    return _deduplicate_by_key(typed, "order_id", asc(SOURCE_ROW), col(SOURCE_ROW))


def repair_customers(
    customers: DataFrame, date_formats: Sequence[str] = COMMON_DATE_FORMATS
) -> DataFrame:
    """Keep the latest row per customer id and all rows with a null id. Customer names are trimmed."""
    transforms = {"customer_id": canonical_id, "customer_name": trim_key}
    normalized = apply_where_present(
        normalize_spellings(customers, ["region", "segment"]), transforms
    )
    return _deduplicate_by_key(
        clean_customers(normalized, date_formats),
        "customer_id",
        desc(SOURCE_ROW),
        col(SOURCE_ROW),
    )


def repair_tickets(
    tickets: DataFrame, date_formats: Sequence[str] = COMMON_DATE_FORMATS
) -> DataFrame:
    """Deduplicate tickets, nulling out-of-range scores and resolution dates that precede creation.

    The export is unordered, so the row with the lowest score is kept for each id. Rows with a null id are
    duplicates only if all their columns match.
    """
    id_transforms = dict.fromkeys(["ticket_id", "customer_id"], canonical_id)
    score = col("satisfaction_score")
    has_negative_duration = col("resolution_days") < 0
    cleaned = clean_tickets(apply_where_present(tickets, id_transforms), date_formats)
    sanitized = computed_once(
        cleaned, "created_date", "resolved_date", "resolution_days"
    ).withColumns(
        {
            "satisfaction_score": when(score.between(1, 5), score),
            **{
                name: when(has_negative_duration, None).otherwise(col(name))
                for name in ("resolved_date", "resolution_days")
            },
        }
    )
    row_struct = struct(*map(column_named, sanitized.columns))
    return _deduplicate_by_key(
        sanitized, "ticket_id", struct(score.isNull(), score, row_struct), row_struct
    )


def repair_sources(
    raw: Sources, date_formats: Sequence[str] = COMMON_DATE_FORMATS
) -> Sources:
    """Clean and repair all three exports. Ids match regardless of case and surrounding whitespace."""
    return Sources(
        repair_orders(raw.orders, date_formats),
        repair_customers(raw.customers, date_formats),
        repair_tickets(raw.tickets, date_formats),
    )


def _deduplicate_by_key(
    df: DataFrame, key: str, order_by: Column, fallback_key: Column
) -> DataFrame:
    """Keep the first row per ``key``, deduplicating on ``fallback_key`` where ``key`` is null."""
    keyed = df.withColumn("_identity", when(col(key).isNull(), fallback_key))
    return keep_first(keyed, [key, "_identity"], order_by).drop("_identity")

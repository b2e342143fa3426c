"""Detailed data quality audits that locate defects in the exports and measure their impact.

All functions take raw exports unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    trunc,
    when,
)

from accountlens.functions.aggregates import or_zero, safe_divide, total
from accountlens.functions.money import (
    NARROW_TOTAL_TYPE,
    default_discount,
    net_revenue,
    to_amount,
    to_percent,
)
from accountlens.functions.parsing import detect_date_format, to_datetime, to_number
from accountlens.functions.rules import is_true
from accountlens.functions.text import (
    is_padded,
    normalize_token,
    spelling_key,
    title_case,
)
from accountlens.operators.joins import lookup_join
from accountlens.operators.reshape import constant_table
from accountlens.plans.cleaning import (
    clean_orders,
    clean_tickets,
    deduplicate_orders,
    type_orders,
)
from accountlens.plans.profile import get_known_customer_ids
from accountlens.plans.quality import unpivot_checks, is_invalid_amount
from accountlens.sources.datasets import DATASETS, SOURCE_ROW, Sources
from accountlens.workspace import materialize


def is_invalid_quantity(raw_quantity: Column) -> Column:
    """Return true where the quantity is not a positive integer."""
    quantity = to_number(raw_quantity)
    return ~is_true((quantity > 0) & (quantity % 1 == 0))


def build_cleaning_audit(raw: Sources) -> DataFrame:
    """Count the records that cleaning drops, corrects or leaves invalid, as ``dataset``, ``check`` and ``count``."""
    discount = to_percent(col("discount_pct"))
    # Duplicates = raw rows - deduplicated rows. The latter count is negated so the final sum gives the difference.
    raw_order_counts = raw.orders.agg(count("*").alias("excluded_duplicates"))
    deduplicated_counts = deduplicate_orders(raw.orders).agg(
        (-count("*")).alias("excluded_duplicates"),
        count_if(is_padded(col("customer_id"))).alias("trimmed_customer_id"),
        count_if(to_datetime(col("order_date")).isNull()).alias("invalid_order_date"),
        count_if(is_invalid_quantity(col("quantity"))).alias("invalid_quantity"),
        count_if(discount.isNull()).alias("defaulted_discount"),
        count_if(~discount.between(0, 100)).alias("discount_out_of_range"),
    )
    customers = raw.customers.agg(
        count_if(title_case(col("customer_name")) != col("customer_name")).alias(
            "recased_name"
        ),
        count_if(to_datetime(col("signup_date")).isNull()).alias("invalid_signup_date"),
    )
    tickets = clean_tickets(
        raw.tickets.withColumn("had_resolved_date", col("resolved_date").isNotNull())
    ).agg(
        count_if(col("created_date").isNull()).alias("invalid_created_date"),
        count_if(col("had_resolved_date") & col("resolved_date").isNull()).alias(
            "unreadable_resolved_date"
        ),
        count_if(col("resolution_days") < 0).alias("negative_resolution"),
        count_if(~col("satisfaction_score").between(1, 5)).alias("score_out_of_range"),
    )
    audits = [
        (raw_order_counts, "orders"),
        (deduplicated_counts, "orders"),
        (customers, "customers"),
        (tickets, "tickets"),
    ]
    check_counts = reduce(
        DataFrame.unionByName,
        [unpivot_checks(counts, dataset) for counts, dataset in audits],
    )
    return check_counts.groupBy("dataset", "check").agg(F.sum("count").alias("count"))


def parse_order_dates(orders: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Return each order's raw date, the first matching format in ``formats``, and the parsed date."""
    return orders.withColumnRenamed("order_date", "raw_date").select(
        SOURCE_ROW,
        "raw_date",
        detect_date_format(col("raw_date"), formats).alias("date_format"),
        to_datetime(col("raw_date"), formats).alias("order_date"),
    )


def find_duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Return the duplicated non-null order ids, with the ``first_row`` of each.

    The result is materialized so that, when duplicates are few, joining to it does not shuffle the wide order rows.
    """
    id_counts = (
        orders.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(count("*").alias("copies"), F.min(SOURCE_ROW).alias("first_row"))
    )
    return materialize(id_counts.filter(col("copies") > 1).drop("copies"))


def duplicate_order_conflicts(orders: DataFrame) -> DataFrame:
    """Return the conflicting columns and the revenue of the dropped rows for each duplicated order id."""
    compared_columns = [
        name for name in orders.columns if name not in (SOURCE_ROW, "order_id")
    ]
    revenue = net_revenue(
        to_amount(col("order_amount")), default_discount(col("discount_pct"))
    )
    versions = (
        lookup_join(orders, find_duplicate_order_ids(orders), ["order_id"], "inner")
        .groupBy("order_id", "first_row", *compared_columns)
        .agg(
            count("*").alias("copies"),
            total(revenue, where=col(SOURCE_ROW) != col("first_row")).alias("dropped"),
        )
    )

    def name_if_differing(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    return versions.groupBy("order_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first_row").alias("kept_source_row"),
        concat_ws(",", *map(name_if_differing, compared_columns)).alias(
            "differing_columns"
        ),
        F.sum("dropped").alias("dropped_net_revenue"),
    )


def orphan_references(cleaned: Sources) -> DataFrame:
    """Find customer ids in cleaned orders and tickets that are missing from the CRM.

    Each id comes with the row count and revenue excluded from the profile. ``suggested_id`` is a CRM id that
    differs from the orphan only in case or surrounding whitespace.
    """
    row_count = count("*").alias("row_count")
    order_refs = cleaned.orders.groupBy("customer_id").agg(
        row_count, total("net_revenue").alias("net_revenue")
    )
    ticket_refs = cleaned.tickets.groupBy("customer_id").agg(row_count)
    refs = order_refs.select(lit("orders").alias("dataset"), "*").unionByName(
        ticket_refs.withColumn("dataset", lit("tickets")), allowMissingColumns=True
    )
    known_ids = get_known_customer_ids(cleaned.customers)
    normalized_id = normalize_token(col("customer_id"))
    orphans = (
        refs.dropna(subset="customer_id")
        .join(known_ids, "customer_id", "left_anti")
        .withColumn("loose_id", normalized_id)
    )
    suggestions = known_ids.groupBy(normalized_id.alias("loose_id")).agg(
        F.min("customer_id").alias("suggested_id")
    )
    return orphans.join(suggestions, "loose_id", "left").select(
        *refs.columns, "suggested_id"
    )


def revenue_reconciliation(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return order row counts and revenue at each stage from the export to the region report.

    The published totals differ because duplicate orders are dropped, orphans have no join match and duplicate
    CRM rows cause join fan-out. This shows how much each stage contributes to the difference.
    """
    deduplicated = materialize(
        clean_orders(orders)
        .groupBy(
            "customer_id", col("product_category").isNotNull().alias("has_category")
        )
        .agg(
            count("*").alias("order_rows"),
            total("net_revenue").cast(NARROW_TOTAL_TYPE).alias("net_revenue"),
        )
    )
    include_all = lit(True)
    stages = [
        _compute_stage_totals(
            type_orders(orders).withColumn("order_rows", lit(1)), {"raw": include_all}
        ),
        _compute_stage_totals(
            deduplicated,
            {"deduplicated": include_all, "with_category": col("has_category")},
        ),
        _compute_stage_totals(
            deduplicated.join(get_known_customer_ids(customers), "customer_id"),
            {"matched": include_all},
        ),
        _compute_stage_totals(
            lookup_join(customers, deduplicated, ["customer_id"], "inner"),
            {"profile": include_all, "with_region": col("region").isNotNull()},
        ),
    ]
    return reduce(DataFrame.unionByName, stages)


def _compute_stage_totals(
    df: DataFrame, stage_filters: Mapping[str, Column]
) -> DataFrame:
    totals = [
        struct(
            lit(stage).alias("stage"),
            total("order_rows", where=condition).alias("order_rows"),
            total("net_revenue", where=condition).alias("net_revenue"),
        )
        for stage, condition in stage_filters.items()
    ]
    return df.agg(array(*totals).alias("stages")).select(inline("stages"))


def profile_text_columns(raw: Sources) -> DataFrame:
    """Return null, distinct and padded counts, maximum length and most frequent value for each string column."""
    text_columns = {
        dataset.name: [name for name, dtype in df.dtypes if dtype == "string"]
        for dataset, df in zip(DATASETS, raw)
    }
    # Zero-count placeholder rows keep the columns of an empty table in the result.
    placeholders = constant_table(
        raw.orders.sparkSession,
        [
            (dataset, name, None, 0)
            for dataset, names in text_columns.items()
            for name in names
        ],
        "dataset string, column_name string, raw_value string, row_count bigint",
    )
    value_counts = [
        _count_values(df, names).withColumn("dataset", lit(dataset))
        for (dataset, names), df in zip(text_columns.items(), raw)
    ]
    value = col("raw_value")
    frequency = when(value.isNotNull(), col("row_count"))
    return (
        reduce(DataFrame.unionByName, value_counts, placeholders)
        .groupBy("dataset", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            total("row_count", where=value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            total("row_count", where=is_padded(value)).alias("padded_count"),
            F.max(length(value)).alias("max_length"),
            F.min(when(value.isNotNull(), struct(-frequency, value)))[
                "raw_value"
            ].alias("top_value"),
            or_zero(F.max(frequency)).alias("top_count"),
        )
    )


def build_canonical_spelling_map(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each value in ``columns`` to its most frequent variant, ignoring case and whitespace."""
    spellings = _count_values(df, columns).dropna(subset="raw_value")
    # Values are pre-aggregated, so each window partition holds only distinct spellings.
    spelling_window = Window.partitionBy("column_name", spelling_key(col("raw_value")))
    return spellings.select(
        "column_name",
        "raw_value",
        F.min(struct(-col("row_count"), "raw_value"))
        .over(spelling_window)["raw_value"]
        .alias("canonical_value"),
        "row_count",
        F.sum("row_count").over(spelling_window).alias("group_rows"),
    )


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = df.unpivot([], list(columns), "column_name", "raw_value")
    return unpivoted.groupBy("column_name", "raw_value").agg(
        count("*").alias("row_count")
    )


def defect_rates_by_system(
    orders: DataFrame, min_rows: int = 20, spike_factor: int = 3
) -> DataFrame:
    """Compute the rate of invalid amounts per source system and month.

    A month is a ``spike`` if it has at least ``min_rows`` and more than ``spike_factor`` times its system's rate.
    """
    order_month = trunc(to_datetime(col("order_date")).cast("date"), "month")
    monthly_counts = orders.groupBy(
        "source_system", order_month.alias("order_month")
    ).agg(
        count("*").alias("order_rows"),
        count_if(is_invalid_amount(col("order_amount"))).alias("invalid_amounts"),
    )
    system_window = Window.partitionBy("source_system")
    rows = col("order_rows")
    invalid = col("invalid_amounts")
    system_rows = F.sum(rows).over(system_window)
    system_invalid = F.sum(invalid).over(system_window)
    # Cross-multiply to compare the rates exactly. Use decimals because the products can overflow 64 bits.
    exceeds_threshold = invalid.cast("decimal(18,0)") * system_rows > rows.cast(
        "decimal(18,0)"
    ) * (system_invalid * spike_factor)
    return monthly_counts.withColumns(
        {
            "defect_rate": safe_divide(invalid, rows),
            "system_rate": safe_divide(system_invalid, system_rows),
            "spike": (rows >= min_rows) & exceeds_threshold,
        }
    )

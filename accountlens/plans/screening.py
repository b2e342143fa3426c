"""Order-level data quality checks: rule violations, suspected duplicates and amount outliers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, lit, struct, when

from accountlens.functions.dates import SECONDS_PER_HOUR, elapsed_seconds
from accountlens.functions.money import to_percent
from accountlens.functions.parsing import to_datetime
from accountlens.functions.rules import is_true
from accountlens.functions.text import trim_key
from accountlens.operators.joins import lookup_join, salted_join
from accountlens.operators.percentiles import compute_exact_percentiles
from accountlens.operators.reshape import computed_once
from accountlens.operators.sequences import scan_in_order
from accountlens.plans.audits import is_invalid_quantity, find_duplicate_order_ids
from accountlens.plans.profile import get_known_customer_ids
from accountlens.plans.quality import is_invalid_amount
from accountlens.sources.datasets import SOURCE_ROW
from accountlens.workspace import materialize

_MEDIAN = Decimal("0.5")


def validate_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a ``reasons`` column to the raw orders: the failed rules, comma-separated, or empty for a valid order."""
    has_customer_id = is_true(trim_key(col("customer_id")) != "")
    discount = col("discount_pct")
    failure_conditions = {
        "missing_order_id": col("order_id").isNull(),
        "duplicate_order_id": col("_repeated"),
        "missing_customer_id": ~has_customer_id,
        "unknown_customer": has_customer_id & col("_unknown"),
        "invalid_date": to_datetime(col("order_date")).isNull(),
        "invalid_amount": is_invalid_amount(col("order_amount")),
        "invalid_quantity": is_invalid_quantity(col("quantity")),
        "invalid_discount": discount.isNotNull()
        & ~is_true(to_percent(discount).between(0, 100)),
    }
    reasons = concat_ws(
        ",",
        *[when(condition, reason) for reason, condition in failure_conditions.items()],
    )
    flagged_orders = orders.join(
        _find_key_violations(orders, customers), SOURCE_ROW, "left"
    )
    return computed_once(
        flagged_orders.withColumn("reasons", reasons).drop("_repeated", "_unknown"),
        "reasons",
    )


def _find_key_violations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the source row numbers with a duplicate order id (``_repeated``) or unknown customer (``_unknown``).

    Both checks use only the key columns, so the wide rows are joined just once, on a unique key.
    """
    occurrences = lookup_join(
        orders.select(SOURCE_ROW, "order_id"),
        find_duplicate_order_ids(orders),
        ["order_id"],
        "inner",
    )
    duplicates = occurrences.filter(col(SOURCE_ROW) > col("first_row")).select(
        SOURCE_ROW, lit(True).alias("_repeated")
    )
    customer_keys = orders.select(
        SOURCE_ROW, trim_key(col("customer_id")).alias("customer_id")
    ).dropna()
    unknown_ids = get_known_customer_ids(customer_keys).join(
        get_known_customer_ids(customers), "customer_id", "left_anti"
    )
    orphans = salted_join(
        customer_keys,
        materialize(unknown_ids),
        ["customer_id"],
        col(SOURCE_ROW),
        "left_semi",
    )
    violations = duplicates.unionByName(
        orphans.select(SOURCE_ROW, lit(True).alias("_unknown")),
        allowMissingColumns=True,
    )
    return materialize(
        violations.groupBy(SOURCE_ROW).agg(
            *[F.max(name).alias(name) for name in ("_repeated", "_unknown")]
        )
    )


def suspected_double_orders(orders: DataFrame, within_hours: int = 24) -> DataFrame:
    """Find cleaned orders placed within ``within_hours`` after another with the same customer, category and amount.

    Each order is compared only with the preceding one, so three closely spaced orders produce two rows.
    """
    match_keys = ["customer_id", "product_category", "order_amount"]
    eligible_orders = materialize(
        orders.dropna(subset=[*match_keys, "order_date"])
        .filter(col("order_amount") > 0)
        .select(*match_keys, "order_date", SOURCE_ROW, "order_id")
    )
    # Nearly all groups contain a single order, so filter those out before sorting.
    duplicate_keys = (
        eligible_orders.groupBy(*match_keys).count().filter(col("count") > 1)
    )
    candidates = lookup_join(eligible_orders, duplicate_keys, match_keys, "left_semi")
    with_previous = scan_in_order(
        candidates.withColumn("entry", struct(SOURCE_ROW, "order_date")),
        match_keys,
        ["order_date", SOURCE_ROW],
        previous={"earlier": "entry"},
    )
    gap_seconds = elapsed_seconds(col("earlier.order_date"), col("order_date"))
    return with_previous.filter(gap_seconds <= within_hours * SECONDS_PER_HOUR).select(
        SOURCE_ROW,
        "order_id",
        "customer_id",
        "order_amount",
        col("earlier")[SOURCE_ROW].alias("earlier_source_row"),
        floor(gap_seconds).cast("bigint").alias("seconds_apart"),
    )


def order_amount_outliers(orders: DataFrame, max_deviations: int = 20) -> DataFrame:
    """Find cleaned orders whose amount is more than ``max_deviations`` MADs from their category's median.

    The median and median absolute deviation (MAD) are used because a misplaced decimal point would distort
    the mean and standard deviation.
    """
    group_keys = ["product_category"]
    amounts = materialize(
        orders.dropna(subset=group_keys)
        .filter(col("order_amount") > 0)
        .select(SOURCE_ROW, "order_id", *group_keys, "order_amount")
    )

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        medians = compute_exact_percentiles(
            df, group_keys, value_col, {output_col: _MEDIAN}
        ).drop("group_rows")
        return lookup_join(df, materialize(medians), group_keys, "inner")

    amounts_with_median = with_median(amounts, "order_amount", "median_amount")
    deviations = amounts_with_median.withColumn(
        "deviation", F.abs(col("order_amount") - col("median_amount"))
    )
    mad = col("median_deviation")
    return (
        with_median(deviations, "deviation", "median_deviation")
        .filter((mad > 0) & (col("deviation") > mad * max_deviations))
        .drop("deviation")
    )

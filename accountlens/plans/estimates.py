"""Order metrics computed from small, mergeable summaries: sketches and partial counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from accountlens.functions.aggregates import or_zero
from accountlens.functions.dates import Period
from accountlens.operators.joins import salted_join
from accountlens.operators.reshape import computed_once
from accountlens.workspace import materialize

# A sketch keeps the 2**14 smallest hashes: exact up to that many customers, and 0.8% standard error beyond.
_SKETCH_SIZE_LOG2 = 14


def active_customers(
    orders: DataFrame, period: Period, window_days: int = 30
) -> DataFrame:
    """Return order counts and approximate distinct customers over the trailing ``window_days``, per day of the period.

    Each day's customers are aggregated into a theta sketch, and the sketches are unioned over the window. The union
    depends only on the set of customers, so duplicate rows and row order do not affect the estimate.
    """
    day = col("day")
    daily_sketches = (
        computed_once(
            orders.select(
                period.day_number(col("order_date")).alias("day"), "customer_id"
            ),
            "day",
        )
        .filter(
            day.between(1 - window_days, period.days - 1)
            & col("customer_id").isNotNull()
        )
        .groupBy(day)
        # Hash the ids first because the sketch ignores empty strings.
        .agg(
            count("*").alias("rows"),
            theta_sketch_agg(xxhash64("customer_id"), _SKETCH_SIZE_LOG2).alias("ids"),
        )
    )
    # Partition days into window-sized blocks, so each sketch is needed only in its own block and the next.
    block = floor(day / window_days)
    sketches = daily_sketches.withColumn("block", explode(array(block, block + 1)))
    date_spine = (
        orders.sparkSession.range(period.days)
        .toDF("day")
        .withColumns({"block": block, "asks": lit(True)})
    )
    trailing_window = (
        Window.partitionBy("block").orderBy(day).rangeBetween(1 - window_days, 0)
    )
    metrics = {
        "order_rows": or_zero(F.sum("rows").over(trailing_window)),
        "active_customers": theta_sketch_estimate(
            theta_union_agg("ids", _SKETCH_SIZE_LOG2).over(trailing_window)
        ),
    }
    daily_metrics = (
        date_spine.unionByName(sketches, allowMissingColumns=True)
        .withColumns(metrics)
        .filter("asks")
    )
    return daily_metrics.select(period.day(day).alias("activity_day"), *metrics)


def estimate_order_value_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Count orders with revenue and estimate revenue percentiles per category, to within ``rank_error`` in rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("net_revenue").cast("double"), fractions, round(1 / rank_error)
    )
    return (
        orders.dropna(subset="product_category")
        .groupBy("product_category")
        .agg(
            count("net_revenue").alias("orders"),
            *[
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
        .filter(col("orders") > 0)
    )


def find_heavy_hitter_customers(
    orders: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find customers that account for at least ``min_share`` of a category's order rows.

    Partial aggregation before the shuffle makes the exact count as cheap as an estimate.
    """
    pairs = orders.select("product_category", "customer_id").dropna()
    counts = materialize(
        pairs.groupBy(*pairs.columns).agg(count("*").alias("estimated_rows"))
    )
    totals = counts.groupBy("product_category").agg(
        F.sum("estimated_rows").alias("category_rows")
    )
    counts_with_totals = salted_join(
        counts, totals, ["product_category"], col("customer_id"), "inner"
    )
    return counts_with_totals.filter(
        col("estimated_rows") / col("category_rows") >= min_share
    )

"""Market basket analysis of product categories. All functions take cleaned orders.

A customer's basket is the set of categories it has bought. Orders are first aggregated to one row per customer and
category, so basket size is bounded by the number of categories regardless of order volume.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from accountlens.functions.aggregates import safe_divide, total
from accountlens.functions.rules import DEFAULT_RULES, Rules
from accountlens.operators.joins import lookup_join
from accountlens.operators.nearest import nearest_by_cosine
from accountlens.session import get_parallelism
from accountlens.workspace import as_step, materialize


def count_orders_by_customer_and_category(orders: DataFrame) -> DataFrame:
    """Count ``orders`` per customer and category, excluding rows where either is null."""
    keys = ["customer_id", "product_category"]
    return orders.dropna(subset=keys).groupBy(*keys).agg(count("*").alias("orders"))


def build_baskets(orders: DataFrame, min_buyers: int) -> DataFrame:
    """Return a sorted, possibly empty ``categories`` array per buyer, limited to those with at least ``min_buyers``.

    A rarer category cannot belong to any itemset with that many buyers. Pruning it prevents a combinatorial
    explosion from misspelled categories, which a very large customer can accumulate without bound.
    """
    purchases = materialize(
        count_orders_by_customer_and_category(orders).drop("orders")
    )
    frequent_categories = (
        purchases.groupBy("product_category").count().filter(col("count") >= min_buyers)
    )
    categories = sort_array(
        collect_list(when(col("count").isNotNull(), col("product_category")))
    )
    by_customer = lookup_join(
        purchases, frequent_categories, ["product_category"]
    ).groupBy("customer_id")
    return materialize(
        by_customer.agg(categories.alias("categories")).drop("customer_id")
    )


def count_cooccurrences(baskets: DataFrame, items_column: str) -> DataFrame:
    """Count the baskets containing each (``first``, ``second``) item pair. A self-pair gives the item's frequency.

    The co-occurrence matrix is small and symmetric, so each task aggregates one triangle over its own baskets and
    only these partial aggregates are shuffled. The items in each basket must be sorted.
    """
    exploded = baskets.select(
        items_column, posexplode(items_column).alias("place", "first")
    )
    suffix = F.slice(items_column, col("place") + 1, array_size(items_column))
    upper_triangle = (
        exploded.select("first", explode(suffix).alias("second"))
        .groupBy("first", "second")
        .count()
    )
    transposed = struct(col("second").alias("first"), col("first").alias("second"))
    return upper_triangle.select(
        inline(array_distinct(array(struct("first", "second"), transposed))), "count"
    )


def category_affinity(orders: DataFrame, min_customers: int = 5) -> DataFrame:
    """Compute confidence and lift, in both directions, for category pairs bought by at least ``min_customers``."""
    baskets = build_baskets(orders, min_customers)
    cooccurrences = materialize(
        count_cooccurrences(baskets, "categories").filter(col("count") >= min_customers)
    )
    buyer_counts = cooccurrences.filter(col("first") == col("second")).drop("second")
    confidence = safe_divide("count", "buyers_of_first")
    return (
        cooccurrences.filter(col("first") != col("second"))
        .join(buyer_counts.toDF("first", "buyers_of_first"), "first")
        .join(buyer_counts.toDF("second", "buyers_of_second"), "second")
        .select(
            col("first").alias("category_a"),
            col("second").alias("category_b"),
            col("count").alias("shared_customers"),
            confidence.alias("confidence"),
            (confidence / safe_divide("buyers_of_second", lit(baskets.count()))).alias(
                "lift"
            ),
        )
    )


def find_frequent_category_sets(
    orders: DataFrame, min_customers: int = 10, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find itemsets of two or more categories present in at least ``min_customers`` and ``min_share`` of baskets."""
    baskets = build_baskets(orders, min_customers)
    basket_count = baskets.count()
    min_count = max(min_customers, math.ceil(min_share * basket_count))
    # Subtract 0.5 so that rounding cannot raise the threshold when the count is converted to a fraction and back.
    min_support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    fp_growth = FPGrowth(
        itemsCol="categories",
        minSupport=min_support,
        numPartitions=get_parallelism(orders.sparkSession),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter((array_size("items") >= 2) & (col("freq") >= min_count))
        .select(
            sort_array("items").alias("categories"),
            array_size("items").alias("bundle_size"),
            col("freq").alias("customers"),
            safe_divide("freq", lit(basket_count)).alias("support"),
        )
    )


@as_step
def lookalike_customers(
    orders: DataFrame,
    rules: Rules = DEFAULT_RULES,
    tolerance: float = 0.05,
    coverage: float = 0.98,
) -> DataFrame:
    """Match each customer below the High tier to the High-tier customer with the most similar purchases.

    Customers are compared by cosine similarity on their vectors of order counts per category. The search is
    approximate: for about ``coverage`` of the customers, the true nearest neighbor is at most ``tolerance`` better.

    Categories unique to one customer, such as misspellings, only affect the norm of its vector. They are collapsed
    into one dimension with the same norm, which bounds vector size by the number of shared categories.
    """
    category = col("product_category")
    purchases = materialize(
        orders.dropna(subset="customer_id")
        .groupBy("customer_id", category)
        .agg(count("*").alias("orders"), F.sum("net_revenue").alias("revenue"))
    )
    single_buyer_categories = (
        purchases.groupBy(category)
        .agg(count("*").alias("buyers"))
        .filter(col("buyers") == 1)
    )
    collapsed_dimension = when(col("buyers") == 1, xxhash64(lit(0), "customer_id"))
    vectors = materialize(
        lookup_join(purchases, single_buyer_categories, ["product_category"])
        .groupBy(
            "customer_id",
            collapsed_dimension.when(category.isNotNull(), xxhash64(category)).alias(
                "dimension"
            ),
        )
        .agg(
            sqrt(F.sum(col("orders") ** 2)).alias("weight"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn(
            "entry", when(col("dimension").isNotNull(), struct("dimension", "weight"))
        )
        .groupBy(col("customer_id").alias("id"))
        .agg(
            sort_array(collect_list("entry")).alias("mix"),
            (total("revenue") >= rules.high_revenue).alias("high"),
        )
        .filter(array_size("mix") > 0)
        .select(
            "id",
            col("mix.dimension").alias("dimensions"),
            col("mix.weight").alias("weights"),
            "high",
        )
    )
    queries, candidates = (
        vectors.filter(col("high") == is_high).drop("high") for is_high in (False, True)
    )
    matches = nearest_by_cosine(queries, candidates, tolerance, coverage)
    return matches.toDF("customer_id", "model_customer_id", "similarity")

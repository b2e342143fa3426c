"""Product category recommendations for each buyer.

The model is item-based collaborative filtering (Deshpande and Karypis, "Item-Based Top-N Recommendation Algorithms",
2004). Categories are compared by the cosine similarity of their buyer interest vectors, and a category's score is its
weighted similarity to the buyer's purchased categories. The similarity table covers the whole catalogue.

There are far more scores than purchases, so scores are never shuffled. Buyers are hash-partitioned, each partition is
cogrouped with the similarities of its categories, and each task emits only the top recommendations per buyer.
"""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sqrt, xxhash64

from accountlens.functions.dates import Period
from accountlens.operators.joins import lookup_join
from accountlens.operators.sequences import scan_in_order
from accountlens.plans.baskets import count_orders_by_customer_and_category
from accountlens.plans.revenue import filter_orders_in_period
from accountlens.session import get_parallelism
from accountlens.workspace import as_step, materialize

_PURCHASE_KEYS = ["customer_id", "item"]
# Scores are rounded to this precision so that floating-point summation order does not break ties.
_SCORE_STEP = 1e-9
# Each purchase contributes a partial score to every similar category. A task sums about this many at a time.
_SCORES_PER_PARTITION = 2_000_000


@as_step
def category_recommendations(
    orders: DataFrame,
    period: Period,
    cutoff: date,
    count: int = 3,
    min_shared_buyers: int = 2,
) -> DataFrame:
    """Recommend the top ``count`` unpurchased categories for each buyer with orders before the cutoff.

    Similar categories must have ``min_shared_buyers`` in common, so spellings unique to one buyer add no similarity.
    Ties, such as between categories with no similarity to the buyer's purchases, are broken by popularity.
    """
    history = materialize(
        count_orders_by_customer_and_category(
            filter_orders_in_period(orders, Period(period.start, cutoff))
        )
    )
    catalogue = materialize(_index_items_by_popularity(history))
    purchases = lookup_join(history, catalogue, ["product_category"], "inner")
    buyer_totals = history.groupBy("customer_id").agg(
        F.count("*").alias("categories"), F.sum("orders").alias("all_orders")
    )
    interests = materialize(
        lookup_join(purchases, buyer_totals, ["customer_id"]).select(
            *_PURCHASE_KEYS,
            "buyers",
            sqrt(col("orders") / col("all_orders")).alias("interest"),
        )
    )
    similarities = materialize(
        _compute_item_similarities(
            interests.filter(col("buyers") >= min_shared_buyers), min_shared_buyers
        )
    )
    top_items = _recommend_top_items(
        interests.drop("buyers"), similarities, catalogue, count
    )
    return lookup_join(top_items, catalogue, ["item"], "inner").select(
        "customer_id", "position", "product_category"
    )


def _recommend_top_items(
    interests: DataFrame, similarities: DataFrame, catalogue: DataFrame, count: int
) -> DataFrame:
    """Return each buyer's ``count`` highest-scoring unpurchased items, with their rank in ``position``."""
    item_stats = lookup_join(
        catalogue, similarities.groupBy("item").count(), ["item"]
    ).fillna(0, "count")
    num_items, num_scores = item_stats.agg(
        F.count("*"), F.sum(col("buyers") * (col("count") + count + 2))
    ).first()
    partition_key = pmod(
        xxhash64("customer_id"), lit(1 + (num_scores or 0) // _SCORES_PER_PARTITION)
    ).alias("lot")
    partition_similarities = lookup_join(
        interests.select(partition_key, "item").distinct(),
        similarities,
        ["item"],
        "inner",
    )
    # Partitions are small in bytes but expensive to score, so adaptive execution must not coalesce them.
    num_tasks = get_parallelism(interests.sparkSession)
    inputs = interests.select(partition_key, "*"), partition_similarities
    grouped_interests, grouped_similarities = (
        df.toDF(*df.columns).repartition(num_tasks, "lot").groupBy("lot")
        for df in inputs
    )
    return grouped_interests.cogroup(grouped_similarities).applyInArrow(
        lambda interest_table, similarity_table: _rank_partition(
            interest_table, similarity_table, num_items, count
        ),
        interests.select(
            "customer_id", lit(None).cast("int").alias("position"), "item"
        ).schema,
    )


def _rank_partition(
    interests: pa.Table, similarities: pa.Table, num_items: int, count: int
) -> pa.Table:
    """Return the top recommendations for the buyers in one partition, from a catalogue of ``num_items`` items."""
    customers = interests["customer_id"].combine_chunks().dictionary_encode()
    buyer_idx = customers.indices.to_numpy().astype(np.int64)
    purchased_items = interests["item"].to_numpy()
    similarities = similarities.sort_by([("item", "ascending"), ("other", "ascending")])
    starts, ends = (
        np.searchsorted(similarities["item"].to_numpy(), purchased_items, side)
        for side in ("left", "right")
    )
    purchase_idx, similarity_idx = _expand_ranges(starts, ends - starts)
    partial_scores = (
        interests["interest"].to_numpy()[purchase_idx]
        * similarities["likeness"].to_numpy()[similarity_idx]
    )
    # Take enough popular categories as a fallback to leave `count` after excluding the buyer's purchases.
    fallback_counts = np.minimum(np.bincount(buyer_idx) + count, num_items)
    fallback_buyer_idx, fallback_items = _expand_ranges(
        np.ones_like(fallback_counts), fallback_counts
    )

    candidate_keys = np.concatenate(
        [buyer_idx[purchase_idx], fallback_buyer_idx, buyer_idx]
    ) * (num_items + 1)
    candidate_keys += np.concatenate(
        [
            similarities["other"].to_numpy()[similarity_idx],
            fallback_items,
            purchased_items,
        ]
    )
    scores = np.concatenate(
        [
            partial_scores,
            np.zeros(len(fallback_items)),
            np.full(len(purchased_items), -math.inf),
        ]
    )
    sort_idx = np.argsort(candidate_keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(candidate_keys[sort_idx], prepend=-1))
    scores = np.rint(np.add.reduceat(scores[sort_idx], group_starts) / _SCORE_STEP)
    is_unpurchased = scores >= 0
    buyer_idx, item_ids = np.divmod(
        candidate_keys[sort_idx[group_starts[is_unpurchased]]], num_items + 1
    )

    item_ids = item_ids[np.lexsort((-scores[is_unpurchased], buyer_idx))]
    ranks = np.arange(len(buyer_idx)) - np.searchsorted(buyer_idx, buyer_idx) + 1
    is_top_n = ranks <= count
    columns = (
        customers.dictionary.take(buyer_idx[is_top_n]),
        ranks[is_top_n].astype(np.int32),
        item_ids[is_top_n],
    )
    return pa.table(list(columns), names=["customer_id", "position", "item"])


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + lengths - np.cumsum(lengths))[range_idx],
    )


def _index_items_by_popularity(history: DataFrame) -> DataFrame:
    """Count each category's ``buyers`` and assign an ``item`` index, starting at 1 for the most popular."""
    categories = history.groupBy("product_category").agg(
        (-F.count("*")).alias("descending"), lit(1).alias("one")
    )
    indexed = scan_in_order(
        categories, [], ["descending", "product_category"], sums={"item": "one"}
    )
    return indexed.select(
        "product_category", (-col("descending")).alias("buyers"), "item"
    )


def _compute_item_similarities(
    interests: DataFrame, min_shared_buyers: int
) -> DataFrame:
    """Compute the cosine similarity of each (``item``, ``other``) pair with at least ``min_shared_buyers``."""
    norms = interests.groupBy("item").agg(
        sqrt(F.sum(col("interest") ** 2)).alias("length")
    )
    normalized = lookup_join(interests, materialize(norms), ["item"]).select(
        *_PURCHASE_KEYS, (col("interest") / col("length")).alias("weight")
    )
    return (
        lookup_join(
            normalized,
            normalized.toDF("customer_id", "other", "other_weight"),
            ["customer_id"],
            "inner",
        )
        .filter(col("item") != col("other"))
        .groupBy("item", "other")
        .agg(
            F.count("*").alias("shared"),
            F.sum(col("weight") * col("other_weight")).alias("likeness"),
        )
        .filter(col("shared") >= min_shared_buyers)
        .drop("shared")
    )

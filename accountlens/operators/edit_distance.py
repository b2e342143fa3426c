"""Exact edit-distance similarity join that avoids an all-pairs comparison.

If a string is split into ``k + 1`` segments, any string within ``k`` edits contains one of them unchanged at nearly
the same offset (Li et al., "Pass-Join", 2011). Only strings that share such a segment, a *bucket*, are compared.

Names often share whole words, so some buckets are oversized. After removing the shared segment, the remainders of
two matching strings are still within ``k`` edits, so oversized buckets are split recursively on the remainders
until they are small enough. This produces no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    struct,
    substr,
    xxhash64,
)

from accountlens.operators.joins import lookup_join
from accountlens.session import get_parallelism
from accountlens.workspace import materialize


def find_similar_pairs(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    max_distance: int,
    max_bucket_size: int = 32,
) -> DataFrame:
    """Return all pairs of distinct strings with the same ``keys`` and an edit distance of at most ``max_distance``.

    Strings in ``df`` must be unique per key. The result has ``text_a`` before ``text_b`` in code point order, and
    their ``distance``. ``max_bucket_size`` is the initial threshold for splitting a bucket; it only affects speed.
    """
    # `surplus` is how much longer an entry is than the strings it can match. Entries with no surplus and no
    # shift are anchors, and every candidate pair includes an anchor.
    entries = (
        df.repartition(get_parallelism(df.sparkSession), *keys, text_col)
        .select(
            *keys,
            col(text_col).alias("text"),
            explode(lit(list(range(max_distance + 1)))).alias("surplus"),
        )
        .withColumns(
            {
                "bucket": xxhash64(*keys, length("text") - col("surplus")),
                "rest": col("text"),
                "is_anchor": col("surplus") == 0,
            }
        )
    )
    candidates = []
    while True:
        oversized_buckets = materialize(
            _find_oversized_buckets(entries, max_distance, max_bucket_size)
        )
        candidates.append(
            _generate_candidate_pairs(
                lookup_join(entries, oversized_buckets, ["bucket"], "left_anti"), keys
            )
        )
        if oversized_buckets.isEmpty():
            break
        entries = _split_into_segments(
            materialize(
                lookup_join(entries, oversized_buckets, ["bucket"], "left_semi")
            ),
            max_distance,
        )
        # Each split multiplies the row count, so raise the threshold to justify the cost of the next one.
        max_bucket_size *= 2

    pairs = reduce(DataFrame.unionByName, candidates)
    scored_pairs = pairs.withColumn(
        "distance", levenshtein("text_a", "text_b", max_distance)
    )
    return scored_pairs.filter(col("distance") > 0).distinct()


def _find_oversized_buckets(
    entries: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return buckets with too many anchors. Remainders too short to split are ignored, as all their pairs match."""
    splittable_anchors = entries.filter(
        col("is_anchor") & (length("rest") > max_distance)
    )
    return (
        splittable_anchors.groupBy("bucket")
        .count()
        .filter(col("count") > max_bucket_size)
        .select("bucket")
    )


def _split_into_segments(entries: DataFrame, max_distance: int) -> DataFrame:
    """Explode each entry into one row per segment and per shift that edits around that segment could cause."""
    num_segments = max_distance + 1
    splits_by_length_diff = [
        array(
            *[
                struct(lit(segment).alias("segment"), lit(shift).alias("shift"))
                for segment in range(num_segments)
                for shift in range(-segment, segment + 1)
                if abs(length_diff - shift) <= max_distance - segment
            ]
        )
        for length_diff in range(num_segments)
    ]
    remainder = col("rest")
    segment = col("segment")
    shift = col("shift")
    anchor_length = length(remainder) - col("surplus")
    start, end = (
        (anchor_length * boundary / num_segments).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    exploded = entries.select(
        "*", inline(array(*splits_by_length_diff)[col("surplus")])
    )
    return exploded.withColumns(
        {
            "bucket": xxhash64(
                "bucket", segment, substr(remainder, start + 1, end - start)
            ),
            "rest": concat(left(remainder, start), substr(remainder, end + 1)),
            "is_anchor": col("is_anchor") & (shift == 0),
        }
    ).drop("segment", "shift")


def _generate_candidate_pairs(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    anchors = entries.filter("is_anchor").select(
        *keys, "bucket", col("text").alias("anchor")
    )
    pairs = entries.join(anchors, ["bucket", *keys]).filter(
        (col("surplus") > 0) | (col("anchor") < col("text"))
    )
    return pairs.select(
        *keys,
        least("anchor", "text").alias("text_a"),
        greatest("anchor", "text").alias("text_b"),
    )

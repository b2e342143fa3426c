"""Join operators for large DataFrames with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

_SALT = "_salt"
# Maximum number of 64-bit words in the :func:`split_by_bloom_filter` filter, which keeps it safe to broadcast.
_BLOOM_FILTER_WORDS = 2**18
# This many narrow rows produce a hash table of a few tens of megabytes.
_MAX_BROADCAST_ROWS = 250_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key. The columns of ``rows`` come first.

    Adaptive execution splits a skewed partition across tasks, but only if both sides of the join read directly from
    a shuffle. A lookup that was just aggregated on the join key does not: its partitioning is reused, and the
    hot key stays in one task. Null-safe equality hashes differently from grouping, so using it forces a separate
    shuffle of the lookup and enables the skew join optimization. Small lookups are still broadcast.
    """
    if not match_nulls:
        lookup = lookup.dropna(subset=list(keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "left",
    num_salts: int = 16,
) -> DataFrame:
    """Run a :func:`lookup_join` with each key salted into ``num_salts`` buckets by the hash of ``salt_by``.

    Adaptive execution measures skew in compressed bytes, so it underestimates a hot key whose rows are narrow.
    Salting replicates the lookup ``num_salts`` times, so the lookup should be much smaller than ``rows``.
    """
    salted_rows = rows.withColumn(_SALT, pmod(F.hash(salt_by), lit(num_salts)))
    replicated_lookup = lookup.withColumn(
        _SALT, explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return lookup_join(salted_rows, replicated_lookup, [*keys, _SALT], how).drop(_SALT)


def hint_sort_merge_if_large(lookup: DataFrame, row_count: int) -> DataFrame:
    """Hint a sort-merge join for a large ``lookup``, so that each task holds only its partition and can spill.

    Spark decides whether to broadcast a table from its file size. IDs compress so well that millions of them fit under
    the threshold, and would be collected on the driver into a hash table that every task needs in full.
    """
    return lookup.hint("merge") if row_count > _MAX_BROADCAST_ROWS else lookup


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into definite non-matches and possible matches for keys in ``build_df``.

    The Bloom filter admits false positives into the second output: the rate is under 10% for up to two million keys in
    ``build_df`` and rises beyond that. Rows with the same key go to the same output, and null is treated as a regular
    key. Each output scans ``rows`` separately. The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    word_idx = pmod(shiftright(key_hash, 12), lit(_BLOOM_FILTER_WORDS))
    bit_offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = build_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_idx == col("_word"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bitmask) == bitmask
    return probed.filter(~might_match).drop(*bloom_filter.columns), probed.filter(
        might_match
    ).drop(*bloom_filter.columns)

"""Unsupervised record linkage: estimate the probability that two CRM records refer to the same company.

Uses a Fellegi-Sunter model fitted by expectation maximisation (EM). Each record pair is represented by its field
agreement pattern and belongs to one of three classes: a *non-match*, whose fields agree only by chance; an
*updated* record, which keeps most attributes but may have a new name; or a *re-entered* company, which keeps little
more than its name and country. Customer ids are not model inputs, so they can be used to validate the result. Name
agreement is frequency-adjusted: a placeholder shared by many records often agrees by chance, so it is weak
evidence of a match.

Spark generates and compares the candidate pairs. Fitting needs only the count of each agreement pattern, and the
number of patterns is fixed. Pair counts are quadratic in block size, so pairs are never materialized or shuffled.
Instead they are generated twice: once to count patterns and once to select the output pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from accountlens.functions.aggregates import total
from accountlens.functions.parsing import to_datetime
from accountlens.functions.rules import is_true
from accountlens.operators.edit_distance import find_similar_pairs
from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import keep_first
from accountlens.plans.identity import (
    with_company_row,
    with_company_size,
    with_identity_keys,
)
from accountlens.session import get_parallelism
from accountlens.sources.datasets import SOURCE_ROW
from accountlens.workspace import as_step, materialize

_ATTRIBUTES = (
    "country",
    "signup_date",
    "industry",
    "employee_count",
    "segment",
    "account_owner",
    "contract_tier",
)
_FIELDS = ("name_key", *_ATTRIBUTES)
# Two records are a candidate pair if they agree on every field of any blocking key (null-safe). Fuzzy name matches
# are also candidates.
_BLOCKING_KEYS = (
    ("name_key",),
    ("signup_date", "industry", "employee_count"),
    ("signup_date", "segment", "account_owner"),
)

_DIFFERENT, _CLOSE, _SAME, _SAME_BUT_COMMON, _UNKNOWN = range(5)
# An agreement pattern is encoded as one integer, with one digit per field's agreement level.
_AGREEMENT_LEVELS = _UNKNOWN + 1
_DIGIT_VALUES = [_AGREEMENT_LEVELS**place for place in reversed(range(len(_FIELDS)))]
_MAX_EDIT_DISTANCE = 2
_FIT_ITERATIONS = 200


@dataclass(frozen=True)
class MatchingConfig:
    """Settings for candidate generation and name weighting.

    All pairs within a block are compared. Oversized blocks are hashed into groups of about ``tile_size`` records, and
    each pair of groups is compared as a separate tile, which reduces skew without affecting results. A name is common
    if it appears on more than ``rare_name_rows`` records. Names shorter than ``min_typo_length`` are excluded from the
    fuzzy search, since they are within two edits of too many other names.
    """

    tile_size: int = 256
    rare_name_rows: int = 24
    min_typo_length: int = 8


DEFAULT_MATCHING_CONFIG = MatchingConfig()


def link_customers(
    customers: DataFrame,
    min_probability: float = 0.9,
    matching: MatchingConfig = DEFAULT_MATCHING_CONFIG,
) -> DataFrame:
    """Assign each raw CRM row to a company and find its most likely duplicate.

    Rows are clustered into companies using pairs that score at least ``min_probability``. ``best_match_row`` and
    ``match_probability`` are also reported below that threshold for manual review, and are null if there is no candidate.
    """
    pairs = match_probabilities(customers, matching, min_probability)
    links = pairs.filter(col("match_probability") >= min_probability).select(
        "row_a", "row_b"
    )
    members = with_company_size(
        with_company_row(customers.select(SOURCE_ROW, "customer_id"), links)
    )
    return members.join(_select_best_matches(pairs), SOURCE_ROW, "left")


@as_step
def match_probabilities(
    customers: DataFrame,
    matching: MatchingConfig = DEFAULT_MATCHING_CONFIG,
    min_probability: float = 0.0,
) -> DataFrame:
    """Return candidate pairs of raw CRM rows (``row_a``, ``row_b``) with their ``match_probability``.

    Exact duplicates are collapsed into their first row, whose pairs are weighted accordingly in the fit. The remaining
    duplicates are paired only with that row and its best match, which yields the same companies and best matches as
    returning all pairs. Pairs below ``min_probability`` contribute to the fit but are returned only if they may be a
    row's best match.
    """
    records = _prepare_records(customers, matching.rare_name_rows)
    deduplicated = materialize(
        records.groupBy(*_FIELDS, "namesakes").agg(
            F.min(SOURCE_ROW).alias(SOURCE_ROW), count("*").alias("copies")
        )
    )
    candidates = _generate_candidate_pairs(
        deduplicated, matching.tile_size
    ).unionByName(_find_fuzzy_name_pairs(deduplicated, matching.min_typo_length))
    row_ids = col("a")[SOURCE_ROW], col("b")[SOURCE_ROW]
    pairs_per_copy = when(
        row_ids[0] == row_ids[1], (col("b.copies") - 1) / 2
    ).otherwise(col("b.copies"))
    pairs = candidates.select(
        least(*row_ids).alias("row_a"),
        greatest(*row_ids).alias("row_b"),
        sum(
            _agreement_level(field) * value
            for field, value in zip(_FIELDS, _DIGIT_VALUES)
        ).alias("pattern"),
        (col("a.copies") * pairs_per_copy).alias("weight"),
    )
    pattern_counts = sorted(pairs.groupBy("pattern").sum("weight").collect())
    if not pattern_counts:
        return pairs.select("row_a", "row_b", lit(0.0).alias("match_probability"))

    patterns, counts = map(np.array, zip(*pattern_counts))
    levels = patterns[:, None] // _DIGIT_VALUES % _AGREEMENT_LEVELS
    record_count, common_name_pairs = records.agg(
        count("*"), total(col("namesakes") - 1.0) / 2
    ).first()
    probabilities = _fit_match_probabilities(
        levels,
        counts,
        _estimate_chance_agreement(records),
        common_name_pairs,
        record_count * (record_count - 1) / 2,
    )
    table = pa.table(
        {"pattern": pa.array(patterns, pa.int32()), "match_probability": probabilities}
    )
    # Small enough to broadcast: at most one row per combination of agreement levels.
    pattern_probabilities = broadcast(customers.sparkSession.createDataFrame(table))
    return _propagate_to_duplicates(
        materialize(_prune_pairs(pairs, pattern_probabilities, min_probability)),
        records,
        deduplicated,
    )


def _prune_pairs(
    pairs: DataFrame, pattern_probabilities: DataFrame, min_probability: float
) -> DataFrame:
    """Keep pairs scoring at least ``min_probability``, self-pairs, and each record's best remaining pair."""
    probability = col("match_probability")
    a = col("row_a")
    b = col("row_b")
    # Pack probability and row number into one sort key, with room for any row number. Taking the minimum of a struct
    # would sort all pairs.
    sort_key = (
        (1 - probability).cast("decimal(7,6)") * lit("1e26").cast("decimal(27,0)")
    ).cast("decimal(27,0)")
    scored = pairs.join(
        pattern_probabilities.withColumn("doubt", sort_key), "pattern", "left"
    )
    directed_pairs = scored.withColumn(
        "from_a", explode(lit([True, False]))
    ).withColumns(
        {
            "row": when(col("from_a"), a).otherwise(b),
            "partner": when(col("from_a"), b).otherwise(a),
        }
    )
    required_partner = when((probability >= min_probability) | (a == b), col("partner"))
    retained_pairs = directed_pairs.groupBy(
        "row", required_partner.alias("listed")
    ).agg(
        min_by("partner", col("doubt") + col("partner")).alias("partner"),
        F.max(probability).alias("match_probability"),
    )
    row_ids = "row", "partner"
    return retained_pairs.select(
        least(*row_ids).alias("row_a"), greatest(*row_ids).alias("row_b"), probability
    ).distinct()


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    directed_pairs = pairs.union(pairs.select("row_b", "row_a", "match_probability"))
    candidates = directed_pairs.toDF(SOURCE_ROW, "best_match_row", "match_probability")
    return keep_first(
        candidates, [SOURCE_ROW], struct(-col("match_probability"), "best_match_row")
    )


def _propagate_to_duplicates(
    pairs: DataFrame, records: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    """Propagate each deduplicated record's self-pair and best other match to its exact duplicates."""
    is_self_pair = col("row_a") == col("row_b")
    non_self_pairs = pairs.filter(~is_self_pair)
    pairs_to_propagate = pairs.filter(is_self_pair).union(
        _select_best_matches(non_self_pairs).select(
            SOURCE_ROW, "best_match_row", "match_probability"
        )
    )
    originals = deduplicated.filter(col("copies") > 1).select(
        *_FIELDS, col(SOURCE_ROW).alias("original")
    )
    copies = lookup_join(records, originals, _FIELDS, "inner", match_nulls=True)
    duplicates = copies.filter(col(SOURCE_ROW) > col("original"))
    propagated_pairs = lookup_join(
        duplicates,
        pairs_to_propagate.toDF("original", "partner", "match_probability"),
        ["original"],
        "inner",
    )
    row_ids = SOURCE_ROW, "partner"
    return non_self_pairs.union(
        propagated_pairs.select(
            least(*row_ids), greatest(*row_ids), "match_probability"
        )
    )


def _prepare_records(customers: DataFrame, rare_name_rows: int) -> DataFrame:
    """Select the comparison fields and add ``namesakes``, the name's record count (null unless it is common)."""
    keyed = with_identity_keys(customers).withColumn(
        "signup_date", to_datetime(col("signup_date")).cast("string")
    )
    keyed = materialize(keyed.select(SOURCE_ROW, *_FIELDS))
    name_counts = keyed.groupBy("name_key").agg(count("*").alias("namesakes"))
    return materialize(
        lookup_join(
            keyed, name_counts.filter(col("namesakes") > rare_name_rows), ["name_key"]
        )
    )


def _record() -> Column:
    return struct(*_FIELDS, SOURCE_ROW, "namesakes", "copies")


def _blocking_key(record: Column, fields: Sequence[str]) -> Column:
    values = [record[field] for field in fields]
    return when(coalesce(*values).isNotNull(), xxhash64(lit(str(fields)), *values))


def _share_block(fields: Sequence[str]) -> Column:
    return is_true(_blocking_key(col("a"), fields) == _blocking_key(col("b"), fields))


def _build_block_groups(records: DataFrame, tile_size: int) -> DataFrame:
    """Collect ``members`` per block and ``group``, dropping singleton blocks. ``kind`` is the blocking key's index."""
    blocks = posexplode(
        array(*[_blocking_key(col("record"), fields) for fields in _BLOCKING_KEYS])
    ).alias("kind", "block")
    entries = (
        records.select(_record().alias("record"))
        .select("record", blocks)
        .dropna(subset="block")
    )
    oversized_blocks = (
        entries.groupBy("block")
        .agg(ceil(count("*") / tile_size).alias("groups"))
        .filter(col("groups") > 1)
    )
    with_group_counts = lookup_join(
        entries, materialize(oversized_blocks), ["block"]
    ).fillna(1, "groups")
    group_id = pmod(xxhash64(col("record")[SOURCE_ROW]), col("groups"))
    return (
        with_group_counts.withColumn("group", group_id)
        .repartition("block", "group")
        .groupBy("kind", "block", "groups", "group")
        .agg(
            collect_list("record").alias("members"),
            F.sum("record.copies").alias("rows"),
        )
        .filter((col("groups") > 1) | (col("rows") > 1))
        .drop("rows")
    )


def _generate_candidate_pairs(records: DataFrame, tile_size: int) -> DataFrame:
    """Return the unique pairs (``a``, ``b``) that share a block, including self-pairs for records with duplicates."""
    groups = materialize(_build_block_groups(records, tile_size))
    group_id = col("group")
    tile_keys = ["kind", "block", "group_a", "group_b"]
    num_partitions = get_parallelism(records.sparkSession)
    split_blocks = groups.filter(col("groups") > 1)
    unsplit_blocks = groups.filter(col("groups") == 1)
    left = split_blocks.select(
        "kind",
        "block",
        group_id,
        explode(sequence(group_id, col("groups") - 1)),
        "members",
    )
    right = split_blocks.select(
        "kind", "block", explode(sequence(lit(0), group_id)), group_id, "members"
    )
    left = left.toDF(*tile_keys, "all_a")
    right = right.toDF(*tile_keys, "all_b")
    # Tiles are small in bytes but explode into many pairs, so prevent AQE from coalescing them into one partition.
    tiles = left.repartition(num_partitions, *tile_keys).join(
        right.repartition(num_partitions, *tile_keys).hint("merge"), tile_keys
    )
    tiles = tiles.union(
        unsplit_blocks.select("kind", "block", group_id, group_id, "members", "members")
    )

    a = col("a")[SOURCE_ROW]
    b = col("b")[SOURCE_ROW]
    is_canonical_pair = (
        (col("group_a") < col("group_b")) | (a < b) | ((a == b) & (col("a.copies") > 1))
    )
    for key_index, fields in enumerate(_BLOCKING_KEYS[:-1]):
        is_canonical_pair &= (col("kind") <= key_index) | ~_share_block(fields)
    return (
        tiles.withColumn("a", explode("all_a"))
        .withColumn("b", explode("all_b"))
        .filter(is_canonical_pair)
        .select("a", "b")
    )


@as_step
def _find_fuzzy_name_pairs(records: DataFrame, min_length: int) -> DataFrame:
    """Find fuzzy name matches within each country, excluding pairs that already share a block.

    Uses one representative per name and country, since the name block already links it to the other records.
    """
    eligible = records.filter(
        col("country").isNotNull() & (length("name_key") >= min_length)
    )
    names = keep_first(eligible, ["country", "name_key"], SOURCE_ROW)
    names = materialize(names.select("country", "name_key", _record().alias("record")))
    pairs = find_similar_pairs(names, ["country"], "name_key", _MAX_EDIT_DISTANCE)
    for side in "ab":
        pairs = lookup_join(
            pairs,
            names.toDF("country", f"text_{side}", side),
            ["country", f"text_{side}"],
            "inner",
        )
    for fields in _BLOCKING_KEYS:
        pairs = pairs.filter(~_share_block(fields))
    return pairs.select("a", "b")


def _agreement_level(field: str) -> Column:
    a, b = col("a")[field], col("b")[field]
    level = when(a.isNull() | b.isNull(), _UNKNOWN)
    if field == "name_key":
        level = level.when((a == b) & col("a.namesakes").isNotNull(), _SAME_BUT_COMMON)
        level = level.when(levenshtein(a, b, _MAX_EDIT_DISTANCE) > 0, _CLOSE)
    return level.when(a == b, _SAME).otherwise(_DIFFERENT)


def _estimate_chance_agreement(records: DataFrame) -> np.ndarray:
    """Estimate each attribute's u-probability (agreement rate over all record pairs) from its value frequencies."""
    frequency = col("count").cast("double")
    value_counts = (
        records.unpivot([], list(_ATTRIBUTES), "field", "value")
        .dropna()
        .groupBy("field", "value")
        .count()
    )
    agreement_rate = (F.sum(frequency * (frequency - 1)) + 1) / (
        F.sum(frequency) * (F.sum(frequency) - 1) + 2
    )
    u_probabilities = dict(value_counts.groupBy("field").agg(agreement_rate).collect())
    return np.array([u_probabilities.get(field, 0.5) for field in _ATTRIBUTES])


def _fit_match_probabilities(
    patterns: np.ndarray,
    counts: np.ndarray,
    u_probabilities: np.ndarray,
    common_name_pairs: float,
    total_pairs: float,
) -> np.ndarray:
    """Estimate each pattern's match probability with EM. Non-candidate pairs are treated as non-matches."""

    def build_level_rates(
        same_name: float, close_name: float, common_name: float, agreement: np.ndarray
    ) -> np.ndarray:
        name_rates = [
            max(1 - same_name - close_name - common_name, 0.01),
            close_name,
            same_name,
            common_name,
        ]
        return np.vstack(
            [
                name_rates,
                np.column_stack(
                    [1 - agreement, 0 * agreement, agreement, 0 * agreement]
                ),
            ]
        )

    # Pair counts and per-field agreement level rates for each class (non-match, updated, re-entered). These are
    # initial estimates, except for the non-match attribute rates, which are known.
    class_sizes = np.array([total_pairs, counts.sum() / 2, counts.sum() / 2])
    chance_name_rate = 0.1 / total_pairs
    rates = np.array(
        [
            build_level_rates(
                chance_name_rate,
                chance_name_rate,
                chance_name_rate + common_name_pairs / total_pairs,
                u_probabilities,
            ),
            build_level_rates(0.7, 0.05, 0.01, np.maximum(u_probabilities, 0.9)),
            build_level_rates(
                0.7,
                0.29,
                0.0,
                np.where(np.array(_ATTRIBUTES) == "country", 0.99, u_probabilities),
            ),
        ]
    )
    level_mask = patterns[:, :, None] == np.arange(_UNKNOWN)
    # Learn attribute agreement rates only from pairs with a fuzzy or rare exact name match. The others were selected
    # by their attributes, and in a large block most are non-matches that would dominate one of the match classes.
    training_mask = level_mask.copy()
    training_mask[~np.isin(patterns[:, 0], [_CLOSE, _SAME]), 1:] = False
    for _ in range(_FIT_ITERATIONS):
        likelihood = class_sizes * np.where(level_mask[:, None], rates, 1).prod(
            axis=(2, 3)
        )
        posterior = likelihood / likelihood.sum(axis=1, keepdims=True)
        expected_counts = (
            np.einsum("p,pk,pfl->kfl", counts, posterior, training_mask) + 0.1
        )
        class_sizes[1:] = counts @ posterior[:, 1:] + 0.1
        rates[1:] = expected_counts[1:] / expected_counts[1:].sum(axis=2, keepdims=True)
        rates[0, 0, [_CLOSE, _SAME]] = (
            expected_counts[0, 0, [_CLOSE, _SAME]] / total_pairs
        )
        # A re-entered company is identified by name alone, and a common name is not distinctive enough.
        rates[2, 0, _SAME_BUT_COMMON] = 0
    return (1 - posterior[:, 0]).round(6)

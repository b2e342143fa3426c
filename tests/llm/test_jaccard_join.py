from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from accountlens.llm import queries
from accountlens.llm.jaccard_join import (
    _CandidateLinker,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from accountlens.llm.parity_sketch import Sketcher, compute_bit_sketches
from tests.brute_force import find_connected_components
from tests.helpers import assert_same_rows, make_df, get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_jaccard_join(documents: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, shingle_set(text)) for doc_id, text in documents]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    component_ids = find_connected_components(
        [(a, b) for (a, x), (b, y) in pairs if 7 * len(x & y) >= 3 * (len(x) + len(y))]
    )
    return [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.integers(0, 2**32),
    st.sampled_from([8, 60, 64]),
)
def test_sets_at_threshold_share_join_key_after_pruning(
    num_shared, split_ratio, seed, hash_bits
):
    rng = np.random.default_rng(seed)
    # Narrow hashes fall into only a few segments, simulating a skewed hash distribution.
    elements = rng.permutation(
        np.unique(rng.integers(1 << hash_bits, size=999, dtype=np.uint64))
    )
    num_shared = min(num_shared, len(elements) * 3 // 4)
    num_left_only = int(split_ratio * (num_shared // 3))
    left = np.sort(elements[: num_shared + num_left_only])
    right = np.sort(elements[num_left_only : num_shared + num_shared // 3])
    sketcher = Sketcher(5, 0.75)
    retained_keys = [
        {
            key
            for keys, num_prunable in sketcher.join_keys(hashes)
            for key in np.sort(keys)[num_prunable:]
        }
        for hashes in (left, right)
    ]
    assert sketcher.are_similar(left, right) and retained_keys[0] & retained_keys[1]
    assert (
        np.bitwise_count(np.bitwise_xor(*compute_bit_sketches([left, right]))).sum()
        <= num_shared // 3
    )


def test_clusters_chains_and_shared_passages_match_brute_force(spark):
    rng = random.Random(1)

    def generate_words(count: int) -> list[str]:
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    def replace_random_words(base: list[str], num_edits: int) -> list[str]:
        edit_indices = rng.sample(range(len(base)), num_edits)
        return [
            generate_words(1)[0] if index in edit_indices else word
            for index, word in enumerate(base)
        ]

    cluster_base = generate_words(100)
    passage = generate_words(60)
    chain_base = generate_words(200)
    word_lists = [
        replace_random_words(cluster_base, rng.randint(0, 3)) for _ in range(150)
    ]
    word_lists += [passage + generate_words(rng.randint(8, 25)) for _ in range(100)]
    word_lists += [
        chain_base[start : start + 39] for start in (0, 5, 10, 15, 21, 26, 31)
    ]
    word_lists += [
        base[:size]
        for base in map(generate_words, range(5, 70))
        for size in (len(base), 4 + (len(base) - 4) * 3 // 4)
    ]
    documents = list(
        zip(rng.sample(range(-500, 500), len(word_lists)), map(" ".join, word_lists))
    )
    actual = find_near_duplicate_groups(
        make_df(spark, "doc_id long, text string", documents), block_weight=8_000
    )
    assert_same_rows(actual.collect(), brute_force_jaccard_join(documents))


def test_skips_pairwise_comparison_when_documents_only_share_a_passage(
    spark, monkeypatch
):
    passage = " ".join(f"shared{n}" for n in range(100))
    texts = [
        " ".join([passage, *(f"own{doc_id}-{n}" for n in range(40))])
        for doc_id in range(300)
    ]
    monkeypatch.delattr(_CandidateLinker, "_tiles")
    actual = find_near_duplicate_groups(
        make_documents_df(spark, texts), block_weight=8_000
    )
    assert rows(actual) == [(doc_id, 136, doc_id) for doc_id in range(300)]


def test_edge_case_documents_match_brute_force(spark, many_tasks):
    documents = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "ONE",
                "É",
                "é",
                "a b",
                "a\x0bB\n",
                "a b",
                "b a",
            ]
        )
    ]
    documents += [(None, "one"), (50, "again"), (50, "again"), (60, "a b"), (60, "b a")]
    input_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", documents),
        "component_id",
        "key",
        "label",
    )
    assert_same_rows(
        find_near_duplicate_groups(input_df).collect(),
        brute_force_jaccard_join(documents),
    )


def test_keeps_first_document_per_group_and_preserves_columns(spark):
    input_df = with_conflicting_columns(
        make_documents_df(spark, ["x y", None, "X  Y", None, "z"]), "_repeat"
    )
    assert rows(drop_near_duplicates(input_df), "doc_id", "_repeat") == [
        (n, "mine") for n in (0, 1, 3, 4)
    ]


def test_deduplicates_rows_with_same_id_and_text(spark, many_tasks):
    documents = [
        (1, "x y", "b"),
        (1, "x y", "a"),
        (1, "other", "c"),
        (2, "x y", "d"),
        (2, "x y", "d"),
        (3, "z", "e"),
    ]
    documents += [(4, None, None)] * 50 + [(None, "x y", "f")] * 2
    input_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", documents), "_rank"
    )
    deduplicated = drop_near_duplicates(input_df.selectExpr("*", "map(1, 2) AS tags"))
    expected = [
        (1, "x y", "a"),
        (1, "other", "c"),
        (3, "z", "e"),
        (4, None, None),
        *[(None, "x y", "f")] * 2,
    ]
    assert deduplicated.columns == [
        *input_df.columns,
        "tags",
    ] and "WindowGroupLimit" in get_physical_plan(deduplicated)
    assert_same_rows(
        deduplicated.select("doc_id", "text", "source").collect(), expected
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_near_duplicates_query_matches_brute_force(spark, small_tables):
    documents = (
        queries.read_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.near_duplicates(spark, small_tables).collect(),
        brute_force_jaccard_join(documents),
    )

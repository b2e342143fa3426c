from __future__ import annotations

import math

import numpy as np
import pytest

from accountlens.llm import queries
from accountlens.llm.exact_search import VerticalBlock, exact_top_k
from accountlens.llm.multi_index import Codebooks, build_index, search_index
from accountlens.llm.vectors import recall
from tests.helpers import assert_same_rows, make_df, run_sql
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (None, [1.0, 1.0]),
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
]
VALID_VECTORS = [
    (1, [1.0, 0.0]),
    (2, [2.0]),
    (3, [0.5, 0.5, 4.0]),
    (4, [-1.0, 0.0]),
    (5, [2.0, 0.0]),
    (5, [2.0, 0.0]),
]
ZERO_VECTORS = [(6, [0.0, 0.0]), (7, [])]


def brute_force_top_k(
    vectors: list[tuple], query_vectors: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in dict(query_vectors).items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return hits


def test_exact_search_handles_ties_across_blocks(spark, many_tasks):
    matrix = np.random.default_rng(1).integers(-2, 3, (300, 10))
    matrix[::3] = matrix[0]
    vectors = list(enumerate((matrix * 100_000_001).tolist()))
    vectors_df = make_df(spark, "vec_id long, embedding array<long>", vectors)
    block_options = {
        "rows_per_block": 70,
        "queries_per_block": 16,
        "dimensions_per_step": 3,
    }
    actual_df = exact_top_k(
        vectors_df, vectors_df.filter("vec_id % 7 = 0"), 5, **block_options
    )
    assert_same_rows(actual_df.collect(), brute_force_top_k(vectors, vectors[::7], 5))


def test_bounds_prune_most_candidates_and_keep_true_neighbours():
    matrix = np.random.default_rng(2).normal(size=(2_000, 32)) * np.geomspace(
        0.05, 3, 32
    )
    block = VerticalBlock(matrix, 8)
    for query in matrix[:20]:
        candidates = block.survivors(query, np.arange(len(matrix)), 10)
        assert (
            set(np.argsort(-matrix @ query)[:10]) <= set(candidates)
            and len(candidates) < 20
        )


def test_exact_search_handles_edge_case_vectors(spark):
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, VALID_VECTORS + ZERO_VECTORS + INVALID_VECTORS),
        "id",
        "vector",
        "score",
        "row_block",
    )
    assert_same_rows(
        exact_top_k(vectors_df, vectors_df, 50).collect(),
        brute_force_top_k(
            VALID_VECTORS + ZERO_VECTORS, VALID_VECTORS + ZERO_VECTORS, 50
        ),
    )


def test_exact_neighbours_query_matches_reference_sql(spark, tables):
    expected = run_sql(queries.EXACT_NEIGHBOURS_SQL, tables)
    assert_same_rows(
        queries.exact_neighbours(spark, tables).collect(),
        zip(*expected.to_pydict().values()),
    )


def test_traverses_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(3)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    cell_sizes = [2 * (cell % 3 > 0) for cell in range(35)]
    expected_cells = [
        cell
        for cell in np.argsort(np.add.outer(*codebooks.distances(query)).ravel())
        if cell_sizes[cell]
    ]
    assert codebooks.traverse(query, cell_sizes, 1_000) == expected_cells
    assert codebooks.traverse(query, cell_sizes, 7) == expected_cells[:4]


def test_index_finds_neighbours_across_shards_and_in_skewed_cell(spark, many_tasks):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(20, 12))[rng.integers(20, size=900)] + 0.3 * rng.normal(
        size=(900, 12)
    )
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors)
    index = build_index(vectors_df, sample_size=400)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    hits = search_index(
        index, queries_df, 10, entries_per_shard=100, queries_per_block=40
    ).collect()
    expected_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(vectors, vectors[::5], 10)
    }
    actual_pairs = {(row.query_id, row.vec_id) for row in hits}
    assert index.cell_sizes.sum() == 900 and len(hits) == len(actual_pairs) == len(
        expected_pairs
    )
    assert len(actual_pairs & expected_pairs) >= 0.9 * len(expected_pairs)
    assert [row.score for row in hits] == pytest.approx(
        [matrix[row.query_id] @ matrix[row.vec_id] for row in hits]
    )


def test_index_handles_edge_case_vectors(spark):
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, VALID_VECTORS + ZERO_VECTORS + INVALID_VECTORS),
        "id",
        "cell",
        "shard",
    )
    assert_same_rows(
        search_index(build_index(vectors_df), vectors_df, 20).collect(),
        brute_force_top_k(VALID_VECTORS, VALID_VECTORS, 20),
    )


def test_approximate_neighbours_query_meets_recall_target(spark, tables):
    embeddings = (
        queries.read_table(spark, tables, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    ground_truth = brute_force_top_k(
        embeddings, [row for row in embeddings if row.vec_id % 20 == 0], 20
    )
    exact_df = make_df(
        spark, "query_id long, rank int, vec_id long, score double", ground_truth
    )
    assert recall(queries.approximate_neighbours(spark, tables), exact_df) >= 0.9


@pytest.mark.parametrize("vectors", [[], VALID_VECTORS[:1]])
def test_returns_empty_result_when_no_neighbours_exist(spark, vectors):
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors)
    assert exact_top_k(vectors_df, vectors_df, 3).isEmpty()
    assert search_index(build_index(vectors_df), vectors_df, 3).isEmpty()

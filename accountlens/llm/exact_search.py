"""Exact top-k search by inner product, using columnar branch and bound.

Based on de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002). A block of candidates is
stored one dimension per row, and scores are accumulated a few dimensions at a time. The remaining dimensions can
add at most the product of the query's and the candidate's residual norms, so candidates that cannot reach the
k-th best score are pruned and the rest are compacted.

Queries and candidates are both hash-partitioned into blocks, and Spark processes every pair of blocks. Neither side
is broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from accountlens.llm.frames import hash_bucket, explode_buckets
from accountlens.llm.vectors import (
    as_matrix,
    top_k_rows,
    has_integers,
    build_hits_table,
    merge_hits,
    filter_valid_vectors,
)

# Widen bounds by this fraction of the maximum possible score, so rounding error never prunes a true neighbour.
_ROUNDING = 1e-9


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    rows_per_block: int = 16_384,
    queries_per_block: int = 4_096,
    dimensions_per_step: int = 16,
) -> DataFrame:
    """Return each query's top ``k`` by inner product as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Ties go to the smaller id, and rows with the query's own id are excluded. If both sides have integer vectors,
    scores are exact integers and must fit in 64 bits. Block sizes limit memory use and do not affect results.

    Rows with a null id, a null vector or a null or non-finite component are skipped. Shorter vectors are treated as
    zero-padded. Duplicate candidates are listed separately, duplicate queries are deduplicated, and a query with
    fewer than ``k`` candidates returns all of them. Other columns are ignored.
    """
    vector_df = filter_valid_vectors(vectors, id_column, vector_column)
    query_df = filter_valid_vectors(queries, id_column, vector_column).distinct()
    dtype, score_type = (
        (np.int64, "long")
        if has_integers(vector_df) and has_integers(query_df)
        else (np.float64, "double")
    )
    row_blocks = max(1, math.ceil(vectors.count() / rows_per_block))
    query_blocks = max(1, math.ceil(queries.count() / queries_per_block))

    def search_tile(candidates: pa.Table, query_batch: pa.Table) -> pa.Table:
        if not (candidates.num_rows and query_batch.num_rows):
            return build_hits_table(
                np.zeros(1, np.int64), [(np.empty(0, np.int64), np.empty(0, dtype))]
            )
        ids = candidates["id"].to_numpy()
        query_ids = query_batch["query_id"].to_numpy()
        matrix = as_matrix(candidates["vector"], dtype=dtype)
        block = VerticalBlock(matrix, dimensions_per_step)
        hits = []
        for query_id, query in zip(
            query_ids, as_matrix(query_batch["query"], matrix.shape[1], dtype)
        ):
            indices = block.survivors(query, np.flatnonzero(ids != query_id), k)
            hits.append(top_k_rows(ids[indices], matrix[indices], query, k))
        return build_hits_table(query_ids, hits)

    tile_keys = ["row_block", "query_block"]
    vector_df = vector_df.select(
        "*", hash_bucket(row_blocks, "id"), explode_buckets(query_blocks)
    ).toDF("id", "vector", *tile_keys)
    query_df = query_df.select(
        "*", explode_buckets(row_blocks), hash_bucket(query_blocks, "id")
    ).toDF("query_id", "query", *tile_keys)
    tiles = vector_df.groupBy(tile_keys).cogroup(query_df.groupBy(tile_keys))
    return merge_hits(
        tiles.applyInArrow(
            search_tile, f"query_id long, vec_id long, score {score_type}"
        ),
        k,
    )


class VerticalBlock:
    """Candidate vectors stored by dimension, with their residual norms after each step."""

    def __init__(self, matrix: np.ndarray, dimensions_per_step: int) -> None:
        columns = matrix.T.astype(np.float64)
        # Sort dimensions by descending sum of squares, which tightens the bounds fastest.
        self._order = np.argsort(-np.square(columns).sum(axis=1))
        self._columns = np.ascontiguousarray(columns[self._order])
        self._steps = [
            slice(i, i + dimensions_per_step)
            for i in range(0, len(columns), dimensions_per_step)
        ]
        self._mass_left = [
            np.linalg.norm(self._columns[step.stop :], axis=0) for step in self._steps
        ]
        self._largest_norm = np.linalg.norm(columns, axis=0).max()

    def survivors(self, query: np.ndarray, indices: np.ndarray, k: int) -> np.ndarray:
        """Prune the candidate ``indices`` whose upper bound cannot reach the top ``k`` and return the rest."""
        query = query[self._order].astype(np.float64)
        tolerance = _ROUNDING * np.linalg.norm(query) * self._largest_norm
        partial_scores = np.zeros(len(indices))
        threshold = -np.inf
        for step, residual_norms in zip(self._steps, self._mass_left):
            if len(indices) <= k:
                break
            partial_scores += query[step] @ self._columns[step].take(indices, axis=1)
            top_k = indices[np.argpartition(partial_scores, -k)[-k:]]
            threshold = max(
                threshold, (query @ self._columns[:, top_k]).min() - tolerance
            )
            pruned = (
                partial_scores
                + np.linalg.norm(query[step.stop :]) * residual_norms[indices]
                < threshold
            )
            indices = indices[~pruned]
            partial_scores = partial_scores[~pruned]
        return indices

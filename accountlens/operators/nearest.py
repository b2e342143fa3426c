"""Approximate nearest-neighbour search over sparse vectors by cosine similarity.

MLlib's k-means partitions the ``n`` targets into about ``sqrt(n)`` cells. Each query searches its nearest cell
exhaustively, then the next three, the next twelve, and so on, unless its match is already within tolerance of the
maximum similarity. The search stops when probing more cells improves only a small fraction of the queries.

A vector is a row of ``id``, ``dimensions`` (distinct integers) and ``weights`` (positive numbers).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import keep_first
from accountlens.workspace import as_step, materialize

_QUERIES_PER_GROUP = 8_192
_MATMUL_BATCH_ROWS = 1_024
_K_MEANS_ITERATIONS = 8


@as_step
def nearest_by_cosine(
    queries: DataFrame,
    targets: DataFrame,
    tolerance: float,
    coverage: float,
    shard_size: int = 512,
    routing_width: int = 256,
) -> DataFrame:
    """Match each query ``id`` to a ``target_id`` with their exact cosine ``similarity``; empty if there are no targets.

    For roughly a ``coverage`` fraction of the queries or more, the match is within ``tolerance`` of the best. Vectors
    are projected to ``routing_width`` dimensions for cell assignment; similarities use the original vectors. A task
    holds ``shard_size`` targets at a time. ``queries`` is scanned several times.
    """
    targets = materialize(
        targets.groupBy("dimensions", "weights").agg(F.min("id").alias("id"))
    )
    if not (num_targets := targets.count()):
        return _as_self_matches(queries).limit(0)
    centroids = _fit_centroids(targets, math.isqrt(num_targets) + 1, routing_width)
    indexed_targets = materialize(_assign_cells(targets, centroids, range(1)))

    stop_threshold = (1 - coverage) * queries.count()
    ranks = range(1)
    best_matches = materialize(
        _select_best_matches(
            _search_cells(
                _assign_cells(queries, centroids, ranks), indexed_targets, shard_size
            )
        )
    )
    while ranks.stop < len(centroids):
        ranks = range(ranks.stop, 4 * ranks.stop)
        pending_queries = queries.join(
            best_matches.filter(col("similarity") >= 1 - tolerance), "id", "left_anti"
        )
        previous_scores = best_matches.select("id", col("similarity").alias("before"))
        best_matches = materialize(
            _select_best_matches(
                best_matches.union(
                    _search_cells(
                        _assign_cells(pending_queries, centroids, ranks),
                        indexed_targets,
                        shard_size,
                    )
                )
            )
        )
        gain = col("similarity") - coalesce("before", lit(-1.0))
        num_improved = (
            best_matches.join(previous_scores, "id", "left")
            .filter(gain > tolerance)
            .count()
        )
        if (
            num_improved <= stop_threshold
            and pending_queries.join(best_matches, "id", "left_anti").isEmpty()
        ):
            break
    return best_matches


def _as_self_matches(queries: DataFrame) -> DataFrame:
    return queries.select(
        "id", col("id").alias("target_id"), lit(None).cast("double").alias("similarity")
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    return keep_first(matches, ["id"], struct(-col("similarity"), "target_id"))


def _flatten_dimensions(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(vectors["dimensions"]).to_numpy()


def _normalize_entries(
    vectors: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors in coordinate (COO) format: row indices, dimensions and weights."""
    row_idx = np.repeat(
        np.arange(vectors.num_rows),
        pc.list_value_length(vectors["dimensions"]).to_numpy(),
    )
    weights = pc.list_flatten(vectors["weights"]).to_numpy().astype(float)
    return (
        row_idx,
        _flatten_dimensions(vectors),
        weights / np.sqrt(np.bincount(row_idx, weights**2))[row_idx],
    )


def _to_normalized_matrix(vectors: pa.Table, selected_dims: np.ndarray) -> np.ndarray:
    """Return the L2-normalized vectors as a dense matrix over ``selected_dims``, which must be sorted."""
    row_idx, dims, weights = _normalize_entries(vectors)
    is_selected = np.isin(dims, selected_dims)
    matrix = np.zeros((vectors.num_rows, len(selected_dims)))
    matrix[row_idx[is_selected], np.searchsorted(selected_dims, dims[is_selected])] = (
        weights[is_selected]
    )
    return matrix


def _iter_projected_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of rows with their L2-normalized vectors feature-hashed into ``width`` columns."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _MATMUL_BATCH_ROWS):
            chunk = batch.slice(offset, _MATMUL_BATCH_ROWS)
            row_idx, dims, weights = _normalize_entries(chunk)
            yield chunk, np.bincount(
                row_idx * width + dims % width, weights, chunk.num_rows * width
            ).reshape(-1, width)


def _fit_centroids(targets: DataFrame, num_cells: int, width: int) -> np.ndarray:
    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"point": list(points)})
            for _, points in _iter_projected_batches(batches, width)
        )

    points = materialize(targets.mapInArrow(project_batches, "point array<double>"))
    k_means = KMeans(
        k=num_cells, initMode="random", maxIter=_K_MEANS_ITERATIONS, seed=0
    )
    return np.array(
        k_means.fit(
            points.select(array_to_vector(col("point")).alias("features"))
        ).clusterCenters()
    )


def _assign_cells(vectors: DataFrame, centroids: np.ndarray, ranks: range) -> DataFrame:
    """Return one row per vector and ``cell`` whose rank by centroid distance is in ``ranks``."""
    bias = np.square(centroids).sum(axis=1) / 2

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, points in _iter_projected_batches(batches, centroids.shape[1]):
            nearest_cells = np.argsort(
                bias - points @ centroids.T, axis=1, kind="stable"
            )[:, ranks.start : ranks.stop]
            yield chunk.append_column(
                "cell", pa.array(list(nearest_cells), pa.list_(pa.int64()))
            )

    routed = vectors.mapInArrow(
        route_batches, f"{vectors.schema.toDDL()}, cell array<bigint>"
    )
    return routed.withColumn("cell", explode("cell"))


def _search_cells(
    probes: DataFrame, indexed_targets: DataFrame, shard_size: int
) -> DataFrame:
    """Find each query's best target in every shard of its probed cells. Shards are replicated per query group."""

    def assign_blocks(
        vectors: DataFrame, hashed_col: str, replicated_col: str
    ) -> DataFrame:
        block_keys = {
            hashed_col: pmod(xxhash64("id"), hashed_col),
            replicated_col: explode(sequence(lit(0), col(replicated_col) - 1)),
        }
        with_block_keys = lookup_join(
            vectors, block_counts, ["cell"], "inner"
        ).withColumns(block_keys)
        return with_block_keys.withColumn("is_target", lit(hashed_col == "shard"))

    probes = materialize(probes)
    group_counts = probes.groupBy("cell").agg(
        ceil(count("*") / _QUERIES_PER_GROUP).alias("group")
    )
    block_counts = group_counts.join(
        indexed_targets.groupBy("cell").agg(
            ceil(count("*") / shard_size).alias("shard")
        ),
        "cell",
    )
    combined = assign_blocks(probes, "group", "shard").unionByName(
        assign_blocks(indexed_targets, "shard", "group")
    )
    return combined.groupBy("cell", "shard", "group").applyInArrow(
        _best_in_shard, _as_self_matches(probes).schema
    )


def _best_in_shard(meeting: pa.Table) -> pa.Table:
    queries = meeting.filter(pc.invert(meeting["is_target"]))
    targets = meeting.filter(meeting["is_target"])
    if not queries.num_rows or not targets.num_rows:
        empty_ids = meeting["id"][:0]
        return pa.table(
            {
                "id": empty_ids,
                "target_id": empty_ids,
                "similarity": pa.array([], pa.float64()),
            }
        )
    shared_dims = np.intersect1d(
        _flatten_dimensions(queries), _flatten_dimensions(targets)
    )
    targets = targets.sort_by("id")
    similarity = (
        _to_normalized_matrix(queries, shared_dims)
        @ _to_normalized_matrix(targets, shared_dims).T
    )
    best_target_ids = targets["id"].take(similarity.argmax(axis=1))
    return pa.table(
        {
            "id": queries["id"],
            "target_id": best_target_ids,
            "similarity": similarity.max(axis=1).clip(max=1),
        }
    )

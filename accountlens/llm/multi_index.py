"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Based on Babenko and Lempitsky, "The Inverted Multi-Index" (2012). Each half of a vector is quantized with its own
codebook, and the pair of codes identifies the vector's cell. A query pops cells from a heap in order of distance
(the sum of its negated inner products with the two centroids) until it has enough candidates. The candidates are
then reranked using the original vectors.

The number of candidates needed depends on the data, so it is calibrated by running an exact search over all rows for
a sample of queries.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    exists,
    greatest,
    lit,
    size,
    xxhash64,
)

from accountlens.llm.exact_search import exact_top_k
from accountlens.llm.frames import bounded_sample, hash_bucket, explode_buckets
from accountlens.llm.ragged import lengths_to_offsets, run_offsets, concat_ranges
from accountlens.llm.vectors import (
    as_matrix,
    top_k_rows,
    build_hits_table,
    merge_hits,
    filter_valid_vectors,
)
from accountlens.operators.joins import lookup_join
from accountlens.session import get_parallelism
from accountlens.workspace import materialize

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_ITERATIONS = 10
_MATMUL_BATCH_ROWS = 4_096


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, matrix: np.ndarray) -> np.ndarray:
        """Return the cell id of each row."""
        left, right = np.hsplit(matrix, [self.first.shape[1]])
        return _nearest_centroids(left, self.first) * len(
            self.second
        ) + _nearest_centroids(right, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances from each query half to its centroids. A cell's distance is the sum over both halves."""
        left, right = np.split(query, [self.first.shape[1]])
        return -(self.first @ left), -(self.second @ right)

    def traverse(
        self, query: np.ndarray, cell_sizes: list[int], num_candidates: int
    ) -> list[int]:
        """Return non-empty cells, nearest to the query first, until they cover ``num_candidates`` entries."""
        distances = self.distances(query)
        row_codes, column_codes = (
            np.argsort(half, kind="stable").tolist() for half in distances
        )
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        visited = []
        num_columns = len(column_codes)
        while heap and num_candidates > 0:
            _, row, column = heapq.heappop(heap)
            cell = row_codes[row] * num_columns + column_codes[column]
            if cell_sizes[cell]:
                visited.append(cell)
                num_candidates -= cell_sizes[cell]
            if column + 1 < num_columns:
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(row_codes):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
        return visited


@dataclass(frozen=True)
class MultiIndex:
    """The codebooks, all valid rows with their assigned ``cell``, and the size of each cell."""

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    entries_per_cell: int = 8,
    max_centroids: int = 1_024,
    sample_size: int = 32_768,
) -> MultiIndex:
    """Index all valid rows, fitting the codebooks on at most ``sample_size`` rows sampled by id hash.

    Codebook size grows with the square root of the row count, up to ``max_centroids``. This limits the cell size
    table sent to tasks to ``max_centroids ** 2`` entries. Beyond that, cells grow and are still scanned in full.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded, duplicate rows are indexed separately, and other columns are ignored.
    """
    valid_vectors = _nonzero_vectors(vectors, id_column, vector_column)
    num_rows, dim = valid_vectors.agg(
        count("*"), greatest(F.max(size("vector")), lit(2))
    ).first()
    sample = as_matrix(
        bounded_sample(valid_vectors, "id", sample_size, num_rows).toArrow()["vector"],
        dim,
    )
    num_centroids = min(math.isqrt(num_rows // entries_per_cell) + 1, max_centroids)
    codebooks = Codebooks(
        *(_k_means(half, num_centroids) for half in np.hsplit(sample, [dim // 2]))
    )

    @arrow_udf("long")
    def assign_cell(vector: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells_of(as_matrix(vector, codebooks.width)))

    entries = materialize(valid_vectors.withColumn("cell", assign_cell("vector")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(codebooks, entries, cell_sizes)


def search_index(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    target_recall: float = 0.96,
    trial_queries: int = 200,
    entries_per_shard: int = 16_384,
    queries_per_block: int = 1_024,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    The number of candidates to rerank is calibrated to reach ``target_recall`` on a sample of ``trial_queries``
    queries. The index is sharded by cell range, and a large cell can span several shards. Each query is routed only
    to the shards containing its cells, and hot shards are replicated once per block of queries.

    Ties are broken by smallest id, and entries with the query's own id are excluded. Queries that would be invalid
    for indexing return no rows, and duplicate queries are searched once. A query with fewer than ``k`` candidates
    returns all of them.
    """
    spark = queries.sparkSession
    valid_queries = materialize(
        _nonzero_vectors(queries, id_column, vector_column).distinct()
    )
    rerank_size = max(
        _estimate_rerank_size(index, valid_queries, k, target_recall, trial_queries),
        2 * k,
    )
    codebooks = index.codebooks
    cell_layout = spark.sparkContext.broadcast(
        (index.cell_sizes, lengths_to_offsets(index.cell_sizes))
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, starts = cell_layout.value
        size_list = sizes.tolist()
        for batch in batches:
            for row, query in enumerate(as_matrix(batch["query"], codebooks.width)):
                cells = np.sort(
                    np.array(
                        codebooks.traverse(query, size_list, rerank_size), np.int32
                    )
                )
                first_shard = starts[cells] // entries_per_shard
                last_shard = (starts[cells + 1] - 1) // entries_per_shard
                shards = concat_ranges(first_shard, last_shard - first_shard + 1)
                offsets = run_offsets(shards)
                probe_cells = pa.ListArray.from_arrays(
                    offsets, np.repeat(cells, last_shard - first_shard + 1)
                )
                replicated = batch.take(np.full(len(probe_cells), row))
                yield replicated.append_column(
                    "shard", pa.array(shards[offsets[:-1]])
                ).append_column("cells", probe_cells)

    @arrow_udf("long")
    def assign_shard(cell: pa.Array, salt: pa.Array) -> pa.Array:
        sizes, starts = cell_layout.value
        return pa.array(
            (starts[cell.to_numpy()] + salt.to_numpy() % sizes[cell.to_numpy()])
            // entries_per_shard
        )

    def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
        if not (entries.num_rows and probes.num_rows):
            return build_hits_table(
                np.zeros(1, np.int64), [(np.empty(0, np.int64), np.empty(0))]
            )
        entries = entries.sort_by("cell")
        ids = entries["id"].to_numpy()
        cells = entries["cell"].to_numpy()
        matrix = as_matrix(entries["vector"])
        query_ids = probes["query_id"].to_numpy()
        hits = []
        for query_id, query, probe_cells in zip(
            query_ids, as_matrix(probes["query"], matrix.shape[1]), probes["cells"]
        ):
            starts, ends = (
                np.searchsorted(cells, probe_cells.values.to_numpy(), side)
                for side in ("left", "right")
            )
            candidate_rows = concat_ranges(starts, ends - starts)
            candidate_rows = candidate_rows[ids[candidate_rows] != query_id]
            hits.append(
                top_k_rows(ids[candidate_rows], matrix[candidate_rows], query, k)
            )
        return build_hits_table(query_ids, hits)

    query_vectors = valid_queries.select(
        col("id").alias("query_id"), col("vector").cast("array<double>").alias("query")
    )
    probes = materialize(
        query_vectors.repartition(get_parallelism(spark), "query_id").mapInArrow(
            route_queries,
            "query_id long, query array<double>, shard long, cells array<int>",
        )
    )
    block_counts = materialize(
        probes.groupBy("shard").agg(
            ceil(count("*") / queries_per_block).alias("blocks")
        )
    )
    sharded = index.entries.withColumn("shard", assign_shard("cell", xxhash64("id")))
    entries = lookup_join(sharded, block_counts, ["shard"], "inner").withColumn(
        "block", explode_buckets(col("blocks"))
    )
    probes = lookup_join(probes, block_counts, ["shard"]).withColumn(
        "block", hash_bucket(col("blocks"), "query_id")
    )
    entries, probes = (
        df.drop("blocks").groupBy("shard", "block") for df in (entries, probes)
    )
    return merge_hits(entries.cogroup(probes).applyInArrow(rerank, _HITS_SCHEMA), k)


def _nonzero_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    return filter_valid_vectors(df, id_column, vector_column).filter(
        exists("vector", lambda x: x != 0)
    )


def _estimate_rerank_size(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    trial_queries: int,
) -> int:
    """Estimate the number of candidates needed to reach ``target_recall``, using a sample of the queries."""
    sample = materialize(bounded_sample(queries, "id", trial_queries, queries.count()))
    # Small enough to broadcast: at most k rows per sampled query.
    ground_truth = broadcast(exact_top_k(index.entries, sample, k, "id", "vector"))
    neighbour_cells = (
        index.entries.select(col("id").alias("vec_id"), "cell")
        .join(ground_truth, "vec_id")
        .distinct()
    )
    cells_by_query = dict(
        neighbour_cells.groupBy("query_id").agg(collect_list("cell")).collect()
    )

    sample_table = sample.toArrow()
    required_sizes = []
    for query_id, query in zip(
        sample_table["id"].to_pylist(),
        as_matrix(sample_table["vector"], index.codebooks.width),
    ):
        distances = np.add.outer(*index.codebooks.distances(query)).ravel()
        for cell in cells_by_query.get(query_id, []):
            required_sizes.append(
                index.cell_sizes[distances <= distances[cell]].sum()
                - index.cell_sizes[cell]
                + 1
            )
    return (
        int(np.quantile(required_sizes, target_recall, method="higher"))
        if required_sizes
        else 0
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    bias = np.square(centroids).sum(axis=1) / 2
    batches = np.array_split(points, 1 + len(points) // _MATMUL_BATCH_ROWS)
    return np.concatenate(
        [(batch @ centroids.T - bias).argmax(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit up to ``num_clusters`` centroids to the distinct points, always returning at least one."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = points[:num_clusters].copy()
    for _ in range(_ITERATIONS):
        nearest = _nearest_centroids(points, centroids)
        order = np.argsort(nearest, kind="stable")
        offsets = run_offsets(nearest[order])
        centroids[nearest[order[offsets[:-1]]]] = (
            np.add.reduceat(points[order], offsets[:-1]) / np.diff(offsets)[:, None]
        )
    return centroids

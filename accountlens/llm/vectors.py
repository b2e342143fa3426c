"""Shared helpers for exact and approximate vector search."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, forall, lit, row_number
from pyspark.sql.types import IntegralType


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector``, dropping rows where either is null or any component is null or non-finite."""
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall(
        "vector", lambda x: coalesce(F.abs(x.cast("double")) < float("inf"), lit(False))
    )
    return vectors.filter(col("id").isNotNull() & is_finite)


def has_integers(vectors: DataFrame) -> bool:
    """Return whether the ``vector`` column has an integer element type."""
    return isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray,
    width: int | None = None,
    dtype: type = np.float64,
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (default: the longest vector's length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=0), width or 0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def top_k_rows(
    ids: np.ndarray, rows: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of the top ``k`` rows by inner product, breaking ties by ascending id.

    Unlike a matrix product, this sums every row in the same order, so equal vectors get bit-identical scores.
    """
    scores = np.einsum("ij,j->i", rows, query)
    if len(scores) > k:
        is_candidate = ~(scores < np.partition(scores, -k)[-k])
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def build_hits_table(
    query_ids: np.ndarray, hits: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Flatten the :func:`top_k_rows` results of one or more queries into a table with one row per hit."""
    ids, scores = zip(*hits)
    repeated_query_ids = np.repeat(query_ids, [len(hit_ids) for hit_ids in ids])
    return pa.table(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )


def merge_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge per-block hits into a ranked top ``k`` per query. Spark also applies the limit before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(join_keys).join(
        retrieved.select(join_keys).distinct().withColumn("hit", lit(1)),
        join_keys,
        "left",
    )
    hits, total = joined.agg(count("hit"), count("*")).first()
    return hits / total if total else 1.0

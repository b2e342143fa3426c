"""Connected components of a graph given as an edge list.

Uses the alternating large-star and small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is logarithmic in path length, and each step is a
per-node minimum followed by a join, so adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from accountlens.operators.joins import lookup_join
from accountlens.workspace import as_step, materialize


@as_step
def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its ``component``, given edges as two integer columns.

    The minimum node of each component and isolated nodes are omitted from the result.
    """
    src_col, dst_col = links.columns
    edges = _materialize_edges(
        links.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("parent"),
        )
    )
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("node") != col("parent")).distinct())


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its parent and that parent's neighbours."""
    joined = lookup_join(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), ["parent"]
    )
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        lookup_join(edges, _min_parents(edges), ["node"])
        .select(child, "lowest")
        .toDF("node", "parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("as_child", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        count("*").alias("roles"), F.max("as_child").alias("is_child")
    )
    return degrees.filter((col("is_child") == 1) & (col("roles") > 1)).isEmpty()

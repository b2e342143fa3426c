"""Tests comparing each operator with a brute-force reference on data spread across many tasks."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import cbrt, col, when

from accountlens.operators.components import connected_components
from accountlens.operators.edit_distance import find_similar_pairs
from accountlens.operators.joins import lookup_join
from accountlens.operators.nearest import nearest_by_cosine
from accountlens.operators.percentiles import compute_exact_percentiles
from accountlens.operators.ranking import keep_first
from accountlens.operators.reshape import computed_once, fill_gaps
from accountlens.operators.sequences import as_of_join, scan_in_order
from tests.brute_force import edit_distance, find_connected_components
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    make_df,
    get_physical_plan,
    rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.mark.parametrize("partitions", [1, 5])
def test_keep_first_does_not_depend_on_partitioning(spark, partitions):
    df = make_df(
        spark,
        "place int, id string",
        reversed(list(enumerate(["a", "a", None, None, None, "b"], start=1))),
    )
    assert rows(keep_first(df.repartition(partitions), ["id"], "place"), "place") == [
        (1,),
        (3,),
        (6,),
    ]


def test_lookup_join_is_null_safe_only_when_requested(spark):
    left = make_df(spark, "id string", [("a",), ("",), (None,)])
    right = make_df(spark, "id string, found int", [("a", 1), (None, 2)])
    assert_same_rows(
        lookup_join(left, right, ["id"]).collect(), [("a", 1), ("", None), (None, None)]
    )
    assert_same_rows(
        lookup_join(left, right, ["id"], match_nulls=True).collect(),
        [("a", 1), ("", None), (None, 2)],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_allows_aqe_skew_join_optimization(spark, how):
    skewed_key = when(col("id") % 10 == 0, col("id")).otherwise(0)
    facts = spark.range(0, 60_000, 1, 8).select(skewed_key.alias("key"), "id")
    totals = facts.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(lookup_join(facts, totals, ["key"], how))
        assert "skew=true" not in get_final_plan(facts.join(totals, "key", how))


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_carries_running_sums_and_previous_values_across_partitions(spark, keys):
    rng = random.Random(3)
    records = [
        (
            rng.choice(["hot"] * 12 + [None] * 5 + ["a", "m", "z"]),
            position,
            rng.choice([None, Decimal(rng.randrange(-(10**12), 10**12)).scaleb(-10)]),
            position if rng.random() < 0.01 else None,
        )
        for position in range(600)
    ]
    running_sums = defaultdict(Decimal)
    last_markers = {}
    expected = {}
    for key, position, amount, marker in records:
        group = key if keys else None
        running_sums[group] += amount or 0
        expected[position] = (running_sums[group], last_markers.get(group))
        if marker is not None:
            last_markers[group] = marker

    df = make_df(
        spark,
        "key string, place int, amount decimal(34,10), mark int",
        rng.sample(records, len(records)),
    )
    result = scan_in_order(
        df, keys, ["place"], sums={"so_far": "amount"}, previous={"last_mark": "mark"}
    )
    assert result.columns == [*df.columns, "so_far", "last_mark"]
    assert {
        row.place: (row.so_far, row.last_mark) for row in result.collect()
    } == expected


def test_scan_distributes_skewed_group_evenly_across_tasks(spark):
    df = spark.range(0, 40_000, 1, 4).withColumn(
        "key", when(col("id") % 10 == 0, col("id")).otherwise(0)
    )
    result = scan_in_order(df, ["key"], ["id"], sums={"so_far": "id"})
    rows_per_task = rows(
        spark.read.parquet(*result.inputFiles()).groupBy("_metadata.file_name").count(),
        "count",
    )
    assert len(rows_per_task) >= 8 and max(rows_per_task) < (8_000,)


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    rng = random.Random(4)

    def generate_event() -> tuple:
        return rng.choice(["hot", "hot", "hot", "b", "c", None]), rng.choice(
            [None, *range(40)]
        )

    history = [(*generate_event(), seq_no) for seq_no in range(150)]
    lookups = [generate_event() for _ in range(200)]
    expected = []
    for key, lookup_ts in lookups:
        candidates = [
            (ts, n)
            for k, ts, n in history
            if None not in (key, lookup_ts, ts) and k == key and ts <= lookup_ts
        ]
        expected.append((key, lookup_ts, *max(candidates, default=(None, None))))

    left = make_df(spark, "key string, asked int", lookups)
    right = make_df(spark, "key string, at int, n int", history)
    assert_same_rows(
        as_of_join(left, right, ["key"], "asked", "at", "n").collect(), expected
    )


def test_exact_percentiles_interpolate_like_numpy(spark):
    rng = random.Random(5)
    groups = {
        "one": [7],
        "two": [1, 4],
        None: [5] * 50 + [9],
        "many": [rng.randrange(-90, 90) for _ in range(400)],
    }
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    quantiles = {
        f"p{index}": Decimal(text)
        for index, text in enumerate(["0", "0.5", "0.99", "1"])
    }
    result = compute_exact_percentiles(
        make_df(spark, "key string, value int", records), ["key"], "value", quantiles
    )
    expected = [
        (key, len(v), *np.quantile(v, [0, 0.5, 0.99, 1]).tolist())
        for key, v in groups.items()
    ]
    assert_same_rows(result.collect(), expected)


def test_computed_once_prevents_inlining_into_downstream_filters(spark):
    df = spark.range(50).select(cbrt("id").alias("root"), "id")
    baseline_df, computed_once_df = (
        source.where(col("root").between(2, 3))
        for source in (df, computed_once(df, "root"))
    )
    assert rows(computed_once_df) == rows(baseline_df)
    assert (
        get_physical_plan(baseline_df).count("CBRT"),
        get_physical_plan(computed_once_df).count("CBRT"),
    ) == (3, 1)


def test_fill_gaps_zero_fills_leading_interior_and_trailing_gaps(spark):
    series = make_df(spark, "key string, step int, n int", [("a", 1, 5), ("a", 3, 7)])
    assert [
        row.n
        for row in fill_gaps(series, ["key"], "step", 0, 4).orderBy("step").collect()
    ] == [0, 5, 0, 7, 0]


def test_connected_components_on_path_star_and_random_graphs(spark, many_tasks):
    rng = random.Random(6)
    path_nodes = rng.sample(range(-500, 500), 1000)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2500, leaf) for leaf in range(2000, 2400)),
        *((rng.randrange(5000, 5600), rng.randrange(5000, 5600)) for _ in range(330)),
        (9000, 9000),
    ]
    expected = [
        (node, component_id)
        for node, component_id in find_connected_components(edges).items()
        if node != component_id
    ]
    result = connected_components(make_df(spark, "a bigint, b bigint", edges * 2))
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(2, 1), (2, 32), (1, 2)])
def test_finds_all_similar_pairs_in_oversized_buckets(spark, max_distance, bucket_size):
    rng = random.Random(7)

    def generate_word() -> str:
        return "".join(rng.choices("aé工𝒳", k=rng.randrange(7)))

    records = {("x", generate_word()) for _ in range(120)} | {
        (rng.choice("xy"), f"the{generate_word()}worksltd") for _ in range(200)
    }
    records |= {("y", "ab" * 60 + suffix) for suffix in ("", "c", "cd", "cde")}
    expected = [
        (key, a, b, distance)
        for (key, a), (other_key, b) in combinations(sorted(records), 2)
        if key == other_key and abs(len(a) - len(b)) <= max_distance
        if (distance := edit_distance(a, b)) <= max_distance
    ]
    result = find_similar_pairs(
        make_df(spark, "key string, name string", records),
        ["key"],
        "name",
        max_distance,
        bucket_size,
    )
    assert_same_rows(result.collect(), expected)


def test_nearest_by_cosine_returns_exact_similarities_and_near_optimal_matches(spark):
    rng = np.random.default_rng(8)
    counts = (
        rng.poisson(rng.dirichlet([0.2] * 12, 2500) * 6)
        + np.eye(12, dtype=int)[rng.integers(12, size=2500)]
    )
    counts[:500] = counts[0]
    records = [
        (n, np.flatnonzero(row).tolist(), row[row > 0].tolist())
        for n, row in enumerate(counts)
    ]
    schema = "id bigint, dimensions array<bigint>, weights array<bigint>"
    queries = make_df(spark, schema, records[:1500])
    targets = make_df(spark, schema, records[1500:])

    result = (
        nearest_by_cosine(
            queries, targets, tolerance=0.05, coverage=0.97, shard_size=24
        )
        .orderBy("id")
        .toPandas()
    )
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    similarities = unit_vectors[:1500] @ unit_vectors[1500:].T
    assert result.id.tolist() == list(range(1500))
    assert np.allclose(
        result.similarity, similarities[result.id, result.target_id - 1500], atol=1e-9
    )
    assert (result.similarity >= similarities.max(axis=1) - 0.05).mean() >= 0.95
    assert nearest_by_cosine(queries, targets.limit(0), 0.05, 0.97).isEmpty()

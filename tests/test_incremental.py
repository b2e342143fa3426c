"""Test that stored tables converge to the same state regardless of batching, arrival order, replays and interruptions."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod

from accountlens.errors import NotPublishedError
from accountlens.incremental.merge import (
    customer_master,
    merge_orders,
    get_orders_table,
    get_unidentified_customers_table,
    upsert_customers,
)
from accountlens.incremental.profile import refresh_profile, get_profile_table
from accountlens.plans.cleaning import clean_sources
from accountlens.plans.profile import customer_profile
from accountlens.queries.warehouse import Warehouse, cast_decimals_to_double
from accountlens.sources.datasets import ORDERS, Sources
from accountlens.sources.stored import REMOVES, StoredTable
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    make_export_df,
    make_df,
    rows,
    count_scanned_rows,
    stop_before_writing,
)


def make_overlapping_batches(df: DataFrame) -> list[DataFrame]:
    bucket = col("source_row") % 4
    return [
        df.filter(bucket.isin(*bucket_ids))
        for bucket_ids in ((2, 3), (0, 3), (2, 3), (1,))
    ]


def test_stored_table_upserts_ignores_replays_and_compacts_parts(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "t", ["key"], merge_every=2)
    with pytest.raises(NotPublishedError):
        table.read()
    batches = [
        make_df(spark, "key string, batch int", [(None, n), (f"k{n % 3}", n)])
        for n in range(6)
    ]
    for batch_id, batch in enumerate(batches):
        assert table.append(batch_id, batch)
    assert not table.append(4, batches[0])
    assert dict(table.read().collect()) == {None: 5, "k0": 3, "k1": 4, "k2": 5}
    assert list((tmp_path / "t").glob("000000000000-000000000003-*"))
    lookup_keys = make_df(spark, "key string", [(None,), ("k1",)])
    assert dict(table.lookup(4, batches[0], matching=lookup_keys).collect()) == {
        None: 3,
        "k1": 1,
    }


def test_reads_and_replays_do_not_require_superseded_parts(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "t", merge_every=2)
    batches = [make_df(spark, "n int", [(n,)]) for n in range(6)]
    for batch_id, batch in enumerate(batches):
        assert rows(table.append_and_read(batch_id, batch)) == [(batch_id,)]
    superseded_names = [path.rsplit("/", 1)[-1] for path in table.superseded()]
    assert [tuple(map(int, name.split("-")[:2])) for name in superseded_names] == [
        (0, 0),
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    for name in superseded_names:
        shutil.rmtree(tmp_path / "t" / name)
    assert rows(table.read()) == [(n,) for n in range(6)]
    assert rows(table.lookup(5, batches[0])) == [(n,) for n in range(5)]
    assert rows(table.append_and_read(5, batches[0])) == [(5,)]


def test_deleted_key_stays_deleted_across_compactions_until_reinserted(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), "t", ["key"], merge_every=2, lookup_by="key"
    )
    changes = [
        ("a", False),
        ("b", False),
        ("b", True),
        ("c", False),
        ("a", True),
        ("b", False),
    ]
    for batch_id, (change, expected) in enumerate(
        zip(changes, ["a", "ab", "a", "ac", "c", "bc"])
    ):
        table.append(
            batch_id, make_df(spark, f"key string, {REMOVES} boolean", [change])
        )
        assert rows(table.read()) == [(key,) for key in expected]
    lookup_keys = make_df(spark, "key string", [("a",), ("b",), (None,)])
    assert rows(table.lookup(6, lookup_keys, matching=lookup_keys)) == [("b",)]


def test_small_batch_merge_scans_small_fraction_of_table(spark, tmp_path):
    table = get_orders_table(spark, str(tmp_path))
    batch_size = 100_000
    for batch_id in range(20):
        # Every batch spans the full ID range, so pruning has to rely on buckets.
        ids = spark.range(batch_id, 20 * batch_size, 20, numPartitions=1)
        table.append(
            batch_id,
            ids.select(
                col("id").cast("string").alias("order_id"),
                col("id").alias("source_row"),
            ),
        )
    small_batch = make_export_df(
        spark,
        ORDERS,
        [
            {"order_id": order_id, "source_row": 10**9}
            for order_id in ("1000", "999", "new")
        ],
    )
    assert (
        0
        < count_scanned_rows(spark, lambda: merge_orders(small_batch, str(tmp_path)))
        < 0.05 * 20 * batch_size
    )
    [new_part] = (tmp_path / "orders").glob("000000000020-*")
    assert rows(spark.read.parquet(str(new_part)), "order_id") == [("new",)]


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "t")
    table.append(0, make_df(spark, "n int", [(1,)]))
    uncommitted_part = tmp_path / "t" / "000000000001-000000000001-abc"
    uncommitted_part.mkdir()
    # Simulate a truncated file left by an interrupted write.
    (uncommitted_part / "part-0.parquet").write_bytes(b"PAR1")
    assert rows(table.read()) == [(1,)]
    assert table.append(1, make_df(spark, "n int", [(2,)]))
    assert rows(table.read()) == [(1,), (2,)]


def test_merged_batches_match_clean_orders(spark, odd_tables, tmp_path):
    for batch in make_overlapping_batches(Warehouse(spark, odd_tables).raw_orders):
        merge_orders(batch, str(tmp_path))
    assert_matches_sql(
        cast_decimals_to_double(get_orders_table(spark, str(tmp_path)).read()),
        "clean_orders",
        odd_tables,
    )
    [replayed_part] = (tmp_path / "orders").glob("000000000002-*")
    assert spark.read.parquet(str(replayed_part)).isEmpty()


def test_upsert_customers_keeps_latest_row_and_quarantines_null_ids_once(
    spark, odd_tables, tmp_path
):
    customers = Warehouse(spark, odd_tables).raw_customers
    batches = make_overlapping_batches(customers)
    with stop_before_writing("customer_master", 0), pytest.raises(Stopped):
        upsert_customers(batches[0], str(tmp_path))
    for batch in batches:
        upsert_customers(batch, str(tmp_path))
    assert_matches_sql(
        customer_master(spark, str(tmp_path)).read(), "customer_master", odd_tables
    )
    assert rows(get_unidentified_customers_table(spark, str(tmp_path)).read()) == rows(
        customers.filter("customer_id IS NULL")
    )


def test_stored_profile_matches_full_recompute_after_each_increment(
    spark, odd_tables, tmp_path
):
    raw_sources = Warehouse(spark, odd_tables).raw
    output_dir = str(tmp_path)
    source_row = col("source_row")
    increment_cols = (
        floor(source_row / 301),
        floor(source_row / 34),
        pmod(F.hash("ticket_id"), lit(3)),
    )

    def select_increments(first_id: int, last_id: int) -> Sources:
        return Sources(
            *(
                df.filter(increment_col.between(first_id, last_id))
                for df, increment_col in zip(raw_sources, increment_cols)
            )
        )

    def assert_matches_full_recompute(last_id: int) -> None:
        expected = customer_profile(*clean_sources(select_increments(0, last_id)))
        assert_same_rows(
            get_profile_table(spark, output_dir).read().collect(), expected.collect()
        )

    refresh_profile(select_increments(0, 0), 0, output_dir)
    with stop_before_writing("customer_profile", 1), pytest.raises(Stopped):
        refresh_profile(select_increments(1, 1), 1, output_dir)
    assert_matches_full_recompute(0)
    with pytest.raises(ValueError, match="Increment 1 has to be applied"):
        refresh_profile(select_increments(2, 2), 2, output_dir)
    for replay_id in (1, 1, 0):
        refresh_profile(select_increments(replay_id, replay_id), replay_id, output_dir)
    assert_matches_full_recompute(1)
    refresh_profile(select_increments(2, 2), 2, output_dir)
    assert_matches_sql(
        cast_decimals_to_double(get_profile_table(spark, output_dir).read()),
        "customer_profile",
        odd_tables,
    )

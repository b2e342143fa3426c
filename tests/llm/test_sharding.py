from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from accountlens.llm import queries
from accountlens.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.helpers import assert_same_rows, make_df, rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_sizes_follow_weights_and_resharding_moves_minimal_keys(spark):
    layouts = [{0: 1, 1: 2, 2: 5}, {0: 1, 1: 2, 2: 5, 3: 2}, {0: 1, 2: 5}]
    assignments = (
        spark.range(20_000)
        .select(*[shard_for_key(col("id"), layout) for layout in layouts])
        .collect()
    )
    for layout, shards in zip(layouts, zip(*assignments)):
        actual_shares = {
            shard: count / len(assignments) for shard, count in Counter(shards).items()
        }
        expected_shares = {
            shard: weight / sum(layout.values()) for shard, weight in layout.items()
        }
        assert actual_shares == pytest.approx(expected_shares, abs=0.01)
    assert all(
        after_add in (before, 3) and (after_remove == before or before == 1)
        for before, after_add, after_remove in assignments
    )


def test_slots_are_independent_of_partitioning_and_key_type(spark):
    input_df = spark.range(500)
    baseline = rows(assign_shards(input_df, "id", 3))
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            rows(
                assign_shards(
                    input_df.select(col("id").cast("int")).repartition(5), "id", 3
                )
            )
            == baseline
        )
    assert_contiguous_slots([(shard, slot) for _, shard, slot in baseline])


def test_writes_all_edge_case_records(spark, tmp_path):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no key"),
        (None, None),
        *[(7, "again")] * 3,
    ]
    input_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", records), "shard", "_draw", "count"
    )
    written_rows = write_shards(
        input_df, str(tmp_path / "shards"), "doc_id", 4
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in written_rows], records)
    assert {(row["_draw"], row["count"], row["a.b c"]) for row in written_rows} == {
        ("mine",) * 3
    }
    assert len({(row.doc_id, row.shard) for row in written_rows}) == len(
        {key for key, _ in records}
    )
    assert_contiguous_slots([(row.shard, row.slot) for row in written_rows])


def test_handles_empty_input_and_rejects_invalid_weights(spark, tmp_path):
    assert write_shards(
        make_documents_df(spark, []), str(tmp_path / "shards"), "doc_id", 4
    ).isEmpty()
    for shards in (0, {0: 1, 1: 0}):
        with pytest.raises(ValueError, match="weight"):
            shard_for_key(col("doc_id"), shards)


def test_document_shards_query_covers_all_documents(spark, small_tables):
    contents = {
        row.doc_id: row.text.encode()
        for row in queries.read_table(spark, small_tables, "documents").collect()
    }
    report = queries.document_shards(spark, small_tables).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in contents.items()
    ]
    assert_same_rows([row[:3] for row in report], expected)
    assert all(row.grown_shard in (row.shard, 8) for row in report)
    assert_contiguous_slots([(row.shard, row.slot) for row in report])

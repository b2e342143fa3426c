"""Verify that streaming jobs match the batch results after a mid-batch failure and restart."""

from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Sequence
from datetime import date
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from accountlens.incremental.profile import refresh_profile, get_profile_table
from accountlens.plans.cleaning import clean_sources
from accountlens.plans.lifecycle import profile_snapshots
from accountlens.plans.profile import customer_profile
from accountlens.queries.warehouse import (
    FILES_SCHEMA,
    Warehouse,
    cast_decimals_to_double,
)
from accountlens.sources import filesystem
from accountlens.sources.datasets import CUSTOMERS, ORDERS, TICKETS, Dataset, Sources
from accountlens.sources.stored import StoredTable
from accountlens.streaming import alerts, files, follow_ups, orders, support
from accountlens.streaming.runtime import process_batches, read_landing_stream
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_export_df,
    make_export_table,
    make_df,
    get_physical_plan,
    rows,
    settings,
    stop_before_writing,
)
from tests.samples import as_workbook, generate_skewed_exports

ODD_ORDERS, _, ODD_TICKETS = generate_skewed_exports()


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture
def land(spark, tmp_path: Path):
    """Return a helper that lands selected thirds of an export (two files each, rows reversed) and streams them."""

    def write_landing_batches(
        dataset: Dataset,
        records: Sequence[dict],
        batch_indices: Sequence[int] = (0, 1, 2),
    ):
        landing_dir = tmp_path / dataset.name
        landing_dir.mkdir(exist_ok=True)
        table = make_export_table(dataset, records)
        for batch_idx in batch_indices:
            row_indices = range(
                len(records) * batch_idx // 3, len(records) * (batch_idx + 1) // 3
            )[::-1]
            for file_idx in (0, 1):
                path = landing_dir / f"{batch_idx}-{file_idx}.parquet"
                pq.write_table(table.take(list(row_indices[file_idx::2])), path)
                os.utime(path, (batch_idx + 1, batch_idx + 1))
        return read_landing_stream(
            spark, str(landing_dir), dataset.schema, files_per_batch=2
        )

    return write_landing_batches


@pytest.fixture
def folder(tmp_path: Path) -> str:
    return str(tmp_path / "job")


def run_with_restart(
    start_query: Callable[[], StreamingQuery], table_name: str
) -> None:
    with stop_before_writing(table_name, 1), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def delete_last_checkpoint_commit(folder: str) -> None:
    """Simulate a failure after the last batch is written but before Spark commits it to the checkpoint."""
    last_commit = max(Path(folder).glob("*_checkpoint/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_clean_orders_are_emitted_exactly_once(spark, land, folder, odd_tables):
    orders.start_clean_orders(
        land(ORDERS, ODD_ORDERS, [0, 1]), folder
    ).awaitTermination()
    delete_last_checkpoint_commit(folder)
    orders.start_clean_orders(land(ORDERS, ODD_ORDERS, [2]), folder).awaitTermination()
    assert_matches_sql(
        cast_decimals_to_double(orders.get_emitted_orders_table(spark, folder).read()),
        "clean_orders",
        odd_tables,
    )


def test_redelivered_file_emits_no_duplicates(
    spark, land, folder, odd_tables, tmp_path
):
    stream = land(ORDERS, ODD_ORDERS)
    orders.start_clean_orders(stream, folder).awaitTermination()
    shutil.copyfile(
        tmp_path / "orders" / "0-0.parquet", tmp_path / "orders" / "again.parquet"
    )
    orders.start_clean_orders(stream, folder).awaitTermination()
    emitted_table = orders.get_emitted_orders_table(spark, folder)
    assert emitted_table.last_batch() == 3
    assert_matches_sql(
        cast_decimals_to_double(emitted_table.read()), "clean_orders", odd_tables
    )


def test_batches_use_adaptive_execution_and_clean_up_temp_tables(spark, land, folder):
    plans, temp_files = [], []

    def handle_batch(batch_df: DataFrame, _: int) -> None:
        plans.append(get_physical_plan(batch_df.distinct()))
        temp_files.extend(batch_df.inputFiles())

    result_table = StoredTable(spark, folder, "result")
    process_batches(
        land(TICKETS, ODD_TICKETS),
        DataFrame.dropna,
        handle_batch,
        result_table,
        every=None,
    ).awaitTermination()
    assert len(plans) == 3 and all("AdaptiveSparkPlan" in plan for plan in plans)
    assert temp_files and not any(filesystem.exists(spark, path) for path in temp_files)


def test_daily_region_revenue(spark, land, folder, odd_tables):
    stream = land(ORDERS, ODD_ORDERS)
    customers_df = Warehouse(spark, odd_tables).raw_customers
    run_with_restart(
        lambda: orders.start_daily_region_revenue(stream, customers_df, folder),
        "daily_region_revenue",
    )
    assert_matches_sql(
        cast_decimals_to_double(orders.daily_region_revenue(spark, folder).read()),
        "daily_region_revenue",
        odd_tables,
    )


@pytest.mark.parametrize("stopped_at", ["customer_standings", "tier_alerts"])
def test_tier_alerts(spark, land, folder, odd_tables, stopped_at):
    stream = land(ORDERS, ODD_ORDERS)
    run_with_restart(lambda: alerts.start_tier_alerts(stream, folder), stopped_at)
    assert_matches_sql(
        cast_decimals_to_double(alerts.tier_alerts(spark, folder).read()),
        "tier_alerts",
        odd_tables,
    )


def test_watch_list_inserts_deletes_and_reinserts_customer(spark, land, folder):
    scores = [pair for score in "115511" for pair in (("K1", score), ("content", "5"))]
    tickets = [
        {"customer_id": customer_id, "satisfaction_score": score}
        for customer_id, score in scores
    ]
    for batch_idx, expected in enumerate([[(1,)], [], [(14 / 6,)]]):
        support.start_watch_list(
            land(TICKETS, tickets, [batch_idx]), folder
        ).awaitTermination()
        assert (
            rows(support.read_watch_list(spark, folder), "avg_satisfaction_score")
            == expected
        )
    changelog_df = spark.read.parquet(f"{folder}/watch_list/*").orderBy("_batch")
    assert [(row.customer_id, row._removes) for row in changelog_df.collect()] == [
        ("K1", None),
        ("K1", True),
        ("K1", None),
    ]


def test_avg_score_of_exactly_three_is_not_flagged_regardless_of_row_order_or_job(
    spark, land, folder
):
    score_permutations = list(permutations(["4.8", "4.6", "1.6", "1.0"]))
    tickets = [
        {
            "customer_id": str(customer_id),
            "resolved_date": "2024-01-01",
            "satisfaction_score": scores[score_idx],
        }
        for score_idx in range(4)
        for customer_id, scores in enumerate(score_permutations)
    ]
    customers = [
        {"customer_id": str(customer_id)}
        for customer_id in range(len(score_permutations))
    ]
    raw = Sources(
        make_export_df(spark, ORDERS),
        make_export_df(spark, CUSTOMERS, customers),
        make_export_df(spark, TICKETS, tickets),
    )
    expected = [(3.0, False)] * len(customers)
    assert (
        rows(
            customer_profile(*clean_sources(raw)), "avg_satisfaction_score", "risk_flag"
        )
        == expected
    )
    snapshots_df = profile_snapshots(clean_sources(raw), [date(2025, 1, 1)])
    assert rows(snapshots_df, "avg_satisfaction_score", "support_risk") == expected
    refresh_profile(raw, 0, folder)
    assert (
        rows(
            get_profile_table(spark, folder).read(),
            "avg_satisfaction_score",
            "risk_flag",
        )
        == expected
    )
    support.start_watch_list(land(TICKETS, tickets), folder).awaitTermination()
    assert support.read_watch_list(spark, folder).isEmpty()


def test_watch_list_batch_replay_is_idempotent(spark, land, folder, odd_tables):
    support.start_watch_list(land(TICKETS, ODD_TICKETS, [2]), folder).awaitTermination()
    delete_last_checkpoint_commit(folder)
    support.start_watch_list(
        land(TICKETS, ODD_TICKETS, [0, 1]), folder
    ).awaitTermination()
    assert_matches_sql(
        support.read_watch_list(spark, folder), "support_watch_list", odd_tables
    )


@pytest.mark.parametrize("stopped_at", ["contacts", "tickets_after_orders"])
def test_tickets_join_to_orders_regardless_of_arrival_order(
    spark, land, folder, odd_tables, stopped_at
):
    early_streams = land(ORDERS, ODD_ORDERS, [0]), land(TICKETS, ODD_TICKETS, [0, 1])
    run_with_restart(
        lambda: follow_ups.start_tickets_after_orders(*early_streams, folder),
        stopped_at,
    )
    late_streams = land(ORDERS, ODD_ORDERS, [1, 2]), land(TICKETS, ODD_TICKETS, [2])
    follow_ups.start_tickets_after_orders(*late_streams, folder).awaitTermination()
    assert_matches_sql(
        follow_ups.tickets_after_orders(spark, folder).read(),
        "tickets_after_orders",
        odd_tables,
    )
    matched_count = sum(
        row.tickets_after_order
        for row in follow_ups.tickets_after_orders(spark, folder).read().collect()
    )
    unmatched_count = sum(
        contact.tickets
        for contact in follow_ups.get_unmatched_contacts_table(spark, folder)
        .read()
        .collect()
    )
    joinable_tickets_df = Warehouse(spark, odd_tables).tickets.dropna(
        subset=["customer_id", "created_date"]
    )
    assert matched_count + unmatched_count == joinable_tickets_df.count()


def test_order_files_are_ingested_once_and_corrupt_files_are_quarantined(
    spark, tmp_path, folder
):
    # Synthetic input files; the second is deliberately truncated.
    file_records = [
        (
            1,
            1,
            "orders_source.csv",
            b"order_id,customer_id,order_amount\na,NA,-1\na,K1,2\n",
        ),
        (2, 1, "orders_source.xlsx", as_workbook([["order_id"]])[:50]),
        (3, 2, "orders_source.xlsx", as_workbook([["currency"], ["EUR"], ["EUR"]])),
        (4, 2, "customers_source.csv", b"customer_id\nK1\n"),
    ]
    for file_record in file_records:
        make_df(spark, FILES_SCHEMA, [file_record]).write.parquet(
            str(tmp_path / "landing"), mode="append"
        )
    stream = read_landing_stream(
        spark, str(tmp_path / "landing"), FILES_SCHEMA, files_per_batch=2
    )
    run_with_restart(lambda: files.start_order_files(stream, folder), "file_audits")

    expected_audits = [
        (1, 1, True, 2, 1, 1, 1),
        (2, 1, False, None, None, None, None),
        (3, 2, True, 2, 0, 0, 0),
    ]
    assert_same_rows(files.file_audits(spark, folder).read().collect(), expected_audits)
    assert rows(
        files.get_landed_orders_table(spark, folder).read(), "file_id", "row_no"
    ) == [(1, 1), (1, 2), (3, 1), (3, 2)]
    assert rows(files.unreadable_files(spark, folder).read(), "file_id") == [(2,)]

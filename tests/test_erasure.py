"""Tests for erasing closed accounts from the source store."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from accountlens.cli import main
from accountlens.jobs.erasure import SourceStore
from accountlens.plans.erasure import closed_accounts
from accountlens.queries.warehouse import Warehouse
from accountlens.sources.discovery import load_sources
from tests.helpers import assert_matches_sql, assert_same_rows, read_published_csv, rows
from tests.samples import write_warehouse


def test_closed_accounts_match_reference_sql(spark, tables):
    assert_matches_sql(
        closed_accounts(Warehouse(spark, tables).raw, date(2025, 1, 1)),
        "closed_accounts",
        tables,
    )


def test_customer_is_erased_from_all_tables_atomically_and_logged_once(
    spark, tmp_path: Path, caplog
):
    active_flags = [
        ("GONE", "Y"),
        (" gone", "No"),
        ("back", "N"),
        ("back", "Y"),
        ("bought", "0"),
        ("asked", "n"),
        (" ", "N"),
    ]
    orders = [
        {"order_id": "a", "customer_id": "Gone\t", "order_date": "2024-12-31 23:59:59"},
        {"order_id": "b", "customer_id": "gone", "order_date": "2025/06/01"},
        {"order_id": "a", "customer_id": "BOUGHT", "order_date": "2025-01-01"},
        {"order_id": "c", "customer_id": "stranger"},
    ]
    tickets = [
        {
            "customer_id": "asked",
            "created_date": "2024-01-01",
            "resolved_date": "2025-01-01",
        },
        {},
    ]
    customers = [
        {"customer_id": key, "active_flag": flag} for key, flag in active_flags
    ]
    data_dir = write_warehouse(tmp_path, orders, customers, tickets)
    store = SourceStore(spark, str(tmp_path / "store"))
    erase_args = ["erase", store.folder, str(tmp_path / "out"), "2025-01-01"]
    assert main(["store", data_dir, store.folder]) == 0 and main(erase_args) == 0

    # Simulate a run that was interrupted before committing its erasure log.
    (tmp_path / "store" / "generation-00000001" / "erasure_log" / "_SUCCESS").unlink()
    assert [df.count() for df in load_sources(spark, store.current())] == [4, 7, 2]
    assert main(erase_args) == 0 and main(erase_args) == 0

    assert rows(store.log()) == [("gone", 2, 2, 0)]
    remaining = load_sources(spark, store.current())
    assert_same_rows(
        rows(remaining.customers, "customer_id", "active_flag"), active_flags[2:]
    )
    assert (rows(remaining.orders, "customer_id"), remaining.tickets.count()) == (
        [("BOUGHT",), ("stranger",)],
        2,
    )
    assert [
        row["customer_id"]
        for row in read_published_csv(tmp_path / "out" / "customer_profile")
    ] == [k for k, _ in active_flags[2:]]
    assert [path[-1] for path in store.retired()] == ["0", "1"]
    assert (
        "customer_profile/version-00000001" in caplog.messages[-1]
        and "version-00000002" not in caplog.messages[-1]
    )

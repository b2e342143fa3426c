"""End-to-end tests for each CLI command, from arguments to output files. All test data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from accountlens.cli import main
from accountlens.incremental.merge import customer_master, get_orders_table
from accountlens.incremental.profile import get_profile_table
from accountlens.sources.datasets import ORDERS, TICKETS
from accountlens.sources.published import read_table
from accountlens.sources.stored import StoredTable
from tests.helpers import make_export_table, read_published_csv, rows, settings
from tests.samples import as_csv, as_workbook, to_rows_with_header

pytestmark = pytest.mark.usefixtures("spark")

ORDER = {
    "order_id": "a",
    "customer_id": "K1",
    "order_date": "2025-01-02",
    "order_amount": "1500",
}
TICKET = {
    "ticket_id": "t",
    "customer_id": "K1",
    "created_date": "2025-01-03",
    "satisfaction_score": "1",
}


def write_input_files(
    folder: Path, orders: list[dict], customers: list[list[str]], workbook: bool = False
) -> str:
    """Create an input folder with orders, customers and no ticket rows. The first row of ``customers`` is the header."""
    folder.mkdir()
    extension, encode = (".xlsx", as_workbook) if workbook else (".csv", as_csv)
    (folder / f"orders_source{extension}").write_bytes(
        encode(to_rows_with_header(orders, ORDERS.columns))
    )
    (folder / f"customers_source{extension}").write_bytes(encode(customers))
    (folder / "support_tickets_source.csv").write_bytes(as_csv([TICKETS.columns]))
    return str(folder)


@pytest.fixture
def out(tmp_path: Path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def deliveries(tmp_path: Path) -> list[str]:
    """Create two daily input folders with different file formats and customer schemas."""
    later_orders = [
        ORDER | {"order_amount": "9"},
        ORDER | {"order_id": "b", "customer_id": "K2", "order_amount": "7"},
    ]
    later_customers = [
        ["note", "region", "customer_id"],
        ["new", "Isles", "K2"],
        ["moved", "Coast", "K1"],
    ]
    return [
        write_input_files(
            tmp_path / "monday", [ORDER], [["customer_id", "region"], ["K1", "Isles"]]
        ),
        write_input_files(
            tmp_path / "tuesday", later_orders, later_customers, workbook=True
        ),
    ]


def test_compare_diffs_default_run_against_repaired_run_with_custom_rules(
    tmp_path, out
):
    orders = [
        ORDER,
        ORDER | {"order_id": "b", "customer_id": "k1", "discount_pct": "120"},
    ]
    data_dir = write_input_files(
        tmp_path / "data",
        orders,
        [["customer_id", "region"], ["K1", "Isles"], ["K2", "Isles"]],
    )
    assert main(["batch", data_dir, str(tmp_path / "plain")]) == 0
    assert (
        main(["batch", data_dir, str(out), "--repair", "--high-revenue", "3000"]) == 0
    )
    assert main(["compare", str(tmp_path / "plain"), str(out)]) == 0
    [change] = read_published_csv(out / "profile_changes")
    assert [change[name] for name in ("customer_id", "tier_before", "tier_after")] == [
        "K1",
        "Medium",
        "High",
    ]
    assert float(change["revenue_change"]) == 1500


def test_audit_publishes_only_quality_report(deliveries, out):
    assert main(["audit", deliveries[0], str(out)]) == 0
    assert [path.name for path in out.iterdir()] == ["quality_report"]
    assert read_published_csv(out / "quality_report")[0] == {
        "dataset": "orders",
        "check": "total_rows",
        "count": "1",
    }


def test_increments_with_same_file_names_do_not_overwrite_each_other(
    spark, deliveries, tmp_path, out, capsys
):
    third_delivery = write_input_files(
        tmp_path / "wednesday", [], [["customer_id", "region"], ["K3", "Isles"]]
    )
    assert main(["refresh", deliveries[1], str(out), "1"]) == 1
    assert "Increment 0 has to be applied" in capsys.readouterr().err
    for sequence_number, data_dir in enumerate([*deliveries, third_delivery]):
        assert main(["refresh", data_dir, str(out), str(sequence_number)]) == 0
    profile = rows(
        get_profile_table(spark, str(out)).read(),
        "customer_id",
        "region",
        "total_net_revenue",
    )
    assert profile == [
        ("K1", "Coast", 1500),
        ("K1", "Isles", 1500),
        ("K2", "Isles", 7),
        ("K3", "Isles", 0),
    ]


def test_merge_precedence_follows_sequence_number_not_arrival_order(
    spark, deliveries, out
):
    for command in ("merge-orders", "upsert-customers"):
        for sequence_number in (1, 0):
            assert (
                main(
                    [
                        command,
                        deliveries[sequence_number],
                        str(out),
                        str(sequence_number),
                    ]
                )
                == 0
            )
    assert rows(
        get_orders_table(spark, str(out)).read(), "order_id", "net_revenue"
    ) == [("a", 1500), ("b", 7)]
    assert rows(customer_master(spark, str(out)).read(), "customer_id", "region") == [
        ("K1", "Coast"),
        ("K2", "Isles"),
    ]


@pytest.mark.parametrize(
    ("arguments", "table"),
    [
        (["quarantine"], "quarantined_orders"),
        (["backfill", "2025-02-01"], "profile_snapshots"),
    ],
)
def test_job_writes_output_table(spark, deliveries, out, arguments, table):
    assert main([arguments[0], deliveries[0], str(out), *arguments[1:]]) == 0
    assert rows(read_table(spark, str(out), table), "customer_id") == [("K1",)]


def test_standard_report_is_written_under_its_name(spark, odd_tables, out):
    assert main(["report", odd_tables, str(out), "source_summary"]) == 0
    assert read_table(spark, str(out), "source_summary").count() == 3


@pytest.mark.parametrize(
    ("job", "table", "column", "value"),
    [
        ("files", "file_audits", "total_rows", 1),
        ("orders", "clean_orders", "net_revenue", 1500),
        ("revenue", "daily_region_revenue", "region", "Isles"),
        ("alerts", "tier_alerts", "value_tier", "Medium"),
        ("watch-list", "watch_list", "low_satisfaction", True),
        ("follow-ups", "tickets_after_orders", "tickets_after_order", 1),
    ],
)
def test_stream_processes_available_landing_files(
    spark, deliveries, out, job, table, column, value
):
    for dataset, record in ((ORDERS, ORDER), (TICKETS, TICKET)):
        pq.write_to_dataset(
            make_export_table(dataset, [record]), Path(deliveries[0], dataset.stem)
        )
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        assert (
            main(["stream", deliveries[0], str(out), job, "--files-per-batch", "100"])
            == 0
        )
    assert rows(StoredTable(spark, str(out), table).read(), column) == [(value,)]

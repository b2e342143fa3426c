"""End-to-end tests for the batch jobs. All input files, including the corrupt ones, are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from accountlens.cli import main
from accountlens.errors import MissingColumnError, NotPublishedError
from accountlens.jobs.backfill import backfill_profile
from accountlens.jobs.batch import (
    Results,
    compute_control_totals,
    read_results,
    run_batch,
)
from accountlens.jobs.dashboard import open_dashboard
from accountlens.jobs.folders import (
    extract_cells,
    inspect_folders,
    publish_folder_profiles,
    run_folders,
)
from accountlens.jobs.quarantine import quarantine_orders
from accountlens.plans.delivered import clean_delivered_orders, detect_schema_drift
from accountlens.plans.quality import CHECKS
from accountlens.plans.selection import Selection
from accountlens.plans.summaries import KPIS
from accountlens.queries import deliveries, publishing
from accountlens.queries.warehouse import FILES_SCHEMA, Warehouse
from accountlens.sources.datasets import DATASETS, ORDERS, TICKETS
from accountlens.sources.decoding import scan_files
from accountlens.sources.deliveries import decode_sources
from accountlens.sources.discovery import load_sources, source_summary
from accountlens.sources.markers import MISSING_VALUE_MARKERS
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    get_latest_version,
    read_published_csv,
    rows,
    run_sql_to_pandas,
)
from tests.samples import (
    as_csv,
    as_workbook,
    generate_skewed_exports,
    to_rows_with_header,
)


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> Path:
    """Write the skewed sample exports: orders and tickets as CSV, customers as XLSX."""
    export_dir = tmp_path_factory.mktemp("exports")
    formats = [(".csv", as_csv), (".xlsx", as_workbook), (".csv", as_csv)]
    for dataset, records, (extension, encode) in zip(
        DATASETS, generate_skewed_exports(), formats
    ):
        (export_dir / f"{dataset.stem}{extension}").write_bytes(
            encode(to_rows_with_header(records, dataset.columns))
        )
    return export_dir


@pytest.fixture(scope="module")
def output(spark, exports, tmp_path_factory) -> Path:
    """Run the batch job into a directory that contains a stale part file from an interrupted run."""
    output_dir = tmp_path_factory.mktemp("output")
    incomplete_version_dir = output_dir / "region_revenue" / "version-00000000"
    incomplete_version_dir.mkdir(parents=True)
    (incomplete_version_dir / "part-99999.csv").write_text(
        "region,total_net_revenue,customers\nStale,1,1\n"
    )
    assert main(["batch", str(exports), str(output_dir)]) == 0
    return output_dir


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("delivered")
    orders_csv = b"product_category,customer_id,order_id,order_amount\nDesks, K1,a,40\nDesks,K1,a,99\n"
    valid_files = {
        "orders_source.csv": orders_csv,
        "customers_source.csv": b'remarks,customer_id,region,value_tier,remarks,Region\n"a,\nb",K1,Isles,Top,again\n',
        "support_tickets_source.csv": as_csv([TICKETS.required]),
    }
    files_by_folder = {
        "good": valid_files | {"orders_source.xlsx": b"broken, but beside a good CSV"},
        "same_ids": valid_files
        | {"orders_source.csv": b"order_id,customer_id,product_category\na,K1,Desks\n"},
        "east + west/good": valid_files
        | {"customers_source.csv": b"customer_id,region,note\n"},
        "no_ids": valid_files
        | {"orders_source.csv": b"customer_id,customer_name\nK1,ada\nK1,ada\n"},
        "broken": valid_files
        | {
            "orders_source.csv": b"",
            "orders_source.xlsx": as_workbook([ORDERS.columns]),
        },
        "stray": {"notes.txt": b"nothing here", "customers_source.csv": b""},
    }
    for folder_name, files in files_by_folder.items():
        (root / folder_name).mkdir(parents=True)
        for file_name, content in files.items():
            (root / folder_name / file_name).write_bytes(content)
    return scan_files(spark, str(root))


def test_batch_control_totals_match_reference_sql(spark, output, odd_tables):
    assert_matches_sql(
        compute_control_totals(read_results(spark, str(output))),
        "batch_run",
        odd_tables,
    )


def test_results_are_published_in_expected_sort_order(output):
    check_names = [check.name for group in CHECKS.values() for check in group]
    assert [
        row["check"] for row in read_published_csv(output / "quality_report")
    ] == check_names
    assert [
        row["metric"] for row in read_published_csv(output / "kpi_summary")
    ] == list(KPIS)
    assert [row["region"] for row in read_published_csv(output / "region_revenue")] == [
        "Amber Coast",
        "Lakelands",
        "lakelands ",
    ]
    customer_ids = [
        customer["customer_id"] or "" for customer in generate_skewed_exports()[1]
    ]
    assert [
        row["customer_id"] for row in read_published_csv(output / "customer_profile")
    ] == customer_ids


def test_source_summary(spark, exports):
    expected = [
        (d.name, len(records), ",".join(d.columns))
        for d, records in zip(DATASETS, generate_skewed_exports())
    ]
    assert_same_rows(
        source_summary(load_sources(spark, str(exports))).collect(), expected
    )


def test_missing_source_or_column_fails_before_writing(spark, tmp_path, capsys):
    assert main(["batch", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "orders_source.csv" in capsys.readouterr().err
    for dataset in DATASETS:
        (tmp_path / f"{dataset.stem}.csv").write_text("customer_id\nK1\n")
    with pytest.raises(MissingColumnError, match="order_id, product_category"):
        run_batch(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_dashboard_requires_published_profile_but_not_orders(spark, output, tmp_path):
    with pytest.raises(NotPublishedError, match="Run the batch job first"):
        open_dashboard(spark, str(tmp_path), str(tmp_path))
    metrics = open_dashboard(
        spark, str(tmp_path), str(output), Selection(risk_only=True)
    ).collect()
    assert {row.panel for row in metrics} == {"kpi", "region", "risk"}
    at_risk_rows = [
        row
        for row in read_published_csv(output / "customer_profile")
        if row["risk_flag"] == "true"
    ]
    assert read_published_csv(output / "selected_customers") == at_risk_rows
    assert ("risk", "risk_rows", len(at_risk_rows)) in metrics


def test_each_order_is_accepted_or_quarantined_exactly_once_after_rerun(
    spark, odd_tables, tmp_path
):
    warehouse = Warehouse(spark, odd_tables)
    for _ in range(2):
        accepted_df, quarantined_df = quarantine_orders(
            warehouse.raw_orders, warehouse.raw_customers, str(tmp_path)
        )
    assert not accepted_df.isEmpty()
    output_rows = rows(accepted_df, "source_row") + rows(quarantined_df, "source_row")
    assert sorted(output_rows) == rows(warehouse.raw_orders, "source_row")


def test_backfill_overwrites_only_requested_snapshots(spark, odd_tables, tmp_path):
    sources = Warehouse(spark, odd_tables).cleaned
    first_date = date(2024, 4, 1)
    second_date = date(2024, 7, 1)
    initial_df = backfill_profile(sources, [first_date, second_date], str(tmp_path))
    initial_counts = dict(initial_df.groupBy("as_of").sum("order_count").collect())
    rebuilt_df = backfill_profile(
        sources._replace(orders=sources.orders.limit(0)), [second_date], str(tmp_path)
    )
    assert initial_counts[first_date] > 0
    assert dict(rebuilt_df.groupBy("as_of").sum("order_count").collect()) == {
        first_date: initial_counts[first_date],
        second_date: 0,
    }


def test_folders_are_processed_independently(delivered, tmp_path):
    null_metrics = [None] * 7
    expected = [
        ("good", "ok", 2, 1, 1, 40.0, 40.0, None, 0),
        ("same_ids", "ok", 1, 0, 1, 0.0, 0.0, None, 0),
        ("east + west/good", "ok", 2, 1, 0, 0.0, None, None, 0),
        ("no_ids", "missing_column", *null_metrics),
        ("broken", "unreadable_source", *null_metrics),
        ("stray", "missing_source", *null_metrics),
    ]
    assert_same_rows(run_folders(delivered, str(tmp_path)).collect(), expected)
    assert all(
        read_published_csv(tmp_path / name, "folder_id=good")
        for name in Results._fields
    )
    assert not list(tmp_path.rglob("folder_id=broken"))
    assert {
        row["count"]
        for row in read_published_csv(
            tmp_path / "quality_report", "folder_id=same_ids"
        )[1:4]
    } == {"0"}
    problems = {
        row["folder_id"]: row["problem"]
        for row in read_published_csv(tmp_path / "failed_folders")
    }
    assert problems["no_ids"] == "orders: lacks order_id, product_category"


def test_valid_folders_publish_all_results_and_preserve_extra_crm_columns(
    delivered, tmp_path
):
    run_folders(delivered, str(tmp_path))
    assert all(
        len({part.parent for part in tmp_path.glob(f"{name}/*/*/part-*.csv")}) == 3
        for name in Results._fields
    )
    [empty_profile_file] = tmp_path.glob("customer_profile/*/*east*/part-*")
    [empty_region_file] = tmp_path.glob("region_revenue/*/*east*/part-*")
    assert empty_profile_file.read_text().endswith(",value_tier,risk_flag,note\n")
    assert empty_region_file.read_text() == "region,total_net_revenue,customers\n"
    [customer] = read_published_csv(tmp_path / "customer_profile", "folder_id=good")
    assert [
        customer[name] for name in ("remarks", "Region", "region", "value_tier")
    ] == ["a,\nb", "", "Isles", "Low"]

    profiles = publish_folder_profiles(delivered, str(tmp_path))
    extras = rows(profiles, "folder_id", "row_no", "extra_names", "extra_values")
    assert extras == [
        (name, 1, ["remarks", "Region"], ["a,\nb", None])
        for name in ("good", "same_ids")
    ]


def test_profile_is_independent_of_workbook_splits(spark, odd_tables):
    profile = publishing.batch_run_from_xlsx(spark, odd_tables)
    assert_matches_sql(
        profile.withColumnRenamed("position", "source_row"),
        "customer_profile",
        odd_tables,
    )


def test_workbook_job_keeps_first_duplicate_order_and_fails_on_corrupt_file(
    spark, tmp_path, capsys
):
    def write_source_file(name: str, content: bytes) -> None:
        (tmp_path / "data" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "data" / name).write_bytes(content)

    def run_job() -> int:
        return main(["workbooks", str(tmp_path / "data"), str(tmp_path / "out")])

    write_source_file(
        "orders_source/a.xlsx",
        as_workbook([["order_amount", "order_id", "customer_id"], ["99", "x", "K1"]]),
    )
    write_source_file(
        "orders_source/B.xlsx",
        as_workbook([["order_id", "customer_id", "order_amount"], ["x", "K1", "7"]]),
    )
    write_source_file(
        "customers_source/1.xlsx",
        as_workbook([["customer_id", "a.note", "order_count"], ["K1", "mine", "5"]]),
    )
    write_source_file("support_tickets_source/1.xlsx.partial", b"half")
    assert (
        run_job() == 1
        and "no workbook in support_tickets_source" in capsys.readouterr().err
    )
    write_source_file("support_tickets_source/1.xlsx", b"half")
    assert (
        run_job() == 1 and "1.xlsx at support_tickets_source" in capsys.readouterr().err
    )
    assert not (tmp_path / "out").exists()
    write_source_file("support_tickets_source/1.xlsx", as_workbook([["ticket_id"]]))
    assert run_job() == 0
    [customer] = read_published_csv(tmp_path / "out" / "customer_profile")
    assert (
        float(customer["total_net_revenue"]),
        customer["order_count"],
        customer["a.note"],
    ) == (7, "1", "mine")


def test_reports_source_status_and_load_errors_per_folder(delivered, tmp_path):
    order_sources_df = (
        inspect_folders(delivered, str(tmp_path))
        .where("dataset = 'orders'")
        .drop("dataset")
    )
    sources_by_folder = {row[0]: row[1:] for row in order_sources_df.collect()}
    assert sources_by_folder["no_ids"] == (
        "orders_source.csv",
        "loaded",
        2,
        "customer_id,customer_name",
    )
    assert sources_by_folder["broken"] == (
        "orders_source.csv",
        "unreadable",
        None,
        None,
    )
    assert sources_by_folder["stray"] == (None, "missing", None, None)
    problems = {
        row["problem"] for row in read_published_csv(tmp_path / "source_problems")
    }
    assert "found neither orders_source.csv nor orders_source.xlsx" in problems

    extract_cells(delivered, ".xlsx", str(tmp_path))
    assert [
        row["folder_id"] for row in read_published_csv(tmp_path / "unreadable_files")
    ] == ["good"]


def test_order_files_are_cleaned_using_available_columns(delivered):
    cleaned_df = clean_delivered_orders(decode_sources(delivered, [ORDERS])).where(
        "folder_id IN ('good', 'no_ids')"
    )
    expected = [
        ("good", 1, "K1", 40.0, None),
        ("no_ids", 1, "K1", None, "Ada"),
        ("no_ids", 2, "K1", None, "Ada"),
    ]
    assert_same_rows(
        rows(
            cleaned_df,
            "folder_id",
            "row_no",
            "customer_id",
            "net_revenue",
            "customer_name",
        ),
        expected,
    )


def test_schema_drift_reports_missing_unknown_duplicate_and_reordered_columns(spark):
    first_col, second_col, *other_cols = ORDERS.columns
    headers = [
        ORDERS.columns,
        [second_col, first_col, *other_cols[:-1], "note", "note"],
        ["note", second_col, *other_cols[:-1]],
        ["note", second_col, *other_cols[:-1]],
    ]
    files = [
        (n, n, "orders_source.csv", as_csv([header, *[["x"]] * n]))
        for n, header in enumerate(headers)
    ]
    blocks = decode_sources(
        make_df(spark, FILES_SCHEMA, [*files, (9, 9, "orders_source.csv", b"")])
    )
    expected = [
        (first_col, "absent", True, 2, 5, 2),
        (other_cols[-1], "absent", False, 3, 6, 1),
        ("note", "unknown", False, 3, 6, 1),
        ("note", "repeated", False, 1, 1, 1),
        (first_col, "moved", False, 1, 1, 1),
        (second_col, "moved", False, 1, 1, 1),
    ]
    assert_same_rows(
        detect_schema_drift(blocks).collect(), [("orders", *row) for row in expected]
    )


def test_delivered_file_results_match_reference_sql(spark, odd_tables):
    cleaned_df = deliveries.clean_drifting_orders(spark, odd_tables).withColumnRenamed(
        "row_no", "source_row"
    )
    for folder_id in (1, 2):
        folder_df = cleaned_df.where(col("folder_id") == folder_id).drop(
            "folder_id", "customer_name"
        )
        assert_matches_sql(folder_df, "clean_orders", odd_tables)
    kpis = tuple(
        run_sql_to_pandas("kpi_summary", odd_tables)
        .set_index("metric")
        .value[list(KPIS)]
    )
    profiles = deliveries.folder_profiles(spark, odd_tables).withColumnRenamed(
        "row_no", "source_row"
    )
    assert rows(profiles.select("extra_names", "extra_values").distinct()) == [([], [])]
    xlsx_profile_df = profiles.where("folder_id = 2").drop(
        "folder_id", "extra_names", "extra_values"
    )
    assert_matches_sql(xlsx_profile_df, "customer_profile", odd_tables)
    run_summary_df = deliveries.batch_run_per_folder(spark, odd_tables)
    assert_same_rows(
        run_summary_df.select(*[col(name).cast("double") for name in KPIS]).collect(),
        [kpis, kpis],
    )


@pytest.mark.parametrize(
    "report", [deliveries.read_csv_sources, deliveries.read_xlsx_sources]
)
def test_file_round_trip_preserves_cell_values(spark, odd_tables, report):
    expected = [
        (
            row_no,
            column_no,
            name,
            None if record.get(name) in MISSING_VALUE_MARKERS else record.get(name),
        )
        for dataset, records in zip(DATASETS, generate_skewed_exports())
        for row_no, record in enumerate(records, start=1)
        for column_no, name in enumerate(dataset.columns, start=1)
    ]
    assert_same_rows(report(spark, odd_tables).drop("file_id").collect(), expected)

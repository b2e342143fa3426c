"""Compare reports on the sample deliveries with a reference implementation that reads files and folders sequentially."""

from __future__ import annotations

import io
import re
import zipfile
from collections import defaultdict
from html import unescape
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from accountlens.plans.summaries import KPIS
from accountlens.queries import deliveries
from accountlens.queries.sql import load_sql
from accountlens.sources.datasets import DATASETS, ORDERS, Dataset
from accountlens.sources.markers import MISSING_VALUE_MARKERS
from tests.helpers import assert_same_rows, make_export_table, run_sql

Sheet = list[list[str | None]]


def csv_sheet(content: bytes) -> Sheet:
    pdf = pd.read_csv(
        io.BytesIO(content), header=None, dtype=object, encoding="utf-8-sig"
    )
    return pdf.where(pdf.notna(), None).values.tolist()


def workbook_sheet(content: bytes) -> Sheet:
    """Parse the first worksheet with regexes specific to the sample workbooks, where styles 1 to 3 are dates."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = defaultdict(
        str,
        {
            name.rsplit("/", 1)[-1]: archive.read(name).decode()
            for name in archive.namelist()
        },
    )
    relationship_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["workbook.xml"])[1]
    first_sheet = re.search(
        rf'Id="{relationship_id}"[^>]*?(\w+\.xml)', parts["workbook.xml.rels"]
    )[1]
    epoch = pd.Timestamp(
        "1904-01-01" if 'date1904="1"' in parts["workbook.xml"] else "1899-12-30"
    )

    def extract_text(xml: str) -> str:
        return unescape(re.sub("<f>.*?</f>|<[^>]*>", "", xml))

    shared_strings = [
        extract_text(item)
        for item in re.findall("<si>.*?</si>", parts["sharedStrings.xml"], re.DOTALL)
    ]
    cells = {}
    for column, row, attribute, body in re.findall(
        r'<c r="(\w)(\d+)" (\w="\w+")>(.*?)</c>', parts[first_sheet], re.DOTALL
    ):
        value = extract_text(body)
        if attribute == 't="s"':
            value = shared_strings[int(value)]
        elif attribute == 't="b"':
            value = str(value == "1")
        elif attribute in ('s="1"', 's="2"', 's="3"'):
            value = str((epoch + pd.Timedelta(days=float(value))).round("s"))
        cells[int(row), column] = (
            None if attribute == 't="e"' or value in MISSING_VALUE_MARKERS else value
        )
    columns = [column for row, column in cells if row == 1]
    return [
        [cells.get((row, column)) for column in columns]
        for row in range(1, max(cells)[0] + 1)
    ]


@pytest.fixture(scope="module")
def files(tables) -> list[dict]:
    """Return every delivered file with its parsed ``sheet``, which is None if the file is unreadable."""
    source_files = pq.read_table(Path(tables, "source_files.parquet")).to_pylist()
    for file in source_files:
        try:
            file["sheet"] = (
                workbook_sheet if file["file_name"].endswith(".xlsx") else csv_sheet
            )(file["content"])
        except (ValueError, zipfile.BadZipFile):
            file["sheet"] = None
    return source_files


@pytest.fixture(scope="module")
def folders(files) -> dict[int, dict[Dataset, dict | None]]:
    """Map each folder ID to its source file for each dataset, preferring CSV over XLSX."""
    file_index = {(file["folder_id"], file["file_name"]): file for file in files}
    return {
        folder_id: {
            d: file_index.get(
                (folder_id, f"{d.stem}.csv"),
                file_index.get((folder_id, f"{d.stem}.xlsx")),
            )
            for d in DATASETS
        }
        for folder_id, _ in file_index
    }


def run_sql_on_sheets(
    sheets: dict[Dataset, Sheet], query_name: str, tmp_dir: Path
) -> list[dict]:
    for dataset, (header, *records) in sheets.items():
        records_with_unique_columns = [
            dict(zip(header[::-1], record[::-1])) for record in records
        ]
        pq.write_table(
            make_export_table(dataset, records_with_unique_columns),
            tmp_dir / f"{dataset.stem}.parquet",
        )
    return run_sql(load_sql(query_name), str(tmp_dir)).to_pylist()


@pytest.mark.parametrize(
    ("extension", "report"),
    [(".csv", deliveries.read_csv_sources), (".xlsx", deliveries.read_xlsx_sources)],
)
def test_parsed_cells_match_reference(spark, tables, files, extension, report):
    expected = [
        (file["file_id"], row_no, column_no, name, value)
        for file in files
        if file["sheet"] and file["file_name"].endswith(extension)
        for row_no, record in enumerate(file["sheet"][1:], start=1)
        for column_no, (name, value) in enumerate(
            zip(file["sheet"][0], record), start=1
        )
    ]
    assert_same_rows(report(spark, tables).collect(), expected)


def test_source_load_statuses_match_reference(spark, tables, folders):
    def get_expected_status(file: dict | None) -> tuple:
        if file is None:
            return None, "missing", None, None
        if file["sheet"] is None:
            return file["file_name"], "unreadable", None, None
        return (
            file["file_name"],
            "loaded",
            len(file["sheet"]) - 1,
            ",".join(file["sheet"][0]),
        )

    expected = [
        (folder_id, d.name, *get_expected_status(file))
        for folder_id, sources in folders.items()
        for d, file in sources.items()
    ]
    assert_same_rows(deliveries.load_sources(spark, tables).collect(), expected)


def test_cleaned_orders_per_folder_match_reference(spark, tables, folders, tmp_path):
    expected = []
    for folder_id, sources in folders.items():
        if not (sheet := sources[ORDERS] and sources[ORDERS]["sheet"]):
            continue
        header = sheet[0]
        for order in run_sql_on_sheets(
            {ORDERS: sheet},
            "first_orders" if "order_id" in header else "priced_orders",
            tmp_path,
        ):
            name = (
                sheet[order["source_row"]][header.index("customer_name")]
                if "customer_name" in header
                else None
            )
            values = [
                order[column]
                for column in ("source_row", *ORDERS.columns, "net_revenue")
            ]
            expected.append((folder_id, *values, name and name.title()))
    assert_same_rows(
        deliveries.clean_drifting_orders(spark, tables).collect(), expected
    )


def test_batch_results_per_folder_match_reference(spark, tables, folders, tmp_path):
    def compute_expected_result(sources: dict[Dataset, dict | None]) -> tuple:
        if not all(sources.values()):
            return "missing_source", *[None] * 7
        sheets = {dataset: file["sheet"] for dataset, file in sources.items()}
        if not all(sheets.values()):
            return "unreadable_source", *[None] * 7
        if any(
            set(dataset.required) - set(sheet[0]) for dataset, sheet in sheets.items()
        ):
            return "missing_column", *[None] * 7
        counts = {
            (row["dataset"], row["check"]): row["count"]
            for row in run_sql_on_sheets(sheets, "quality_report", tmp_path)
        }
        kpis = {
            row["metric"]: row["value"]
            for row in run_sql_on_sheets(sheets, "kpi_summary", tmp_path)
        }
        customer_count, *other_kpis = (kpis[name] for name in KPIS)
        at_risk_count = sum(
            row["risk_flag"]
            for row in run_sql_on_sheets(sheets, "customer_profile", tmp_path)
        )
        order_counts = (
            counts["orders", check] for check in ("total_rows", "duplicate_order_id")
        )
        return "ok", *order_counts, int(customer_count), *other_kpis, at_risk_count

    expected = [
        (folder_id, *compute_expected_result(sources))
        for folder_id, sources in folders.items()
    ]
    assert_same_rows(deliveries.batch_run_per_folder(spark, tables).collect(), expected)

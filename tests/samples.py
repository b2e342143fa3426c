"""Synthetic test data: workbooks and a small warehouse with many edge cases and boundary values."""

from __future__ import annotations

import csv
import io
import random
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from accountlens.sources.datasets import CUSTOMERS, ORDERS, TICKETS
from tests.helpers import make_export_table

_SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_FILES_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "folder_id": pa.int64(),
        "file_name": pa.string(),
        "content": pa.binary(),
    }
)
_WORKBOOKS_SCHEMA = _FILES_SCHEMA.set(1, pa.field("folder_name", pa.string()))
_CUSTOMER_SNAPSHOT_SCHEMA = pa.schema(
    {
        "source_row": pa.int64(),
        "customer_id": pa.string(),
        "total_net_revenue": pa.float64(),
        "value_tier": pa.string(),
        "risk_flag": pa.bool_(),
    }
)
_SELECTED_VALUES_TYPE = pa.list_(pa.string())
_SELECTIONS_SCHEMA = pa.schema(
    {
        "selection_id": pa.int64(),
        "regions": _SELECTED_VALUES_TYPE,
        "value_tiers": _SELECTED_VALUES_TYPE,
        "risk_only": pa.bool_(),
    }
)


def build_workbook(
    sheet_data: str, shared_strings: Sequence[str] = (), date1904: bool = False
) -> bytes:
    """Build an XLSX workbook with ``sheet_data`` in its first tab, which is stored as sheet2.xml.

    Styles 1 and 2 are date formats; style 3 is not.
    """

    def build_relationships_xml(**targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f'<Relationships xmlns="urn:links">{"".join(elements)}</Relationships>'

    parts = {
        "_rels/.rels": build_relationships_xml(
            main=("officeDocument", "xl/workbook.xml")
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            notes=("worksheet", "worksheets/sheet1.xml"),
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            styles=("styles", "styles.xml"),
            texts=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(date1904)}"/>'
            '<sheets><sheet name="Data" r:id="data"/><sheet name="Notes" r:id="notes"/></sheets></workbook>'
        ),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{_SPREADSHEET_NAMESPACE}"><numFmts><numFmt numFmtId="164" formatCode="[$-409]d\\-mmm"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0&quot; days&quot;"/></numFmts><cellXfs>'
            '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NAMESPACE}">{"".join(f"<si>{item}</si>" for item in shared_strings)}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData>{sheet_data}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def as_workbook(records: Iterable[Sequence[str | None]]) -> bytes:
    def build_cell_xml(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return build_workbook(
        "".join(
            f"<row>{''.join(map(build_cell_xml, record))}</row>" for record in records
        )
    )


def as_csv(records: Iterable[Sequence[str | None]], line_end: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue().encode()


def to_rows_with_header(
    records: Sequence[dict], columns: Sequence[str]
) -> list[list[str | None]]:
    return [
        list(columns),
        *([record.get(name) for name in columns] for record in records),
    ]


def generate_skewed_exports(
    seed: int = 1, num_orders: int = 900
) -> tuple[list[dict], list[dict], list[dict]]:
    """Generate orders, customers and tickets with many ties and about a third of the rows on one customer ID."""
    rng = random.Random(seed)

    def pick(*values: str | None) -> str | None:
        return rng.choice(values)

    def generate_customer_id() -> str | None:
        clean_id = f"C{rng.randrange(40)}"
        return pick(
            *["C0"] * 7,
            *[clean_id] * 9,
            None,
            " ",
            f"\u00a0{clean_id}\t",
            clean_id.lower(),
            "walk-in",
        )

    def generate_timestamp() -> datetime:
        day = datetime(2023, 12, 1) + timedelta(
            days=rng.choice([rng.randrange(800), 31 + 3 * rng.randrange(4)])
        )
        return day + timedelta(
            hours=rng.choice([0, 0, 12, 23]), microseconds=rng.choice([0, 0, 0, 1])
        )

    def format_randomly(timestamp: datetime) -> str | None:
        parseable_values = [
            str(timestamp),
            timestamp.isoformat(),
            f" {timestamp:%Y-%m-%d} ",
            f"{timestamp:%Y-%m-%d %H:%M}",
        ]
        return pick(
            *parseable_values * 4,
            None,
            "2025-02-30",
            f"{timestamp:%d/%m/%Y}",
            f"{timestamp:%Y/%m/%d}",
        )

    def generate_order() -> dict:
        return {
            "order_id": pick(*[f"O{rng.randrange(2 * num_orders)}"] * 8, None, "O0"),
            "customer_id": generate_customer_id(),
            "order_date": format_randomly(generate_timestamp()),
            "order_amount": pick(
                *[f"{rng.uniform(1, 900):.2f}"] * 6,
                "500",
                "500",
                "1e3",
                " .5 ",
                "-250",
                "0",
                "12d",
                None,
                "60000",
            ),
            "currency": pick("EUR", "eur", "USD", None),
            "product_category": pick(
                "Desks",
                "Desks",
                "desks ",
                "Lamps",
                "Lamps",
                "Café  Bars",
                "Café Bars",
                None,
            ),
            "quantity": pick("1", "2", "3.0", "1.5", "0", "many", None),
            "discount_pct": pick(
                "0", "0", "10", "33.33", "100", "120", "-5", "10%", None
            ),
            "sales_channel": pick("Shop", "Phone", None),
            "payment_status": pick("Paid", " PENDING\u3000", "overdue", None),
            "delivery_status": pick("Sent", 'left at "door",\nsee C:\\notes\\', None),
            "sales_rep": pick("Ana", "Bo", None),
            "source_system": pick("new", "old", None),
        }

    def generate_customer() -> dict:
        return {
            "customer_id": generate_customer_id(),
            "customer_name": pick(
                " o'neil-WEST 4x4",
                "Oneil West 4x4",
                "oneil wset 4x4",
                'ØR "工房"\nab',
                "???",
                None,
            ),
            "signup_date": format_randomly(generate_timestamp()),
            "region": pick("Lakelands", "Lakelands", "Amber Coast", "lakelands ", None),
            "segment": pick("Small", "Small", "Large", None),
            "industry": pick("Farming", None),
            "account_owner": pick("Cy", "Di", "Ed", "Flo", None),
            "contract_tier": "Plus",
            "country": pick("North", "South", None),
            "active_flag": pick("Y", "Y", "yes", " No ", "0", "0.0", None),
        }

    def generate_ticket() -> dict:
        created_at = generate_timestamp()
        return {
            "ticket_id": pick(*[f"T{rng.randrange(num_orders)}"] * 8, None),
            "customer_id": generate_customer_id(),
            "created_date": format_randomly(created_at),
            "resolved_date": format_randomly(
                created_at + timedelta(hours=rng.choice([-1, 2, 24, 72, 168, 400]))
            ),
            "severity": pick("Minor", "Major", None),
            "ticket_type": pick("Fault", "Question", None),
            "product_area": pick("Desks", "Lamps", None),
            "assigned_team": pick("Day", "Night", None),
            "satisfaction_score": pick(
                "1", "2.5", "3", "3", " 4 ", "5", "10", "NaN", None
            ),
            "reopened_flag": pick("N", " y", None),
            "sla_hours": pick("24", "72", "7.5", "0", "1 day", None),
        }

    tickets = [generate_ticket() for _ in range(num_orders // 3)]
    return (
        [generate_order() for _ in range(num_orders)],
        [generate_customer() for _ in range(num_orders // 9)],
        tickets + tickets[:20],
    )


def write_warehouse(
    data_dir: Path,
    orders: Sequence[dict],
    customers: Sequence[dict],
    tickets: Sequence[dict],
) -> str:
    """Write all warehouse tables as Parquet and return the directory path.

    Each export is also stored in ``source_files`` as CSV (folder 1) and XLSX (folder 2),
    and split across three workbooks in ``export_workbooks``.
    """
    files, workbooks = [], []
    for dataset, records in (
        (ORDERS, orders),
        (CUSTOMERS, customers),
        (TICKETS, tickets),
    ):
        table = make_export_table(dataset, records)
        shuffled_indices = random.Random(0).sample(range(len(records)), len(records))
        pq.write_table(
            table.take(pa.array(shuffled_indices, pa.int64())),
            data_dir / f"{dataset.stem}.parquet",
        )
        sheet_rows = to_rows_with_header(records, dataset.columns)
        files += [
            (1, f"{dataset.stem}.csv", as_csv(sheet_rows)),
            (2, f"{dataset.stem}.xlsx", as_workbook(sheet_rows)),
        ]
        for part_index in (2, 0, 1):
            part_records = records[
                len(records) * part_index // 3 : len(records) * (part_index + 1) // 3
            ]
            columns = dataset.columns[::-1] if part_index else dataset.columns
            workbooks.append(
                (
                    dataset.stem,
                    f"part-{part_index}.xlsx",
                    as_workbook(to_rows_with_header(part_records, columns)),
                )
            )
    selections = [
        (None, None, None),
        ([], [], True),
        ([None], [], False),
        (["Lakelands", "Lakelands", None], ["High", "Medium"], False),
        (["Lakelands", "Amber Coast", "Nowhere"], None, True),
    ]
    tables = [
        ("source_files", _FILES_SCHEMA, files),
        ("export_workbooks", _WORKBOOKS_SCHEMA, workbooks),
        ("dashboard_selections", _SELECTIONS_SCHEMA, selections),
        (
            "profile_before",
            _CUSTOMER_SNAPSHOT_SCHEMA,
            _generate_customer_snapshot(customers, seed=1),
        ),
        (
            "profile_after",
            _CUSTOMER_SNAPSHOT_SCHEMA,
            _generate_customer_snapshot(customers, seed=2),
        ),
    ]
    for name, schema, records in tables:
        numbered_rows = [
            dict(zip(schema.names, (row_number, *record)))
            for row_number, record in enumerate(records, start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(numbered_rows, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _generate_customer_snapshot(customers: Sequence[dict], seed: int) -> list[tuple]:
    rng = random.Random(seed)
    choices = (
        [None, float("nan"), float("inf"), 1.0, 1.004, 1.01],
        ["Low", "Low", "low", None],
        [True, True, None],
    )
    return [
        (customer.get("customer_id"), *map(rng.choice, choices))
        for customer in customers
        if rng.random() < 0.8
    ]

"""Tests for reading and writing CSV files and workbooks. All file contents, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import random
import re
from datetime import datetime
from decimal import Decimal

import pytest

from accountlens.errors import MissingSourceError, PublishError, UnreadableSourceError
from accountlens.queries.warehouse import FILES_SCHEMA
from accountlens.sources import decoding
from accountlens.sources.csv_export import load_csv, with_record_numbers
from accountlens.sources.datasets import ORDERS, SOURCE_ROW
from accountlens.sources.decoding import (
    blocks_to_cells,
    blocks_to_table,
    decode_files,
    get_file_outcomes,
)
from accountlens.sources.discovery import resolve_source, scan_parquet
from accountlens.sources.positions import with_delivery_position
from accountlens.sources.published import (
    read_output,
    read_table,
    write_csv,
    write_csv_per_group,
    write_table,
)
from accountlens.sources.versions import list_obsolete_versions
from accountlens.sources.workbook_export import scan_xlsx
from tests.helpers import (
    make_df,
    get_latest_version,
    read_published_csv,
    rows,
    settings,
)
from tests.samples import as_csv, as_workbook, build_workbook

LINE_BREAKS = ["two\nlines\n\nmore", "cr\r\nlf", "lone\rcr"]
EDGE_CASE_STRINGS = [
    " pad ",
    "a,b",
    'say "hi"',
    '"',
    *LINE_BREAKS,
    "C:\\",
    '\\"',
    "#x",
    "工房",
]


def decode_contents(spark, file_name: str, *contents: bytes):
    return decode_files(
        make_df(
            spark,
            FILES_SCHEMA,
            [(n, 1, file_name, content) for n, content in enumerate(contents)],
        )
    )


def collect_in_file_order(df) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(SOURCE_ROW).drop(SOURCE_ROW).collect()]


@pytest.fixture
def read_csv(spark):
    """Yield a CSV reader that uses tiny input splits to simulate large files."""
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 256,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        yield lambda path: load_csv(spark, str(path))


def test_decode_csv_handles_bom_blank_lines_null_markers_and_short_records(spark):
    content = '\ufeff\r\nid,note,id\r\n\r\n1," a,""b""\r\nc\\",NA\n"null", N/A\n,,\n4'.encode()
    cells = (
        blocks_to_cells(decode_contents(spark, "f.csv", content), [])
        .orderBy("row_no", "column_no")
        .collect()
    )
    assert [cell.column_name for cell in cells[:3]] == ["id", "note", "id"]
    assert [cell.value for cell in cells] == [
        "1",
        ' a,"b"\r\nc\\',
        None,
        None,
        " N/A",
        *[None] * 4,
        "4",
        None,
        None,
    ]


def test_corrupt_files_report_errors_and_yield_no_rows(spark):
    csv_cases = {
        b"": "no header",
        b"a\n\xff": "utf-8",
        b'a\n1\n"open': "never closed",
        b"a\n1\n2,3": "more fields",
    }
    xlsx_cases = {
        b"a,b": "zip",
        as_workbook([["a"]])[:-40]: "zip",
        build_workbook(""): "no header",
        build_workbook("<row>"): "Parse",
    }
    xlsx_cases |= {
        build_workbook('<row r="9999999999"/>'): "out of place",
        build_workbook('<row><c r="ZZZZZZZZ1"/></row>'): "outside",
    }
    valid_workbook = as_workbook([["a"]])
    for method, expected_error in ((b"\x0c", "OSError"), (b"\x63", "not supported")):
        xlsx_cases[
            re.sub(
                rb"(?s)(PK\x01\x02.{6}).",
                lambda match: match[1] + method,
                valid_workbook,
            )
        ] = expected_error
    for name, cases in (("f.csv", csv_cases), ("f.xlsx", xlsx_cases)):
        blocks = decode_contents(spark, name, *cases)
        errors = [
            row.problem
            for row in get_file_outcomes(blocks).orderBy("file_id").collect()
        ]
        assert all(
            expected_error in error
            for expected_error, error in zip(cases.values(), errors, strict=True)
        )
        assert blocks_to_cells(blocks, ["file_id"]).isEmpty()


@pytest.mark.parametrize(
    ("date1904", "day"), [(False, "2024-01-01"), (True, "2028-01-02")]
)
def test_decodes_all_workbook_cell_types(spark, date1904, day):
    cells = {
        '<c t="s"><v>1</v></c>': " rich text",
        '<c t="inlineStr"><is><t>a_x000D_b</t></is></c>': "a\rb",
        '<c t="str"><f>A1</f><v>result</v></c>': "result",
        '<c t="b"><v>0</v></c>': "False",
        '<c t="e"><v>#DIV/0!</v></c>': None,
        '<c s="1"/>': None,
        '<c s="1"><v>45292.7499999</v></c>': f"{day} 18:00:00",
        '<c s="2"><v>45292</v></c>': f"{day} 00:00:00",
        '<c s="3"><v>1.50E2</v></c>': "1.50E2",
    }
    sheet = '<row><c t="s"><v>0</v></c></row>' + "".join(
        f"<row>{cell}</row>" for cell in cells
    )
    shared_strings = [
        "<t>value</t>",
        "<r><t> rich</t></r><r><rPr><b/></rPr><t> text</t></r><rPh><t>hint</t></rPh>",
    ]
    df = blocks_to_table(
        decode_contents(
            spark, "f.xlsx", build_workbook(sheet, shared_strings, date1904)
        ),
        [],
        ["value"],
    )
    assert [row.value for row in df.orderBy("row_no").collect()] == list(cells.values())


def test_workbook_drops_trailing_empty_rows_and_reads_missing_cells_as_null(spark):
    sheet = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="AB3"><v>7</v></c></row><row r="9"><c r="A9" s="1"/></row>'
    )
    blocks = decode_contents(
        spark, "f.xlsx", build_workbook(sheet, ["<t>a</t>", "<t>b</t>"])
    )
    df = blocks_to_table(blocks, [], ["b", "absent", "a"]).orderBy("row_no")
    assert [tuple(row) for row in df.collect()] == [
        (1, None, None, None),
        (2, "7", None, None),
    ]


def test_blocks_to_table_can_preserve_extra_fields(spark):
    df = blocks_to_table(
        decode_contents(spark, "f.csv", b"note,id,id\nx,1,NA\n"),
        [],
        ["id", "absent"],
        rest="others",
    )
    assert df.collect() == [(1, "1", None, [("note", "x"), ("id", None)])]


def test_rows_are_numbered_across_blocks(spark):
    row_count = 2 * decoding.RECORDS_PER_BLOCK + 1
    blocks = decode_contents(
        spark, "f.csv", as_csv([["n"], *([str(n)] for n in range(1, row_count + 1))])
    )
    assert rows(get_file_outcomes(blocks), "row_count") == [(row_count,)]
    assert blocks_to_table(blocks, [], ["n"]).filter("n = row_no").count() == row_count


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_csv_preserves_special_characters_and_record_order(
    read_csv, tmp_path, line_end
):
    rng = random.Random(2)
    records = [
        (rng.choice(EDGE_CASE_STRINGS), str(n), rng.choice([*EDGE_CASE_STRINGS, None]))
        for n in range(150)
    ]
    records[70] = ("a line\n" * 150, "spans several splits", None)
    for name, part in (("part 1.csv", records[100:]), ("part 0.csv", records[:100])):
        (tmp_path / name).write_bytes(as_csv([("a", "n", "b"), *part], line_end))
    assert collect_in_file_order(read_csv(tmp_path)) == records
    assert sorted(map(tuple, with_record_numbers(read_csv(tmp_path)).collect())) == [
        (position, *record) for position, record in enumerate(records, start=1)
    ]


def test_quotes_inside_unquoted_fields_are_literal(read_csv, tmp_path):
    expected_by_line = {
        '5" disk,x': ('5" disk', "x"),
        '"a,\n",7"': ("a,\n", '7"'),
        '"\n","b\n""\nc"': ("\n", 'b\n"\nc'),
    }
    sampled_lines = random.Random(3).choices(list(expected_by_line), k=101)
    (tmp_path / "new export.csv").write_text("a,b\n" + "\n".join(sampled_lines))
    assert collect_in_file_order(read_csv(tmp_path)) == [
        expected_by_line[line] for line in sampled_lines
    ]


@pytest.mark.parametrize("rare", ['"6","x"', '"6\r\n""\n"z,x'])
def test_load_csv_matches_decode_files(spark, read_csv, tmp_path, rare):
    rng = random.Random(4)
    lines = [
        "a,b",
        *rng.choices(["1,x", '"1"z,"2" "3"', '4,""', "", '"""5,",', "é", rare], k=120),
    ]
    content = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines).encode()
    (tmp_path / "f.csv").write_bytes(content)
    decoded_rows = [
        row[1:]
        for row in sorted(
            blocks_to_table(
                decode_contents(spark, "f.csv", content), [], ["a", "b"]
            ).collect()
        )
    ]
    assert {("1", "x"), ("1z", '2 "3"')} < set(decoded_rows)
    assert collect_in_file_order(read_csv(tmp_path)) == decoded_rows
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.minPartitionNum": 1,
        },
    ):
        assert collect_in_file_order(read_csv(tmp_path)) == decoded_rows


def test_load_csv_handles_bom_blank_lines_null_markers_short_records_and_duplicate_columns(
    read_csv, tmp_path
):
    (tmp_path / "f.csv").write_bytes(
        '\ufeffid,a.b,id\n\n1,"NA",x\n\n\n2\n"", null ,\n'.encode()
    )
    df = read_csv(tmp_path / "f.csv")
    assert df.columns == [SOURCE_ROW, "id", "a.b", "id.1"]
    assert collect_in_file_order(df) == [
        ("1", None, "x"),
        ("2", None, None),
        (None, " null ", None),
    ]
    assert df.count() == 3


@pytest.mark.parametrize(
    ("parts", "complaint"),
    [
        ([b"a,b\n1,2\n3,4,5\n"], "more fields than the header"),
        ([b"a,b\n1,2\n", b"b,a\n3,4\n"], "header"),
        ([b'a,b\n1,"cut off\n2,3\n'], "never closed"),
        ([b"a,b\n1,caf\xe9\n"], "UTF-8"),
        ([b""], "no header"),
        ([b"\n\n"], "no header"),
    ],
)
def test_load_csv_raises_on_malformed_input(read_csv, tmp_path, parts, complaint):
    for index, content in enumerate(parts):
        (tmp_path / f"part-{index}.csv").write_bytes(content)
    with pytest.raises(UnreadableSourceError, match=complaint):
        read_csv(tmp_path)


def test_delivery_positions_are_independent_of_partition_count(
    spark, read_csv, tmp_path
):
    for name in ("1.csv", "2.csv"):
        (tmp_path / name).write_bytes(
            as_csv([["text"], *([f"{name} {text}"] for text in EDGE_CASE_STRINGS * 9)])
        )
    multi_partition_rows = rows(with_delivery_position(read_csv(tmp_path), 4))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.minPartitionNum": 1,
        },
    ):
        assert (
            rows(with_delivery_position(read_csv(tmp_path), 4)) == multi_partition_rows
        )


def test_load_csv_reads_compressed_part_files(read_csv, tmp_path):
    (tmp_path / "part-0.csv.gz").write_bytes(gzip.compress(b'\n"a\nb",c\n1,2\n'))
    df = read_csv(tmp_path)
    assert (df.columns, collect_in_file_order(df)) == (
        [SOURCE_ROW, "a\nb", "c"],
        [("1", "2")],
    )


def test_scan_xlsx_unions_workbooks_by_column_name(spark, tmp_path):
    (tmp_path / "2.xlsx").write_bytes(as_workbook([["b", "a", "c"], ["3", "4", "5"]]))
    (tmp_path / "1.xlsx").write_bytes(as_workbook([["a", "b"], ["1", "n/a"]]))
    assert collect_in_file_order(scan_xlsx(spark, str(tmp_path))) == [
        ("1", None, None),
        ("4", "3", "5"),
    ]


def test_parquet_without_source_row_preserves_file_order(spark, tmp_path):
    make_df(spark, "n int", [(3,), (1,), (2,)]).coalesce(1).write.parquet(
        str(tmp_path / "t")
    )
    assert collect_in_file_order(scan_parquet(spark, str(tmp_path / "t"))) == [
        (3,),
        (1,),
        (2,),
    ]


def test_resolve_source_prefers_csv_and_raises_on_corrupt_files(spark, tmp_path):
    assert resolve_source(spark, str(tmp_path), ORDERS, required=False) is None
    with pytest.raises(
        MissingSourceError, match=r"orders_source\.csv, .*orders_source\.xlsx"
    ):
        resolve_source(spark, str(tmp_path), ORDERS)

    (tmp_path / "orders_source.xlsx").write_bytes(b"not a workbook")
    with pytest.raises(UnreadableSourceError, match="orders_source.xlsx"):
        resolve_source(spark, str(tmp_path), ORDERS)

    (tmp_path / "orders_source.xlsx").write_bytes(
        as_workbook([["order_id"], ["from workbook"]])
    )
    (tmp_path / "orders_source.csv").write_text("order_id\nfrom csv\n")
    assert collect_in_file_order(resolve_source(spark, str(tmp_path), ORDERS)) == [
        ("from csv",)
    ]

    (tmp_path / "orders_source.csv").write_text("")
    with pytest.raises(UnreadableSourceError, match="orders_source.csv"):
        resolve_source(spark, str(tmp_path), ORDERS)


def test_csv_round_trip_preserves_order_text_and_types(spark, tmp_path):
    schema = (
        "source_row bigint, note string, signup_date timestamp_ntz, total_net_revenue decimal(38,10), "
        "average_order_value double, risk_flag boolean"
    )
    timestamp = datetime(2024, 9, 8, 0, 30, 1, 5)
    texts = [*EDGE_CASE_STRINGS, "", "NA"]
    records = [
        (n, text, timestamp, Decimal(n).scaleb(-10), n / 3e9, n % 2 == 0)
        for n, text in enumerate(texts)
    ]
    records.append((99, None, None, None, None, None))
    write_csv(
        make_df(spark, schema, records[::-1]),
        str(tmp_path / "new"),
        "result",
        [SOURCE_ROW],
    )

    verbatim_df = read_output(spark, str(tmp_path / "new"), "result", markers=())
    assert collect_in_file_order(verbatim_df) == [record[1:] for record in records]
    default_df = read_output(spark, str(tmp_path / "new"), "result")
    assert [record[0] for record in collect_in_file_order(default_df)] == [
        *EDGE_CASE_STRINGS,
        None,
        None,
        None,
    ]


def test_write_csv_replaces_only_target_output(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not ours")
    write_csv(make_df(spark, "a string", [("old",)]), str(tmp_path), "result")
    write_csv(make_df(spark, "a string", []), str(tmp_path), "result", ["a"])
    assert [
        path.read_text()
        for path in get_latest_version(tmp_path / "result").glob("*.csv")
    ] == ["a\n"]
    assert (tmp_path / "keep.txt").exists()
    with pytest.raises(ValueError):
        write_csv(make_df(spark, "a string", []), str(tmp_path), ".")


def test_write_csv_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "result").mkdir()
    (tmp_path / "result" / "notes.txt").write_text("not ours")
    with pytest.raises(PublishError, match="notes.txt"):
        write_csv(make_df(spark, "a string", [("x",)]), str(tmp_path), "result")
    assert (tmp_path / "result" / "notes.txt").exists()


def test_stale_partitions_are_replaced_even_in_dynamic_overwrite_mode(spark, tmp_path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for key in ("old", "new"):
            df = make_df(spark, "key string, a int", [(key, 1)])
            write_csv_per_group(df, df.select("key"), str(tmp_path), "result", ["a"])
    assert [
        path.name for path in get_latest_version(tmp_path / "result").glob("key=*")
    ] == ["key=new"]


def test_each_part_file_has_group_specific_header(spark, tmp_path):
    groups_df = make_df(
        spark,
        "key int, extra_names array<string>",
        [(1, ['my "note",']), (2, []), (3, ["unused"])],
    )
    records = [
        (1, n, [text]) for n, text in enumerate([*EDGE_CASE_STRINGS, None] * 5)
    ] + [(2, 0, [])]
    df = make_df(spark, "key int, n int, extra_values array<string>", records)
    write_csv_per_group(df, groups_df, str(tmp_path), "r", ["n"])
    version_dir = get_latest_version(tmp_path / "r")
    expected = [
        {"n": str(n), 'my "note",': text or ""} for _, n, [text] in records[:-1]
    ]
    assert len(list(version_dir.glob("key=1/part-*"))) > 1
    assert read_published_csv(tmp_path / "r", "key=1") == expected
    assert [
        path.read_text() for path in sorted(version_dir.glob("key=[23]/part-*"))
    ] == ["n\n0\n", "n,unused\n"]


def test_missing_or_uncommitted_output_reads_as_none(spark, tmp_path):
    assert read_output(spark, str(tmp_path), "result") is None
    (tmp_path / "result" / "version-00000000").mkdir(parents=True)
    (tmp_path / "result" / "version-00000000" / "part-0.csv").write_text("a\n1\n")
    assert read_output(spark, str(tmp_path), "result") is None


def test_previous_version_stays_readable_after_failed_and_successful_writes(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    write_csv(make_df(spark, "a string", [("old",)]), output_dir, "result")
    previous_df = read_output(spark, output_dir, "result")
    with pytest.raises(PublishError):
        write_csv(
            spark.range(1).selectExpr("string(raise_error(string(id))) AS a"),
            output_dir,
            "result",
        )
    assert rows(read_output(spark, output_dir, "result"), "a") == [("old",)]

    write_csv(make_df(spark, "a string", [("new",)]), output_dir, "result")
    assert rows(read_output(spark, output_dir, "result"), "a") == [("new",)]
    assert rows(previous_df, "a") == [("old",)]
    obsolete_versions = [
        path.rsplit("/", 1)[-1]
        for path in list_obsolete_versions(spark, output_dir, "result")
    ]
    assert obsolete_versions == ["version-00000000", "version-00000001"]


def test_patch_is_obsolete_only_when_all_its_partitions_are_replaced(spark, tmp_path):
    output_dir = str(tmp_path / "east + west")

    def write_patch(*records: tuple) -> list[tuple]:
        return rows(
            write_table(
                make_df(spark, "key int, a string", records),
                output_dir,
                "result",
                "key",
            )
        )

    assert write_patch() == []
    assert write_patch((1, "first"), (2, "first")) == [(1, "first"), (2, "first")]
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert write_patch((2, "second")) == [(1, "first"), (2, "second")]
    assert len(list_obsolete_versions(spark, output_dir, "result")) == 1
    write_patch((1, "third"))
    assert sorted(rows(read_table(spark, output_dir, "result"), "key", "a")) == [
        (1, "third"),
        (2, "second"),
    ]
    obsolete_versions = [
        path.rsplit("/", 1)[-1]
        for path in list_obsolete_versions(spark, output_dir, "result")
    ]
    assert obsolete_versions == ["patch-00000000", "patch-00000001"]


def test_failed_write_raises_publish_error(spark, tmp_path):
    (tmp_path / "file").write_text("in the way")
    with pytest.raises(PublishError, match="Could not publish result"):
        write_csv(
            make_df(spark, "a string", [("x",)]), str(tmp_path / "file"), "result"
        )

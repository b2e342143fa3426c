from __future__ import annotations

from accountlens.llm import queries
from accountlens.llm.boilerplate import extract_host, remove_boilerplate
from tests.helpers import assert_same_rows, get_final_plan, make_df, rows, run_sql
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "doc_id long, source string, text string"


def test_line_dedup_query_matches_sql_without_python_udfs(spark, tables, many_tasks):
    result = queries.line_dedup(spark, tables)
    expected = run_sql(queries.LINE_DEDUP_SQL, tables)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(result.collect(), zip(*expected.to_pydict().values()))
    assert not any(
        node in get_final_plan(result)
        for node in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_removes_only_lines_above_max_ratio_per_host(spark):
    pages = [(n, "small", f"Menu\nown {n}" if n < 4 else f"own {n}") for n in range(10)]
    pages += [
        (n, "large", f"Menu\nown {n}" if n < 16 else f"own {n}") for n in range(10, 30)
    ]
    cleaned = dict(
        rows(
            remove_boilerplate(make_df(spark, PAGES_SCHEMA, pages), max_ratio=0.3),
            "doc_id",
            "text",
        )
    )
    assert cleaned == {n: f"own {n}" if n < 10 else text for n, _, text in pages}


def test_handles_edge_case_pages(spark):
    pages = [
        (1, None, "Menu\n\nbody\n  Menu\r"),
        (1, None, "other\nMenu"),
        (None, None, "Menu\n" * 50_000 + "end"),
        (2, None, None),
        (3, None, ""),
        (4, "tiny", "twice\ntwice\ntwice"),
        *[(5, "copies", "same\n \nsame")] * 3,
    ]
    input_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, pages), "_page", "_LINES", "line", "n_lines"
    )
    expected = [
        (1, "\nbody", 4, 2),
        (1, "other", 2, 1),
        (None, "end", 50_001, 50_000),
        (2, None, 0, 0),
        (3, "", 0, 0),
        (4, "twice\ntwice\ntwice", 3, 0),
        *[(5, " ", 3, 2)] * 3,
    ]
    actual = rows(
        remove_boilerplate(input_df),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
        "_page",
        "_LINES",
        "line",
    )
    assert_same_rows(actual, [(*row, "mine", "mine", "mine") for row in expected])


def test_extracts_hosts_from_urls(spark):
    urls = [
        "https://A.example/1",
        "http://a.example:80/2?x",
        "https://a.example/3#top",
        "https://b.example",
        "no url",
    ]
    pages = make_df(
        spark,
        "doc_id long, url string, text string",
        [(n, url, f"Menu\n{n}") for n, url in enumerate(urls)],
    )
    assert rows(
        remove_boilerplate(pages, extract_host("url")), "doc_id", "n_dropped"
    ) == list(enumerate([1, 1, 1, 0, 0]))


def test_handles_empty_input(spark):
    assert remove_boilerplate(make_df(spark, PAGES_SCHEMA, [])).isEmpty()

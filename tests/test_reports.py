"""Tests comparing the standard reports with their reference SQL and checking their physical plans."""

from __future__ import annotations

import re
from importlib import resources

import pytest

from accountlens.plans.quality import quality_report
from accountlens.queries import sql
from accountlens.queries.catalog import standard_reports
from accountlens.queries.warehouse import Warehouse
from tests.helpers import assert_matches_sql, get_physical_plan

REPORTS = standard_reports()
REPORTS_WITH_SQL = [
    name for name in REPORTS if resources.files(sql).joinpath(f"{name}.sql").is_file()
]


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(spark, request, name, folder):
    folder = request.getfixturevalue(folder)
    report = REPORTS[name](spark, folder)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", get_physical_plan(report)
    )
    assert_matches_sql(report, name, folder)


@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_empty_tables(spark, empty_tables, name):
    report = REPORTS[name](spark, empty_tables)
    if name in REPORTS_WITH_SQL:
        assert_matches_sql(report, name, empty_tables)
    else:
        report.collect()


def test_profile_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark, small_tables
):
    plan = get_physical_plan(REPORTS["customer_profile"](spark, small_tables))
    assert plan.count("FileScan") == 3
    assert not re.search("delivery_status|sales_rep|assigned_team", plan)
    assert re.search(r"WindowGroupLimit .*, Partial", plan)
    assert "partial_sum(net_revenue" in plan


def test_quality_report_scans_each_table_once(spark, small_tables):
    assert (
        get_physical_plan(quality_report(Warehouse(spark, small_tables).raw)).count(
            "FileScan"
        )
        == 3
    )

"""Tests for quality checks, cleaning, the customer profile and its roll-ups, on hand-verifiable inputs."""

from __future__ import annotations

from datetime import datetime

import pytest

from accountlens.errors import MissingColumnError
from accountlens.plans.cleaning import (
    clean_customers,
    clean_orders,
    clean_sources,
    clean_tickets,
)
from accountlens.plans.profile import customer_profile, order_summary
from accountlens.plans.quality import quality_report, report_sort_key
from accountlens.plans.summaries import category_revenue, kpi_summary, region_revenue
from accountlens.sources.datasets import CUSTOMERS, ORDERS, TICKETS, Sources
from tests.helpers import assert_same_rows, make_export_df, make_df, rows


def make_order(
    order_id: str | None,
    customer_id: str | None,
    amount: str | None,
    **extra_fields: str,
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_amount": amount,
        **extra_fields,
    }


def cleaned(spark, orders=(), customers=(), tickets=()) -> Sources:
    raw = (
        make_export_df(spark, ORDERS, orders),
        make_export_df(spark, CUSTOMERS, customers),
        make_export_df(spark, TICKETS, tickets),
    )
    return clean_sources(Sources(*raw))


def get_quality_report_counts(raw: Sources) -> list[int]:
    return [
        row["count"] for row in quality_report(raw).orderBy(report_sort_key()).collect()
    ]


def test_quality_report_counts_violations_in_raw_rows(spark):
    orders = [
        make_order("a", "K1", "0"),
        make_order("a", None, "-7"),
        make_order("a ", " ", "twelve"),
        make_order(None, "K2", None),
        make_order(None, "K2", "3"),
    ]
    customers = [{"customer_id": value} for value in ("K1", "K1", "k1", None)]
    tickets = [
        {"resolved_date": "soon", "satisfaction_score": "11"},
        {"satisfaction_score": "4/5"},
        {},
    ]
    raw = Sources(
        make_export_df(spark, ORDERS, orders),
        make_export_df(spark, CUSTOMERS, customers),
        make_export_df(spark, TICKETS, tickets),
    )
    assert get_quality_report_counts(raw) == [5, 2, 1, 3, 4, 1, 1, 3, 2, 2]


def test_quality_checks_report_zero_for_missing_columns(spark):
    note_only_df = make_df(spark, "note string", [("x",), (None,)])
    assert get_quality_report_counts(
        Sources(note_only_df, note_only_df, note_only_df)
    ) == [2, 0, 0, 0, 2, 0, 0, 2, 0, 0]


def test_order_deduplication_keeps_first_row_even_if_invalid(spark):
    orders = [
        make_order("a", "\tK1 ", "?"),
        make_order("a", "K1", "80"),
        make_order("b", None, "80", discount_pct="25"),
    ]
    result = rows(
        cleaned(spark, orders).orders, "order_id", "customer_id", "net_revenue"
    )
    assert_same_rows(result, [("a", "K1", None), ("b", None, 60.0)])


def test_cleaning_handles_missing_extra_and_numeric_columns(spark):
    schema = "line int, order_id bigint, customer_name string, order_amount double, `note.1` string"
    orders = make_df(
        spark, schema, [(2, 7, "x", 1.0, "b"), (1, 7, "ada o'day", 40.0, "a")]
    )
    result = clean_orders(orders, order_by="line")
    assert [row.asDict() for row in result.collect()] == [
        {
            "line": 1,
            "order_id": 7,
            "customer_name": "Ada O'Day",
            "order_amount": 40,
            "note.1": "a",
            "discount_pct": 0,
            "quantity": None,
            "net_revenue": 40,
        }
    ]
    assert (
        clean_orders(make_df(spark, "order_amount string", [("1",), ("1",)])).count()
        == 2
    )
    assert clean_tickets(make_df(spark, "created_date string", [])).columns == [
        "created_date"
    ]


def test_clean_orders_raises_without_ordering_column(spark):
    with pytest.raises(MissingColumnError, match="source_row"):
        clean_orders(make_df(spark, "order_id string", []))


def test_clean_customers_preserves_ids_and_rows(spark):
    signup_dates = "2022-03-04", "?"
    customers = [
        {"customer_id": " k1", "customer_name": "mill house", "signup_date": day}
        for day in signup_dates
    ]
    result = rows(
        clean_customers(make_export_df(spark, CUSTOMERS, customers)),
        "customer_id",
        "customer_name",
        "signup_date",
    )
    assert_same_rows(
        result,
        [(" k1", "Mill House", datetime(2022, 3, 4)), (" k1", "Mill House", None)],
    )


def test_clean_tickets_derives_resolution_days_and_parses_score(spark):
    tickets = [
        {
            "created_date": "2024-02-28",
            "resolved_date": "2024-03-01 09:00",
            "satisfaction_score": " 4 ",
        },
        {"created_date": "2024-02-28", "satisfaction_score": "great"},
    ]
    result = rows(
        cleaned(spark, tickets=tickets).tickets, "resolution_days", "satisfaction_score"
    )
    assert_same_rows(result, [(2, 4.0), (None, None)])


def test_order_summary_counts_non_null_ids_and_averages_non_null_revenue(spark):
    orders = [
        make_order("a", "K1", "100"),
        make_order("b", "K1", None),
        make_order(None, "K2", None),
        make_order("c", None, "5"),
    ]
    summary = order_summary(cleaned(spark, orders).orders)
    assert_same_rows(
        summary.collect(), [("K1", 2, 100.0, 100.0, None), ("K2", 0, 0.0, None, None)]
    )


def test_value_tier_uses_exact_revenue_sum(spark):
    orders = [make_order(str(i), "K1", "0.10") for i in range(10_000)]
    profile = customer_profile(*cleaned(spark, orders, [{"customer_id": "K1"}]))
    assert [
        tuple(row)
        for row in profile.select("total_net_revenue", "value_tier").collect()
    ] == [(1000, "Medium")]


def test_profile_accepts_typed_tables_with_minimal_schema(spark):
    orders = make_df(
        spark,
        "order_id int, customer_id string, net_revenue int",
        [(1, "P", 12_000), (2, "Q", 1_000)],
    )
    customers = make_df(
        spark,
        "customer_id string, active_flag boolean",
        [("P", True), ("Q", None), ("R", False)],
    )
    tickets = make_df(
        spark,
        "ticket_id int, customer_id string, resolution_days int, satisfaction_score int",
        [],
    )
    profile = customer_profile(orders, customers, tickets)
    assert "last_order_date" not in profile.columns
    expected = [
        ("P", "High", 0, False),
        ("Q", "Medium", 0, False),
        ("R", "Low", 0, True),
    ]
    assert (
        rows(profile, "customer_id", "value_tier", "ticket_count", "risk_flag")
        == expected
    )
    assert (
        rows(
            customer_profile(orders, customers.drop("active_flag"), tickets),
            "risk_flag",
        )
        == [(False,)] * 3
    )


def test_kpi_averages_are_means_of_customer_means(spark):
    orders = [
        make_order("a", "K1", "100"),
        make_order("b", "K1", "300"),
        make_order("c", "K2", "400"),
    ]
    scores = [("K1", "1"), ("K1", "3"), ("K2", "5")]
    tickets = [
        {"customer_id": key, "satisfaction_score": score} for key, score in scores
    ]
    profile = customer_profile(
        *cleaned(
            spark, orders, [{"customer_id": key} for key in ("K1", "K2", "K3")], tickets
        )
    )
    expected = {
        "customers": 3,
        "total_net_revenue": 800,
        "average_order_value": 200,
        "average_satisfaction_score": 3.5,
    }
    assert dict(kpi_summary(profile).collect()) == expected


def test_kpi_region_and_category_revenue_include_different_orders(spark):
    orders = [
        make_order("a", "K1", "100", product_category="Desks"),
        make_order("b", "orphan", "50", product_category="Desks"),
        make_order("c", "K2", "7"),
        make_order("d", "K2", None, product_category="Loans"),
    ]
    customers = [{"customer_id": "K1", "region": "Isles"}] * 2 + [
        {"customer_id": "K2"},
        {"region": "Delta"},
    ]
    sources = cleaned(spark, orders, customers)
    profile = customer_profile(*sources)
    assert dict(kpi_summary(profile).collect())["total_net_revenue"] == 207
    assert rows(region_revenue(profile)) == [("Delta", 0, 0), ("Isles", 200, 2)]
    assert rows(category_revenue(sources.orders)) == [
        ("Desks", 150, 2),
        ("Loans", 0, 1),
    ]

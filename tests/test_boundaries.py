"""Boundary and tie-breaking tests for the standard reports, using small inputs with hand-computed results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

import pytest

from accountlens.queries.catalog import standard_reports
from tests.helpers import assert_same_rows, rows
from tests.samples import write_warehouse

NEW_YEAR = datetime(2024, 1, 1)
END = datetime(2026, 1, 1)


def at(
    days: float = 0, hours: float = 0, seconds: float = 0, since: datetime = NEW_YEAR
) -> str:
    return str(since + timedelta(days=days, hours=hours, seconds=seconds))


def make_order(
    customer_id: str | None,
    amount: object = 1,
    order_date: str | None = None,
    **more: str | None,
) -> dict:
    defaults = {"product_category": "Desks"}
    return (
        {
            "customer_id": customer_id,
            "order_amount": str(amount),
            "order_date": order_date,
        }
        | defaults
        | more
    )


def customer(key: str | None, **more: str | None) -> dict:
    return {"customer_id": key, "region": "Lakelands", **more}


def make_ticket(
    key: str,
    created: str | None,
    resolved: str | None = None,
    score: str | None = None,
    **more: str,
) -> dict:
    defaults = {"assigned_team": "Desk", "severity": "Major", "product_area": "Billing"}
    fields = {
        "customer_id": key,
        "created_date": created,
        "resolved_date": resolved,
        "satisfaction_score": score,
    }
    return fields | defaults | more


@pytest.fixture
def report(spark, tmp_path):
    """Run a report on the given rows. ``order_id`` defaults to the order's 1-based position."""

    def run_report(
        name: str,
        orders: Sequence[dict] = (),
        customers: Sequence[dict] = (),
        tickets: Sequence[dict] = (),
    ):
        orders_with_ids = [
            {"order_id": str(position), **record}
            for position, record in enumerate(orders, start=1)
        ]
        return standard_reports()[name](
            spark, write_warehouse(tmp_path, orders_with_ids, customers, tickets)
        )

    return run_report


def test_abc_classes_change_at_exactly_80_and_95_percent(report):
    revenue = {"a": 40, "B": 40, "c": 15, "d": 5, "none": 0}
    result_df = report(
        "revenue_concentration",
        [make_order(*item) for item in revenue.items()],
        [*map(customer, [*revenue, "a"])],
    )
    assert rows(result_df) == [
        ("B", 1, 40, 0.4, "A"),
        ("a", 2, 40, 0.8, "A"),
        ("c", 3, 15, 0.95, "B"),
        ("d", 4, 5, 1, "C"),
    ]


def test_top_customers_by_region_breaks_ties_by_customer_id(report):
    result_df = report(
        "top_customers_by_region",
        [make_order("k", 3), make_order("j", 1)],
        [*map(customer, "abcdefghijkk")],
    )
    ranked = result_df.orderBy("position").collect()
    assert "".join(row.customer_id for row in ranked) == "kjabcdefgh"
    assert [row.region_share for row in ranked[:3]] == [0.75, 0.25, 0]


def test_monthly_trend_fills_empty_months_and_resets_ytd_each_year(report):
    amounts_by_date = {
        "2023-12-31": 100,
        "2024-01-31 23:59:59": 5,
        "2024-12-01": 7,
        "2025-01-01": 11,
        "2026-01-01": 100,
    }
    result_df = report(
        "monthly_category_trend",
        [make_order("a", amount, day) for day, amount in amounts_by_date.items()],
    )
    months = {row.order_month: row[2:] for row in result_df.collect()}
    assert len(months) == 24
    assert months[date(2024, 1, 1)] == (1, 5, None, None, 5)
    assert months[date(2024, 12, 1)] == (1, 7, 0, None, 12)
    assert months[date(2025, 1, 1)] == (1, 11, 7, 5, 11)


def test_revenue_movements_classifies_every_movement_type(report):
    amounts_by_date = {
        "2024-04-01": 5,
        "2024-07-01": 5,
        "2024-12-31": 6,
        "2025-01-01": 0,
        "2025-07-01": 2,
    }
    result_df = report(
        "revenue_movements",
        [make_order("a", amount, day) for day, amount in amounts_by_date.items()],
    )
    assert [row[1:] for row in sorted(result_df.collect())] == [
        ("new", 1, 0, 5),
        ("flat", 1, 5, 5),
        ("grown", 1, 5, 6),
        ("shrunk", 1, 6, 0),
        ("lost", 1, 0, 0),
        ("returning", 1, 0, 2),
        ("lost", 1, 2, 0),
    ]


def test_discount_leakage_counts_discounts_from_0_to_100_percent(report):
    sales = [
        ("Ann", 100, "100"),
        ("Ann", 300, "junk"),
        ("Ann", 50, "100.01"),
        ("Bo", 100, "10"),
        ("Bo", 0, "10"),
    ]
    orders = [
        make_order("a", amount, sales_rep=rep, discount_pct=pct, sales_channel="Web")
        for rep, amount, pct in sales
    ]
    result_df = report("discount_leakage", orders)
    assert rows(result_df) == [
        ("Web", "Ann", 2, 400, 100, 25, 22),
        ("Web", "Bo", 1, 100, 10, 10, 22),
    ]


def test_receivables_aging_buckets_change_after_30_and_90_days(report):
    amounts_by_age = {-1: 1, 30: 2, 31: 4, 90: 8, 91: 16}
    orders = [
        make_order("a", amount, at(-age, 23, since=END), payment_status=" OVERDUE")
        for age, amount in amounts_by_age.items()
    ]
    orders += [
        make_order("a", 32, payment_status="Pending"),
        make_order("a", 64, payment_status="Paid"),
    ]
    assert rows(report("receivables_aging", orders)) == [("a", None, 6, 3, 12, 16, 32)]


def test_trailing_revenue_window_includes_preceding_364_days(report):
    orders = [
        make_order("a", 999, at(0)),
        make_order("a", 1, at(364, 23)),
        make_order("a", 5, at(365)),
    ]
    result_df = report("trailing_customer_revenue", orders)
    assert [row[3:] for row in sorted(result_df.collect())] == [
        (1, 999, "Low"),
        (2, 1000, "Medium"),
        (2, 6, "Low"),
    ]


def test_tier_migration_distinguishes_idle_from_zero_revenue(report):
    orders = [
        make_order("a", 10_000, "2024-12-31 23:59"),
        make_order("a", 9_999.99, "2025-01-01"),
    ]
    orders += [make_order("b", "junk", "2025-05-05")]
    result_df = report("tier_migration", orders, [*map(customer, "aabc")])
    assert rows(result_df) == [
        ("High", "Medium", 1, 10_000, 9_999.99),
        ("Idle", "Idle", 1, 0, 0),
        ("Idle", "Low", 1, 0, 0),
    ]


def test_reorder_is_overdue_after_more_than_three_median_gaps(report):
    order_ages = {
        "on time": (30, 40, 50, 90),
        "late": (31, 31, 41, 51, 91),
        "too few": (300, 301, 302, 302),
    }
    result_df = report(
        "overdue_reorders",
        [
            make_order(key, 1, at(-age, since=END))
            for key, ages in order_ages.items()
            for age in ages
        ],
    )
    assert rows(result_df) == [("late", 4, date(2025, 12, 1), 10, 31)]


def test_equal_values_share_an_rfm_score(report):
    orders = [
        make_order(key, amount, "2025-12-31")
        for key, amount in zip("abcd", (1, 2, 2, 3))
    ] + [make_order("e", 2, at())] * 2
    scores = rows(
        report("rfm_scores", orders), "customer_id", "r_score", "f_score", "m_score"
    )
    assert scores == [
        ("a", 2, 1, 1),
        ("b", 2, 1, 2),
        ("c", 2, 1, 2),
        ("d", 2, 1, 4),
        ("e", 1, 5, 5),
    ]


def test_cohort_uses_earliest_signup_date(report):
    customers = [
        customer(key, signup_date=day)
        for key, day in zip("aab", ("2025-12-01", "2025-11-30", "2025-11-01"))
    ]
    result_df = report(
        "signup_cohort_retention",
        [make_order("a", 9, "2025-10-31"), make_order("a", 4, "2025-11-01")],
        customers,
    )
    assert rows(result_df) == [
        (date(2025, 11, 1), 0, 2, 1, 0.5, 4),
        (date(2025, 11, 1), 1, 2, 0, 0, 0),
    ]


def test_ticket_resolved_at_deadline_does_not_breach_sla(report):
    intervals = [(at(), at(1)), (at(), at(1, seconds=1)), (at(1), at())]
    intervals += [(at(-1, since=END), None), (at(-2, since=END), None)]
    result_df = report(
        "sla_compliance",
        tickets=[make_ticket("a", *interval, sla_hours="24") for interval in intervals],
    )
    assert rows(result_df) == [("Desk", "Major", 4, 2, 2, 0.5)]


def test_backlog_includes_tickets_created_before_period(report):
    tickets = [
        make_ticket("a", at(-9), at(1)),
        make_ticket("a", at(), at(0, 5)),
        make_ticket("a", at(1)),
        make_ticket("a", at(1), at()),
    ]
    daily_counts = [
        row[2:]
        for row in sorted(report("ticket_backlog_daily", tickets=tickets).collect())
    ]
    assert daily_counts == [(1, 1, 1), (1, 1, 1), *[(0, 0, 1)] * 729]


def test_resolution_percentiles_interpolate(report):
    result_df = report(
        "resolution_percentiles",
        tickets=[make_ticket("a", at(), at(0, hours)) for hours in (0, 1, 2, 12, -1)],
    )
    assert_same_rows(result_df.collect(), [("Billing", "Major", 4, 1.5, 9.0, 11.7)])


def test_support_episode_ends_after_gap_over_72_hours(report):
    tickets = [
        make_ticket("a", at(), at(1), "4"),
        make_ticket("a", at(3), score="2"),
        *[make_ticket("a", at(6, seconds=1))] * 2,
    ]
    episodes = rows(
        report("support_episodes", tickets=tickets),
        "episode_no",
        "tickets",
        "open_tickets",
        "lowest_score",
    )
    assert sorted(episodes) == [(1, 2, 1, 2), (2, 2, 2, None)]


def test_preceding_order_matches_equal_timestamps_and_breaks_ties_by_last_row(report):
    orders = [
        make_order("a", 1, at(1)),
        make_order(" a ", 1, at(1)),
        make_order("a", 1, at(1, seconds=1)),
        make_order("b", 1, at()),
    ]
    ticket_args = {"same": ("a", at(1)), "early": ("a", at()), "padded": (" a", at(5))}
    tickets = [
        make_ticket(*args, ticket_id=ticket_id)
        for ticket_id, args in ticket_args.items()
    ]
    result_df = report("ticket_preceding_order", orders, tickets=tickets)
    assert dict(rows(result_df, "ticket_id", "order_id")) == {
        "same": "2",
        "early": None,
        "padded": None,
    }


def test_spend_around_low_score_ticket_covers_days_1_to_90(report):
    orders = [
        make_order("a", 2**n, at(100 + days))
        for n, days in enumerate((-91, -90, -1, 0, 1, 90, 91))
    ]
    result_df = report(
        "spend_around_bad_tickets",
        orders,
        tickets=[make_ticket("a", at(100, 9), score=s) for s in ("2.9", "3")],
    )
    assert rows(result_df) == [("a", date(2024, 4, 10), 1, 2, 2, 6, 48)]


def test_recent_interactions_rank_orders_before_tickets_on_equal_timestamps(report):
    orders = [make_order("a", 1, at(day)) for day in range(10)]
    result_df = report(
        "recent_interactions",
        orders,
        [customer("a")] * 2,
        [make_ticket("a", at(9), ticket_id="0")] * 2,
    )
    assert [row.reference_id for row in sorted(result_df.collect())] == [
        "10",
        "0",
        *"98765432",
    ]


def test_suspected_duplicate_order_window_is_24_hours_inclusive(report):
    orders = [
        make_order("a", 5, at()),
        make_order("a", "5.0", at(1)),
        make_order("a", 5, at(2, seconds=1)),
        make_order("a", 6, at(1)),
    ]
    assert rows(report("suspected_double_orders", orders)) == [
        (2, "2", "a", 5, 1, 86_400)
    ]


def test_customer_in_two_cube_cells_and_its_orders_are_counted_once(report):
    orders = [
        make_order("a", 1_000, order_id="x"),
        make_order("a", 7, order_id="x"),
        make_order("b", 10),
    ]
    inputs = orders, [
        customer("a"),
        customer("a", region="Amber Coast", active_flag="no"),
        customer("b", region=None),
    ]
    # Selection 1 is unfiltered, 2 filters to at-risk customers, and 3 selects only null.
    assert sorted(report("selection_kpis", *inputs).collect())[:3] == [
        (1, 2, 2_010, 670, None, 1),
        (2, 1, 1_000, 1_000, None, 1),
        (3, 0, 0, None, None, 0),
    ]
    by_category = dict(
        rows(
            report("selection_category_revenue", *inputs),
            "selection_id",
            "total_net_revenue",
        )
    )
    assert by_category == {1: 1_017, 2: 1_007, 4: 1_007, 5: 1_007}
    by_region_df = report("selection_region_revenue", *inputs).filter(
        "selection_id < 4"
    )
    assert sorted(rows(by_region_df)) == [
        (1, "Amber Coast", 1_000),
        (1, "Lakelands", 1_000),
        (2, "Amber Coast", 1_000),
    ]
    cube_df = report("dashboard_cube", *inputs).filter(
        "region IS NULL AND rolled_up IN (7, 15)"
    )
    assert rows(cube_df, "rolled_up", "customers", "total_net_revenue") == [
        (7, 1, 10),
        (15, 2, 2_010),
    ]


def test_risk_thresholds_are_strict_and_tied_owners_share_a_rank(report):
    active_flags = {"edge": "0.0", "slow": None, "gone": " No "}
    customers = [
        customer(key, active_flag=flag, account_owner=key)
        for key, flag in active_flags.items()
    ]
    tickets = [
        make_ticket("edge", at(), at(7, 23), "3"),
        make_ticket("slow", at(), at(8)),
    ]
    inputs = [make_order(key, 10) for key in active_flags], customers, tickets
    reasons = rows(
        report("risk_customers", *inputs),
        "customer_id",
        "low_satisfaction",
        "slow_resolution",
        "inactive",
    )
    assert reasons == [("gone", False, False, True), ("slow", False, True, False)]
    ranks = dict(
        rows(report("account_owner_scorecard", *inputs), "account_owner", "risk_rank")
    )
    assert ranks == {"slow": 1, "gone": 1, "edge": 3}
    sweep = {row[:2]: row[2:] for row in rows(report("risk_threshold_sweep", *inputs))}
    assert (sweep[3, 7], sweep[3, 10]) == ((2, 20, 0), (1, 10, 1))
    assert sweep[3.5, 7] == sweep[3, 5] == (3, 30, 1)


def test_audits_account_for_every_dropped_order(report):
    orders = [
        make_order("a", 1, order_id="x"),
        make_order("a", 2, order_id="x", currency="EUR"),
    ]
    orders += [make_order("A ", 4, product_category=None)]
    inputs = (
        orders,
        [customer("a"), customer("a", region=None)],
        [make_ticket("nobody", None)],
    )
    assert rows(report("duplicate_order_conflicts", *inputs)) == [
        ("x", 2, 2, 1, "order_amount,currency", 2)
    ]
    orphans_df = report("orphan_references", *inputs)
    assert rows(orphans_df) == [
        ("orders", "A", 1, 4, "a"),
        ("tickets", "nobody", 1, None, None),
    ]
    assert {
        row.stage: row[1:]
        for row in report("revenue_reconciliation", *inputs).collect()
    } == {
        "raw": (3, 7),
        "deduplicated": (2, 5),
        "with_category": (1, 1),
        "matched": (1, 1),
        "profile": (2, 2),
        "with_region": (1, 1),
    }


def test_category_normalization_breaks_frequency_ties_lexicographically(report):
    result_df = report(
        "normalize_categories",
        [make_order("a", product_category=name) for name in ("a  b", "A B", "á b")],
    )
    assert dict(rows(result_df, "raw_value", "canonical_value")) == {
        "a  b": "A B",
        "A B": "A B",
        "á b": "á b",
    }


def test_defect_spike_requires_20_rows_and_over_three_times_baseline_rate(report):
    counts_by_system = {"exactly": (20, 40), "above": (20, 41), "few": (19, 99)}
    orders = [
        record
        for system, (invalid, valid) in counts_by_system.items()
        for record in [make_order("a", -1, at(), source_system=system)] * invalid
        + [make_order("a", 0, source_system=system)] * valid
    ]
    assert rows(
        report("defect_rates_by_system", orders).filter("spike"), "source_system"
    ) == [("above",)]


def test_outlier_is_more_than_20_deviations_from_median(report):
    result_df = report(
        "order_amount_outliers",
        [make_order("a", amount) for amount in (9, 9, 10, 10, 11, 30, 30.01)],
    )
    assert rows(result_df) == [(7, "7", "Desks", 30.01, 10, 1)]


def test_quarantine_lists_every_failed_rule(report):
    orders = [
        make_order(" a", 0, at(), quantity="2.0", discount_pct="100"),
        make_order(
            "A", -1, "2024/01/01", quantity="1.5", discount_pct="101", order_id="1"
        ),
    ]
    reasons = "duplicate_order_id,unknown_customer,invalid_date,invalid_amount,invalid_quantity,invalid_discount"
    assert rows(report("quarantine_orders", orders, [customer("a")])) == [
        (2, "1", reasons)
    ]


def test_category_affinity_requires_five_shared_customers(report):
    baskets = ["xy"] * 5 + ["xz"] * 4 + ["xx"] + ["w"] * 10
    orders = [
        make_order(str(n), product_category=category)
        for n, basket in enumerate(baskets)
        for category in basket
    ]
    result_df = report("category_affinity", orders)
    assert rows(result_df) == [("x", "y", 5, 0.5, 2), ("y", "x", 5, 1, 2)]


def test_reverting_to_previous_values_creates_new_version(report):
    versions = [customer("a", segment=segment) for segment in (None, None, "x", None)]
    result_df = report("customer_version_history", customers=versions)
    assert sorted(rows(result_df, "version_no", "valid_from_row", "valid_to_row")) == [
        (1, 1, 3),
        (2, 3, 4),
        (3, 4, None),
    ]


def test_slash_separated_dates_are_parsed_day_first(report):
    orders = [
        make_order("a", 1, text) for text in ("03/04/2025", "3/4/2025", "2025/02/30")
    ]
    result_df = report("parse_mixed_order_dates", orders)
    assert dict(rows(result_df, "source_row", "order_date")) == {
        1: datetime(2025, 4, 3),
        2: None,
        3: None,
    }

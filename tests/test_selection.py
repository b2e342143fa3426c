from __future__ import annotations

from decimal import Decimal

import pytest

from accountlens.plans.cleaning import clean_orders
from accountlens.plans.risk import draw_stratified_sample
from accountlens.plans.selection import (
    Selection,
    compute_dashboard_metrics,
    get_filter_options,
    compute_filtered_category_revenue,
    compute_filtered_kpis,
    select_customers,
    apply_default_filters,
)
from accountlens.queries.warehouse import Warehouse
from accountlens.sources.datasets import ORDERS
from accountlens.workspace import materialize
from tests.helpers import make_export_df, make_df, rows


@pytest.fixture(scope="module")
def profile(spark):
    schema = (
        "customer_id string, region string, segment string, value_tier string, risk_flag boolean, "
        "total_net_revenue decimal(38,10), average_order_value double, avg_satisfaction_score double"
    )
    records = [
        ("K1", "Isles", "Small", "High", True, Decimal("10000.125"), 10.0, 2.0),
        ("K2", "Delta", "Large", "Low", False, Decimal(20), 20.0, None),
        ("K3", None, "Small", "Low", True, Decimal(0), 0.0, None),
    ]
    return make_df(spark, schema, records)


@pytest.mark.parametrize(
    ("selection", "kept"),
    [
        (Selection(), "K1 K2 K3"),
        (Selection(regions=["Isles", "Delta"]), "K1 K2"),
        (Selection(regions=["isles"]), ""),
        (Selection(value_tiers=["Low"], risk_only=True), "K3"),
        (Selection(segments=["Small"]), "K1 K3"),
        (Selection(industries=["not a column of this profile"]), "K1 K2 K3"),
    ],
)
def test_select_customers_applies_filters(profile, selection, kept):
    assert [
        customer_id
        for (customer_id,) in rows(select_customers(profile, selection), "customer_id")
    ] == kept.split()


def test_default_filters_drop_null_regions_unless_all_are_null(profile):
    assert apply_default_filters(profile).count() == 2
    assert apply_default_filters(profile.where("region IS NULL")).count() == 1
    assert apply_default_filters(profile.drop("region", "value_tier")).count() == 3


def test_filter_options_skip_missing_columns(profile):
    assert rows(get_filter_options(profile.drop("region"))) == [
        ("value_tier", "High", 1),
        ("value_tier", "Low", 2),
    ]


def test_kpis_round_half_to_even_and_handle_empty_selection(profile):
    assert [value for _, value in compute_filtered_kpis(profile).collect()] == [
        3,
        10020.12,
        10,
        2,
    ]
    assert [
        value for _, value in compute_filtered_kpis(profile.limit(0)).collect()
    ] == [0, 0, None, None]
    assert [
        value for _, value in compute_filtered_kpis(profile.select("region")).collect()
    ] == [0, 0, 0, 0]


def test_category_revenue_does_not_deduplicate_orders_or_trim_ids(spark, profile):
    order_fields = {
        "order_amount": "100",
        "discount_pct": "10",
        "product_category": "Desks",
    }
    order_keys = [
        ("a", "K1"),
        ("a", "K1"),
        ("a", "K1"),
        ("b", " K2"),
        ("c", "orphan"),
        ("d", None),
    ]
    raw_orders = make_export_df(
        spark,
        ORDERS,
        [
            {"order_id": order_id, "customer_id": customer_id, **order_fields}
            for order_id, customer_id in order_keys
        ],
    )
    assert rows(
        compute_filtered_category_revenue(raw_orders, profile.union(profile))
    ) == [("Desks", 270)]
    assert rows(
        compute_filtered_category_revenue(clean_orders(raw_orders), profile)
    ) == [("Desks", 180)]


def test_dashboard_omits_panels_without_source_data(profile):
    assert {
        row.panel
        for row in compute_dashboard_metrics(profile.drop("region"), None).collect()
    } == {"kpi", "risk"}


def test_review_sample_is_stratified_and_deterministic(spark, small_tables):
    profile = materialize(Warehouse(spark, small_tables).profile)
    sample = draw_stratified_sample(profile)
    stratum_sizes = profile.toPandas().groupby(["value_tier", "risk_flag"]).size()
    sample_by_stratum = sample.toPandas().groupby(["value_tier", "risk_flag"])
    assert (
        sample_by_stratum.source_row.nunique().to_dict()
        == stratum_sizes.clip(upper=25).to_dict()
    )
    assert sample_by_stratum.stratum_rows.max().to_dict() == stratum_sizes.to_dict()
    assert rows(draw_stratified_sample(profile.repartition(7))) == rows(sample)
    assert rows(draw_stratified_sample(profile, seed=1)) != rows(sample)

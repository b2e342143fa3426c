"""Tests for model performance on holdout periods and model behaviour on edge cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from accountlens.functions.dates import start_of_day
from accountlens.models.buyers import forecast_customer_value, predict_lapse
from accountlens.models.forecast import forecast_category_revenue
from accountlens.models.recommendations import category_recommendations
from accountlens.models.segments import segment_buyers
from accountlens.models.support import fit_satisfaction_drivers, predict_sla_breaches
from accountlens.plans.cleaning import clean_orders, clean_tickets
from accountlens.queries import predictions
from accountlens.queries.predictions import LAST_HALF_YEAR_START
from accountlens.queries.warehouse import REPORTING_PERIOD, Warehouse
from accountlens.sources.datasets import ORDERS, TICKETS
from tests.helpers import assert_same_rows, make_export_df, rows, run_sql_to_pandas


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def make_cleaned_orders(spark, records: list[tuple[str, str, str]]):
    """Build cleaned orders with a fixed order date from (customer, category, amount) tuples."""
    columns = "customer_id", "product_category", "order_amount"
    orders = [
        {"order_id": str(n), "order_date": "2024-05-05", **dict(zip(columns, r))}
        for n, r in enumerate(records)
    ]
    return clean_orders(make_export_df(spark, ORDERS, orders))


def test_segmentation_converges_to_compact_clusters(spark, tables):
    result = predictions.behaviour_segments(spark, tables).toPandas()
    features = np.log1p(result[["recency_days", "frequency", "monetary"]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment_no).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), result.segment_no - 1]
    assert centroids.index.tolist() == [1, 2, 3, 4, 5]
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= 0.32 * (features.to_numpy() ** 2).sum()


def test_five_distinct_feature_vectors_yield_five_segments_despite_duplicates(spark):
    identical_buyers = [(f"K{n}", "Desks", "10") for n in range(300)]
    orders = make_cleaned_orders(
        spark,
        identical_buyers
        + [(amount, "Desks", amount) for amount in ("-5", "11", "12", "90000")],
    )
    assert (
        segment_buyers(orders, REPORTING_PERIOD)
        .select("monetary", "segment_no")
        .distinct()
        .count()
        == 5
    )
    assert {
        segment_no
        for (segment_no,) in rows(
            segment_buyers(orders, REPORTING_PERIOD), "segment_no"
        )
    } == {1, 2, 3, 4, 5}


def test_lapse_model_meets_auc_and_calibration_thresholds(spark, tables):
    result = predictions.lapse_model(spark, tables).toPandas()
    order_dates = (
        run_sql_to_pandas("period_orders", tables)
        .groupby("customer_id")
        .order_date.agg(["min", "max"])
    )
    lapsed = order_dates["max"][order_dates["min"] < "2025-07-01"] < "2025-07-01"
    assert result.set_index("customer_id").lapsed.to_dict() == lapsed.to_dict()
    assert compute_roc_auc(result.lapsed, result.lapse_probability) >= 0.80
    assert result.lapse_probability.mean() == pytest.approx(
        result.lapsed.mean(), abs=0.06
    )


def test_value_forecast_outperforms_previous_half_year_baseline(spark, tables):
    result = (
        predictions.customer_value_forecast(spark, tables)
        .toPandas()
        .set_index("customer_id")
    )
    orders = run_sql_to_pandas("period_orders", tables).query(
        "order_date >= '2025-01-01'"
    )
    half_year_revenue = (
        orders.groupby(["customer_id", orders.order_date >= "2025-07-01"])
        .net_revenue.sum()
        .unstack()
    )
    assert np.allclose(
        result[["previous_revenue", "actual_revenue"]],
        half_year_revenue.reindex(result.index).fillna(0),
    )
    assert result.predicted_revenue.rank().corr(result.actual_revenue.rank()) >= 0.55
    assert result.predicted_revenue.sum() == pytest.approx(
        result.actual_revenue.sum(), rel=0.2
    )
    mae = (
        result[["predicted_revenue", "previous_revenue"]]
        .sub(result.actual_revenue, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_revenue < mae.previous_revenue


def test_recommendations_outperform_popularity_baseline(spark, tables):
    orders = run_sql_to_pandas("period_orders", tables).dropna(
        subset=["customer_id", "product_category"]
    )
    train, holdout = (
        split for _, split in orders.groupby(orders.order_date >= "2025-07-01")
    )
    purchased = train.groupby("customer_id").product_category.agg(set)
    holdout_pairs = set(zip(holdout.customer_id, holdout.product_category))
    bestsellers = (
        train.groupby("product_category")
        .customer_id.nunique()
        .sort_values(ascending=False)
        .index
    )
    baseline_pairs = {
        (customer_id, item)
        for customer_id, items in purchased.items()
        for item in [b for b in bestsellers if b not in items][:3]
    }

    result = predictions.category_recommendations(spark, tables).collect()
    recommended_pairs = {(row.customer_id, row.product_category) for row in result}
    assert len(result) == len(recommended_pairs) == len(baseline_pairs)
    assert not any(
        item in purchased[customer_id] for customer_id, item in recommended_pairs
    )
    assert len(recommended_pairs & holdout_pairs) >= 1.2 * len(
        baseline_pairs & holdout_pairs
    )


def test_recommendations_fall_back_to_popularity_until_candidates_are_exhausted(spark):
    purchased = {"all": "ABCDE", "most": "ABD", "two": "AB", "one": "A"}
    orders = make_cleaned_orders(
        spark,
        [
            (customer_id, item, "1")
            for customer_id, items in purchased.items()
            for item in items
        ],
    )
    result = category_recommendations(
        orders, REPORTING_PERIOD, LAST_HALF_YEAR_START
    ).toPandas()
    recommendations = (
        result.sort_values("position").groupby("customer_id").product_category.sum()
    )
    assert recommendations.to_dict() == {"most": "CE", "two": "DCE", "one": "BDC"}


def test_recommendations_cover_long_tail_categories_in_large_catalogue(spark):
    # 400 groups of four categories. In each group, two customers buy all four and a third buys all but the last.
    purchases = [
        (f"{group}-{buyer}", f"{group}-{item}", "1")
        for group in range(400)
        for buyer in "abc"
        for item in range(4)
    ]
    orders = make_cleaned_orders(
        spark,
        [
            record
            for record in purchases
            if (record[0][-1], record[1][-1]) != ("c", "3")
        ],
    )
    recommendations = category_recommendations(
        orders, REPORTING_PERIOD, LAST_HALF_YEAR_START
    )
    top_ranked_df = recommendations.where("position = 1 AND customer_id LIKE '%c'")
    assert dict(rows(top_ranked_df, "customer_id", "product_category")) == {
        f"{group}-c": f"{group}-3" for group in range(400)
    }


def test_category_forecast_is_no_worse_than_previous_quarter_baseline(spark, tables):
    result = predictions.category_revenue_forecast(spark, tables).toPandas()
    train = run_sql_to_pandas("period_orders", tables).query(
        "order_date < '2025-10-01'"
    )
    last_quarter_revenue = (
        train.query("order_date >= '2025-07-01'")
        .groupby("product_category")
        .net_revenue.sum()
    )
    baseline = result.product_category.map(last_quarter_revenue).fillna(0) / 3
    assert len(result) == 3 * train.product_category.nunique()
    actual = result.actual_revenue
    assert (result.forecast_revenue - actual).abs().sum() <= (
        baseline - actual
    ).abs().sum()


@pytest.mark.parametrize(
    ("predict", "keys", "prediction"),
    [
        (
            lambda orders, tickets, *date_args: predict_lapse(
                orders, tickets, *date_args
            ),
            ["customer_id"],
            "lapse_probability",
        ),
        (
            lambda orders, _, *date_args: forecast_customer_value(orders, *date_args),
            ["customer_id"],
            "predicted_revenue",
        ),
        (
            lambda orders, _, *date_args: category_recommendations(orders, *date_args),
            ["product_category"],
            "position",
        ),
        (
            lambda orders, _, *date_args: forecast_category_revenue(orders, *date_args),
            ["product_category"],
            "forecast_revenue",
        ),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, odd_tables, predict, keys, prediction
):
    orders, _, tickets = Warehouse(spark, odd_tables).cleaned
    cutoff = start_of_day(LAST_HALF_YEAR_START)
    pre_cutoff_inputs = orders.where(col("order_date") < cutoff), tickets.where(
        col("resolved_date") < cutoff
    )
    full_data_predictions = rows(
        predict(orders, tickets, REPORTING_PERIOD, LAST_HALF_YEAR_START),
        *keys,
        prediction,
    )
    assert full_data_predictions and all(
        0 <= row[-1] < float("inf") for row in full_data_predictions
    )
    assert_same_rows(
        rows(
            predict(*pre_cutoff_inputs, REPORTING_PERIOD, LAST_HALF_YEAR_START),
            *keys,
            prediction,
        ),
        full_data_predictions,
    )


def test_buyer_models_handle_history_with_only_lapsed_customers(spark):
    orders = make_cleaned_orders(spark, [("K1", "Desks", None), ("K2", "Desks", "-4")])
    tickets = make_export_df(spark, TICKETS)
    lapse_predictions = predict_lapse(
        orders, clean_tickets(tickets), REPORTING_PERIOD, LAST_HALF_YEAR_START
    ).collect()
    assert [0.5 < row.lapse_probability <= 1 for row in lapse_predictions] == [
        True,
        True,
    ]
    assert rows(
        forecast_customer_value(orders, REPORTING_PERIOD, LAST_HALF_YEAR_START),
        "predicted_revenue",
    ) == [(0,), (0,)]


def test_breach_model_meets_auc_and_calibration_thresholds(spark, tables):
    result = predictions.sla_breach_model(spark, tables).toPandas()
    holdout = run_sql_to_pandas("sla_outcomes", tables).query(
        "created_date >= '2025-07-01'"
    )
    assert (len(result), result.breached.sum()) == (
        len(holdout),
        holdout.breached.sum(),
    )
    assert compute_roc_auc(result.breached, result.breach_probability) >= 0.68
    assert result.breach_probability.mean() == pytest.approx(
        result.breached.mean(), abs=0.05
    )


@pytest.mark.parametrize(
    "resolved_dates", [["2024-01-02", "2024-02-01"], ["2024-01-02"], []]
)
def test_breach_model_scores_null_and_unseen_categories(spark, resolved_dates):
    train = [
        {"created_date": "2024-01-01", "resolved_date": day, "severity": day}
        for day in resolved_dates
    ]
    holdout = [
        {"created_date": "2025-08-01", "severity": severity}
        for severity in (None, "unheard of")
    ]
    tickets = clean_tickets(
        make_export_df(
            spark,
            TICKETS,
            [{"sla_hours": "48", **ticket} for ticket in train + holdout],
        )
    )
    scored = predict_sla_breaches(
        tickets, LAST_HALF_YEAR_START, REPORTING_PERIOD.end
    ).collect()
    assert [0 < row.breach_probability < 1 for row in scored] == [True, True]


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_satisfaction_drivers_match_least_squares_fit(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rated_tickets = (
        run_sql_to_pandas("sla_outcomes", folder)
        .dropna(subset="resolved_date")
        .query("1 <= satisfaction_score <= 5")
    )
    reopened = rated_tickets.reopened_flag.str.strip().str.lower() == "y"
    design_matrix = np.column_stack(
        [
            np.ones(len(rated_tickets)),
            rated_tickets.resolution_days,
            rated_tickets.breached,
            reopened,
        ]
    ).astype(float)
    coefficients = np.linalg.lstsq(
        design_matrix, rated_tickets.satisfaction_score, rcond=None
    )[0].tolist()
    expected = [
        (*term, len(rated_tickets))
        for term in zip(
            ["intercept", "resolution_days", "breached", "reopened"], coefficients
        )
    ]
    assert_same_rows(
        predictions.satisfaction_drivers(spark, folder).collect(), expected
    )


def test_satisfaction_coefficients_are_null_for_collinear_features(spark, odd_tables):
    all_reopened_df = Warehouse(spark, odd_tables).tickets.withColumn(
        "reopened_flag", lit("Y")
    )
    assert (
        rows(
            fit_satisfaction_drivers(all_reopened_df, REPORTING_PERIOD.end),
            "coefficient",
        )
        == [(None,)] * 4
    )

"""Tests that approximate results match exact results within their documented error bounds."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, lit, when

from accountlens.functions.dates import Period
from accountlens.plans.estimates import active_customers, find_heavy_hitter_customers
from accountlens.queries import estimates
from tests.helpers import rows, run_sql_to_pandas


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_customer_estimate_is_exact_at_low_cardinality(spark, folder):
    orders_pdf = run_sql_to_pandas("priced_orders", folder).dropna(
        subset=["customer_id", "order_date"]
    )
    result = estimates.approx_active_customers(spark, folder).collect()
    assert sorted(row.activity_day for row in result) == list(
        pd.date_range("2024-01-01", "2025-12-31").date
    )
    for day, order_count, customer_count in result:
        ids_in_window = orders_pdf.customer_id[
            (pd.Timestamp(day) - orders_pdf.order_date.dt.normalize()).dt.days.between(
                0, 29
            )
        ]
        assert (order_count, customer_count) == (
            len(ids_in_window),
            ids_in_window.nunique(),
        )


def test_active_customer_estimate_at_high_cardinality_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    orders_df = spark.range(200_000).select(
        col("id").cast("string").alias("customer_id"),
        date_add(lit("2025-01-01"), (col("id") % 4).cast("int"))
        .cast("timestamp_ntz")
        .alias("order_date"),
    )
    january = Period(date(2025, 1, 1), date(2025, 2, 1))
    baseline = rows(
        active_customers(orders_df, january), "activity_day", "active_customers"
    )
    assert dict(baseline)[date(2025, 1, 20)] == pytest.approx(200_000, rel=0.03)
    duplicated_df = orders_df.union(orders_df).repartition(5)
    assert (
        rows(
            active_customers(duplicated_df, january), "activity_day", "active_customers"
        )
        == baseline
    )


def test_quantiles_are_observed_values_within_rank_error(spark, folder):
    orders_pdf = run_sql_to_pandas("first_orders", folder).dropna(
        subset=["product_category", "net_revenue"]
    )
    revenues = {
        category: np.sort(group)
        for category, group in orders_pdf.groupby("product_category").net_revenue
    }
    result = estimates.approx_order_value_quantiles(spark, folder).collect()
    assert {row.product_category: row.orders for row in result} == {
        key: len(v) for key, v in revenues.items()
    }
    for category, count, *quantiles in result:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = 1 + np.flatnonzero(
                np.isclose(revenues[category], value, rtol=1e-12)
            )
            assert np.abs(ranks - probability * count).min() <= 0.002 * count + 1


def assert_heavy_hitters(result_pdf: pd.DataFrame, orders_pdf: pd.DataFrame) -> None:
    keys = ["product_category", "customer_id"]
    exact_pdf = orders_pdf.groupby(keys).size().rename("rows").reset_index()
    exact_pdf["total"] = exact_pdf.groupby("product_category").rows.transform("sum")
    joined_pdf = exact_pdf.merge(result_pdf, on=keys, how="outer", validate="1:1")
    assert (
        joined_pdf[joined_pdf.rows >= 0.01 * joined_pdf.total]
        .estimated_rows.notna()
        .all()
    )
    reported_pdf = joined_pdf.dropna(subset="estimated_rows")
    assert (reported_pdf.category_rows == reported_pdf.total).all()
    assert (reported_pdf.rows >= 0.005 * reported_pdf.total).all()
    assert (
        (reported_pdf.rows - reported_pdf.estimated_rows).abs()
        <= 0.005 * reported_pdf.total
    ).all()


def test_heavy_hitter_estimates_are_within_error_bounds(spark, folder):
    assert_heavy_hitters(
        estimates.approx_heavy_customers(spark, folder).toPandas(),
        run_sql_to_pandas("priced_orders", folder),
    )


def test_heavy_hitter_is_found_when_infrequent_in_most_partitions(spark):
    # The heavy hitter has exactly 1% of all rows: 0.39% of each of nine partitions, and the rest in the tenth.
    row_id = col("id")
    is_heavy_hitter = (row_id % 10_000 < 39) | (row_id >= 100_000 - 610)
    orders_df = spark.range(0, 100_000, 1, 10).select(
        lit("Desks").alias("product_category"),
        when(is_heavy_hitter, "hidden")
        .otherwise(row_id.cast("string"))
        .alias("customer_id"),
    )
    result_pdf = find_heavy_hitter_customers(orders_df).toPandas()
    assert result_pdf.customer_id.tolist() == ["hidden"]
    assert_heavy_hitters(result_pdf, orders_df.toPandas())

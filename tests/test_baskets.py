from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from accountlens.queries import baskets
from tests.helpers import run_sql_to_pandas


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_frequent_category_sets_match_exhaustive_search(spark, folder):
    items = run_sql_to_pandas("basket_items", folder)
    customers_by_category = (
        items.groupby("product_category").customer_id.agg(set).to_dict()
    )
    all_customers = set(items.customer_id)
    expected = {}

    def extend_itemset(itemset: tuple[str, ...], customers: set[str]) -> None:
        if len(customers) < 10 or 100 * len(customers) < len(all_customers):
            return
        if len(itemset) >= 2:
            expected[itemset] = (
                len(itemset),
                len(customers),
                len(customers) / len(all_customers),
            )
        for category in customers_by_category:
            if (category,) > itemset[-1:]:
                extend_itemset(
                    (*itemset, category), customers & customers_by_category[category]
                )

    extend_itemset((), all_customers)
    assert expected
    assert {
        tuple(row[0]): row[1:]
        for row in baskets.category_bundles(spark, folder).collect()
    } == expected


def test_lookalikes_match_high_value_customers_with_near_max_cosine_similarity(
    spark, folder
):
    orders = run_sql_to_pandas("first_orders", folder)
    category_vectors = pd.crosstab(orders.customer_id, orders.product_category)
    category_vectors = category_vectors.div(
        np.linalg.norm(category_vectors, axis=1), axis=0
    )
    is_high_value = (
        run_sql_to_pandas("order_summary", folder)
        .set_index("customer_id")
        .total_net_revenue[category_vectors.index]
        >= 10_000
    )
    similarities = category_vectors[~is_high_value] @ category_vectors[is_high_value].T

    actual = (
        baskets.lookalike_customers(spark, folder)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert actual.index.tolist() == similarities.index.tolist()
    assert np.allclose(
        actual.similarity,
        [similarities.at[pair] for pair in actual.model_customer_id.items()],
        atol=1e-9,
    )
    assert (actual.similarity >= similarities.max(axis=1) - 0.05).mean() >= 0.95

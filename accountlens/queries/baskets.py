"""Market basket analysis reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountlens.plans import baskets
from accountlens.queries.warehouse import Warehouse


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confidence and lift for category pairs bought by the same customers."""
    return baskets.category_affinity(Warehouse(spark, folder).orders)


def category_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent category itemsets bought by at least 10 customers and at least 1% of all customers."""
    return baskets.find_frequent_category_sets(Warehouse(spark, folder).orders)


def lookalike_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Match each lower-value customer to the high-value customer with the most similar purchases."""
    return baskets.lookalike_customers(Warehouse(spark, folder).orders)

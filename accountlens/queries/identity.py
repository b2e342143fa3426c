"""Entity resolution reports on duplicate and related CRM records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountlens.models import matching
from accountlens.plans import identity
from accountlens.queries.warehouse import Warehouse, cast_decimals_to_double


def customer_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each customer's version history, with the range of CRM rows over which each version was valid."""
    return identity.customer_version_history(Warehouse(spark, folder).raw_customers)


def similar_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of customer names in the same country with an edit distance of 1 or 2."""
    return identity.find_similar_customer_names(Warehouse(spark, folder).raw_customers)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each CRM row to a company using connected components over shared ids and names."""
    return identity.cluster_customer_identities(Warehouse(spark, folder).raw_customers)


def company_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build one profile per company, aggregated across all of its customer ids."""
    warehouse = Warehouse(spark, folder)
    return cast_decimals_to_double(
        identity.build_company_profile(
            warehouse.orders, warehouse.raw_customers, warehouse.tickets
        )
    )


def golden_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build one golden record per company from the latest values across its CRM rows."""
    return identity.build_golden_records(Warehouse(spark, folder).raw_customers)


def learned_customer_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each CRM row's company and most likely duplicate from names and attributes, without using ids."""
    return matching.link_customers(Warehouse(spark, folder).raw_customers)

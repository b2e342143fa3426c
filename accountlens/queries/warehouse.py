"""Input tables and shared conventions for the standard reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, StructType

from accountlens.functions.dates import Period
from accountlens.plans.cleaning import (
    clean_customers,
    clean_orders,
    clean_sources,
    clean_tickets,
)
from accountlens.plans.profile import customer_profile, revenue_profile
from accountlens.plans.repair import repair_sources
from accountlens.sources import filesystem
from accountlens.sources.datasets import CUSTOMERS, ORDERS, TICKETS, Sources

# The fiscal years covered by the reports. Aging and inactivity are measured as of the period end.
REPORTING_PERIOD = Period(date(2024, 1, 1), date(2026, 1, 1))

FILES_SCHEMA = "file_id bigint, folder_id bigint, file_name string, content binary"
WORKBOOKS_SCHEMA = (
    "file_id bigint, folder_name string, file_name string, content binary"
)
PREVIOUS_PROFILE_SCHEMA = "source_row bigint, customer_id string, total_net_revenue double, value_tier string, risk_flag boolean"
SELECTIONS_SCHEMA = "selection_id bigint, regions array<string>, value_tiers array<string>, risk_only boolean"


@dataclass(frozen=True)
class Warehouse:
    """A folder of Parquet tables: one per export, plus delivered files, saved selections and previous profiles."""

    spark: SparkSession
    folder: str

    @property
    def raw_orders(self) -> DataFrame:
        return self._table(ORDERS.stem, ORDERS.schema)

    @property
    def raw_customers(self) -> DataFrame:
        return self._table(CUSTOMERS.stem, CUSTOMERS.schema)

    @property
    def raw_tickets(self) -> DataFrame:
        return self._table(TICKETS.stem, TICKETS.schema)

    @property
    def raw(self) -> Sources:
        return Sources(self.raw_orders, self.raw_customers, self.raw_tickets)

    @property
    def files(self) -> DataFrame:
        return self._table("source_files", FILES_SCHEMA)

    @property
    def workbooks(self) -> DataFrame:
        return self._table("export_workbooks", WORKBOOKS_SCHEMA).withColumnRenamed(
            "folder_name", "folder_id"
        )

    @property
    def published_profiles(self) -> tuple[DataFrame, DataFrame]:
        return self._table("profile_before", PREVIOUS_PROFILE_SCHEMA), self._table(
            "profile_after", PREVIOUS_PROFILE_SCHEMA
        )

    @property
    def selections(self) -> DataFrame:
        return self._table("dashboard_selections", SELECTIONS_SCHEMA)

    @property
    def orders(self) -> DataFrame:
        return clean_orders(self.raw_orders)

    @property
    def customers(self) -> DataFrame:
        return clean_customers(self.raw_customers)

    @property
    def tickets(self) -> DataFrame:
        return clean_tickets(self.raw_tickets)

    @property
    def cleaned(self) -> Sources:
        return clean_sources(self.raw)

    @property
    def profile(self) -> DataFrame:
        return customer_profile(*self.cleaned)

    @property
    def revenue_profile(self) -> DataFrame:
        return revenue_profile(self.orders, self.customers)

    @property
    def repaired_profile(self) -> DataFrame:
        return customer_profile(*repair_sources(self.raw))

    def _table(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            filesystem.join(self.folder, f"{name}.parquet")
        )


def cast_decimals_to_double(
    df: DataFrame, keep_exact: tuple[str, ...] = ()
) -> DataFrame:
    """Cast decimal columns not in ``keep_exact`` to double. Apply last, so that sums and comparisons stay exact."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {
            name: col(name).cast("double")
            for name in decimal_columns
            if name not in keep_exact
        }
    )

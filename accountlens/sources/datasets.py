"""Names and schemas of the three source exports."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from accountlens.errors import MissingColumnError
from accountlens.operators.reshape import column_or_null

# A row's position in its export. Deduplication uses it to find an order's first occurrence and the latest CRM row.
SOURCE_ROW = "source_row"


def make_column_names_unique(header: Sequence[str]) -> list[str]:
    """Deduplicate column names case-insensitively, adding a numeric suffix to each occurrence after the first."""
    name_counts: Counter[str] = Counter()
    unique_names = []
    for name in (name or "unnamed" for name in header):
        unique_names.append(
            f"{name}.{name_counts[name.lower()]}" if name_counts[name.lower()] else name
        )
        name_counts[name.lower()] += 1
    return unique_names


@dataclass(frozen=True)
class Dataset:
    """A source export definition. All ``columns`` arrive as strings, and only the ``required`` ones must be present."""

    name: str
    stem: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    ordered: bool

    @property
    def schema(self) -> StructType:
        """The schema of the export once it is loaded into a table."""
        position_fields = [StructField(SOURCE_ROW, LongType())] if self.ordered else []
        return StructType(
            position_fields + [StructField(name, StringType()) for name in self.columns]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly the export's columns, filling missing ones with null, so that deliveries can share a table."""
        position_columns = [SOURCE_ROW] if self.ordered else []
        return df.select(
            *position_columns,
            *[column_or_null(df, name).alias(name) for name in self.columns],
        )

    def check_columns(self, df: DataFrame) -> None:
        """Raise ``MissingColumnError`` listing any required columns that are missing."""
        missing_columns = [name for name in self.required if name not in df.columns]
        if missing_columns:
            raise MissingColumnError(
                f"The {self.name} source lacks the columns: {', '.join(missing_columns)}"
            )


ORDERS = Dataset(
    name="orders",
    stem="orders_source",
    columns=(
        "order_id",
        "customer_id",
        "order_date",
        "order_amount",
        "currency",
        "product_category",
        "quantity",
        "discount_pct",
        "sales_channel",
        "payment_status",
        "delivery_status",
        "sales_rep",
        "source_system",
    ),
    required=("order_id", "customer_id", "product_category"),
    ordered=True,
)

CUSTOMERS = Dataset(
    name="customers",
    stem="customers_source",
    columns=(
        "customer_id",
        "customer_name",
        "signup_date",
        "region",
        "segment",
        "industry",
        "account_owner",
        "contract_tier",
        "employee_count",
        "country",
        "active_flag",
    ),
    required=("customer_id", "region"),
    ordered=True,
)

TICKETS = Dataset(
    name="tickets",
    stem="support_tickets_source",
    columns=(
        "ticket_id",
        "customer_id",
        "created_date",
        "resolved_date",
        "severity",
        "status",
        "ticket_type",
        "product_area",
        "assigned_team",
        "satisfaction_score",
        "reopened_flag",
        "sla_hours",
    ),
    required=(
        "ticket_id",
        "customer_id",
        "created_date",
        "resolved_date",
        "satisfaction_score",
    ),
    ordered=False,
)

DATASETS = (ORDERS, CUSTOMERS, TICKETS)


class Sources(NamedTuple):
    """The three source DataFrames, raw or cleaned, in the order of ``DATASETS``."""

    orders: DataFrame
    customers: DataFrame
    tickets: DataFrame

    def check_columns(self) -> None:
        """Raise ``MissingColumnError`` if any source is missing a required column."""
        for dataset, df in zip(DATASETS, self):
            dataset.check_columns(df)

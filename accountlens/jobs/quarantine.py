"""Quarantine invalid orders before they reach downstream consumers that cannot handle them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from accountlens.plans.cleaning import type_orders
from accountlens.plans.screening import validate_orders
from accountlens.sources.datasets import SOURCE_ROW
from accountlens.sources.published import write_table


class OrderValidationResult(NamedTuple):
    """Typed orders that passed validation, and raw orders that failed with their ``reasons``."""

    accepted: DataFrame
    quarantined: DataFrame


def quarantine_orders(
    orders: DataFrame, customers: DataFrame, output_folder: str
) -> OrderValidationResult:
    """Split the raw orders into the ``accepted_orders`` and ``quarantined_orders`` tables, overwriting both.

    Accepted orders come from an anti join against the quarantine table, so every row lands in exactly one table.
    """
    invalid_orders = validate_orders(orders, customers).filter(col("reasons") != "")
    quarantined = write_table(invalid_orders, output_folder, "quarantined_orders")
    valid_orders = orders.join(quarantined.select(SOURCE_ROW), SOURCE_ROW, "left_anti")
    return OrderValidationResult(
        write_table(type_orders(valid_orders), output_folder, "accepted_orders"),
        quarantined,
    )

"""Monetary values as exact decimals, so that totals and tiers do not depend on summation order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from accountlens.functions.parsing import to_decimal

AMOUNT_TYPE = "decimal(20,4)"
PERCENT_TYPE = "decimal(9,4)"
TOTAL_TYPE = "decimal(38,10)"

# Spark reduces the scale when a result's precision would exceed 38 digits. Totals narrowed to this type
# can be added, subtracted or multiplied by a percentage without losing scale.
NARROW_TOTAL_TYPE = "decimal(34,10)"


def to_amount(value: Column) -> Column:
    """Parse an order amount to four decimal places, returning null if invalid."""
    return to_decimal(value, AMOUNT_TYPE)


def to_percent(value: Column) -> Column:
    """Parse a percentage to four decimal places, returning null if invalid."""
    return to_decimal(value, PERCENT_TYPE)


def default_discount(value: Column) -> Column:
    """Parse a discount percentage, defaulting to 0 if missing or unparseable. The range is not validated."""
    return coalesce(to_percent(value), lit(0).cast(PERCENT_TYPE))


def net_revenue(amount: Column, discount_pct: Column) -> Column:
    """Apply the discount to the amount. A null amount gives null; negative results are preserved."""
    return amount * ((lit(Decimal(100)) - discount_pct) * lit(Decimal("0.01")))

"""Change detection between two profiles, for example from different runs or cleaning rules."""

from __future__ import annotations

import sys
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from accountlens.functions.aggregates import or_zero
from accountlens.functions.money import NARROW_TOTAL_TYPE
from accountlens.plans.profile import get_current_customers

REVENUE_TOLERANCE = Decimal("0.005")

# Maps each compared profile column to its prefix in the output.
_COMPARED_COLUMNS = {
    "value_tier": "tier",
    "risk_flag": "risk",
    "total_net_revenue": "revenue",
}


def profile_changes(
    before: DataFrame, after: DataFrame, min_difference: Decimal = REVENUE_TOLERANCE
) -> DataFrame:
    """Return the customer ids that were ``added`` or ``removed``, or whose tier, risk flag or revenue ``changed``.

    The latest row per id in each profile is compared. Rows with a null id cannot be matched and are excluded.
    Revenue differences below ``min_difference`` are ignored as rounding noise; non-finite revenue is treated as null.
    """

    def build_snapshot(profile: DataFrame, alias: str) -> DataFrame:
        revenue = col("total_net_revenue")
        sanitized = profile.withColumn(
            "total_net_revenue", when(F.abs(revenue) <= sys.float_info.max, revenue)
        )
        return get_current_customers(sanitized).select(
            "customer_id", struct(*_COMPARED_COLUMNS).alias(alias)
        )

    old, new = col("old"), col("new")
    diff_conditions = {
        name: ~old[name].eqNullSafe(new[name]) for name in _COMPARED_COLUMNS
    }
    meets_threshold = (
        F.abs(new["total_net_revenue"] - old["total_net_revenue"]) >= min_difference
    )
    diff_conditions["total_net_revenue"] &= coalesce(meets_threshold, lit(True))
    changed_columns = concat_ws(
        ",", *[when(condition, name) for name, condition in diff_conditions.items()]
    )
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(changed_columns != "", "changed")
    )

    joined = build_snapshot(before, "old").join(
        build_snapshot(after, "new"), "customer_id", "full"
    )
    sides = {"before": old, "after": new}
    return joined.filter(change_type.isNotNull()).select(
        "customer_id",
        change_type.alias("change"),
        when(change_type == "changed", changed_columns).alias("changed_columns"),
        *[
            side[name].alias(f"{prefix}_{suffix}")
            for name, prefix in _COMPARED_COLUMNS.items()
            for suffix, side in sides.items()
        ],
    )


def with_revenue_change(changes: DataFrame) -> DataFrame:
    """Add the exact ``revenue_change``, treating a missing before or after value as 0."""
    before, after = (
        or_zero(col(name).try_cast(NARROW_TOTAL_TYPE))
        for name in ("revenue_before", "revenue_after")
    )
    return changes.withColumn("revenue_change", after - before)

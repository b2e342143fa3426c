"""Business rules for customer value tiers and risk flags."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from accountlens.functions.text import normalize_token


@dataclass(frozen=True)
class Rules:
    """Business rule settings. Tier thresholds are inclusive; risk thresholds are exclusive."""

    high_revenue: int | Decimal = 10_000
    medium_revenue: int | Decimal = 1_000
    score_below: float = 3
    days_above: float = 7
    # Values of the CRM active flag that mark a customer as inactive.
    inactive_flags: tuple[str, ...] = ("false", "0", "n", "no")


DEFAULT_RULES = Rules()


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def value_tier(revenue: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify total net revenue as ``High``, ``Medium`` or ``Low``."""
    return (
        when(revenue >= rules.high_revenue, "High")
        .when(revenue >= rules.medium_revenue, "Medium")
        .otherwise("Low")
    )


def low_satisfaction(mean_score: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the mean satisfaction score is below the threshold. False if there are no ratings."""
    return is_true(mean_score < rules.score_below)


def slow_resolution(mean_days: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the mean resolution time exceeds the threshold. False if there are no resolved tickets."""
    return is_true(mean_days > rules.days_above)


def is_inactive(active_flag: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the CRM marks the customer as inactive. A missing or unknown flag means active."""
    return is_true(normalize_token(active_flag).isin(*rules.inactive_flags))


def risk_flag(
    mean_score: Column,
    mean_days: Column,
    active_flag: Column,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """Flag customers with low satisfaction, slow resolution or an inactive status. Never null."""
    return (
        low_satisfaction(mean_score, rules)
        | slow_resolution(mean_days, rules)
        | is_inactive(active_flag, rules)
    )

"""Reports derived from the customer profile for teams that manage at-risk customers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    map_from_arrays,
    xxhash64,
)

from accountlens.functions.aggregates import safe_divide, total
from accountlens.functions.dates import Period, day_literal
from accountlens.functions.money import NARROW_TOTAL_TYPE
from accountlens.functions.rules import (
    DEFAULT_RULES,
    Rules,
    is_inactive,
    low_satisfaction,
    slow_resolution,
)
from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import top_per_group
from accountlens.operators.reshape import column_or_null, constant_table
from accountlens.operators.sequences import count_below
from accountlens.plans.lifecycle import profile_snapshots
from accountlens.plans.profile import get_current_customers
from accountlens.sources.datasets import SOURCE_ROW, Sources
from accountlens.workspace import materialize


def with_support_reasons(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``low_satisfaction`` and ``slow_resolution`` flags based on the average score and resolution days."""
    return summary.withColumns(
        {
            "low_satisfaction": low_satisfaction(col("avg_satisfaction_score"), rules),
            "slow_resolution": slow_resolution(col("avg_resolution_days"), rules),
        }
    )


def risk_customers(profile: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the at-risk profile rows with the reasons each was flagged."""
    return with_support_reasons(profile.filter("risk_flag"), rules).select(
        SOURCE_ROW,
        "customer_id",
        "value_tier",
        "total_net_revenue",
        "low_satisfaction",
        "slow_resolution",
        is_inactive(column_or_null(profile, "active_flag"), rules).alias("inactive"),
    )


def account_owner_scorecard(profile: DataFrame) -> DataFrame:
    """Summarize total and at-risk customers and revenue per account owner, and rank owners by revenue at risk.

    Each customer counts once, under the owner on its latest CRM row. Tied owners share a rank.
    """
    is_at_risk = col("risk_flag")
    owner_totals = materialize(
        get_current_customers(profile)
        .dropna(subset="account_owner")
        .groupBy("account_owner")
        .agg(
            count("*").alias("customers"),
            count_if(is_at_risk).alias("risk_customers"),
            count_if(is_at_risk & (col("value_tier") == "High")).alias(
                "high_tier_at_risk"
            ),
            total("total_net_revenue").alias("total_net_revenue"),
            total("total_net_revenue", where=is_at_risk).alias("revenue_at_risk"),
        )
        .withColumn("descending", -col("revenue_at_risk"))
    )
    ranks = count_below(owner_totals, [], "descending").select(
        "descending", (col("rows_below") + 1).alias("risk_rank")
    )
    return lookup_join(owner_totals, ranks, ["descending"]).drop("descending")


def risk_threshold_sweep(
    profile: DataFrame,
    score_thresholds: Sequence[Decimal],
    day_thresholds: Sequence[int],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute at-risk rows, revenue at risk and changed flag count for each pair of score and day thresholds.

    Profile rows with the same result for every threshold are pre-aggregated before the pairs are evaluated.
    """
    low_score_flags = [
        low_satisfaction(
            col("avg_satisfaction_score"), replace(rules, score_below=float(s))
        )
        for s in score_thresholds
    ]
    slow_resolution_flags = [
        slow_resolution(col("avg_resolution_days"), replace(rules, days_above=limit))
        for limit in day_thresholds
    ]
    flag_groups = profile.groupBy(
        array(*low_score_flags).alias("low"),
        array(*slow_resolution_flags).alias("slow"),
        is_inactive(column_or_null(profile, "active_flag"), rules).alias("inactive"),
        "risk_flag",
    ).agg(count("*").alias("rows"), F.sum("total_net_revenue").alias("revenue"))

    exploded = flag_groups.select(
        "*",
        explode(map_from_arrays(lit(list(score_thresholds)), "low")).alias(
            "score_below", "is_low"
        ),
    ).select(
        "*",
        explode(map_from_arrays(lit(list(day_thresholds)), "slow")).alias(
            "days_above", "is_slow"
        ),
    )
    score_type = exploded.schema["score_below"].dataType.simpleString()
    threshold_grid = constant_table(
        profile.sparkSession,
        product(score_thresholds, day_thresholds),
        f"score_below {score_type}, days_above int",
    )
    is_at_risk = col("is_low") | col("is_slow") | col("inactive")
    return (
        exploded.unionByName(threshold_grid, allowMissingColumns=True)
        .groupBy("score_below", "days_above")
        .agg(
            total("rows", where=is_at_risk).alias("risk_rows"),
            total("revenue", where=is_at_risk).alias("revenue_at_risk"),
            total("rows", where=is_at_risk != col("risk_flag")).alias("changed_rows"),
        )
    )


def backtest_risk_flag(
    cleaned: Sources, horizon: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backtest support risk by comparing lapse rate and revenue for flagged and unflagged buyers in each tier.

    Tier and risk are taken as of the start of ``horizon``. A buyer with no orders during ``horizon`` has lapsed.
    """
    snapshots = profile_snapshots(cleaned, [horizon.start, horizon.end], rules)
    customer_window = Window.partitionBy("customer_id").orderBy("as_of")
    order_count = col("order_count")
    revenue = col("total_net_revenue").cast(NARROW_TOTAL_TYPE)
    outcomes = {
        "lapsed": lead(order_count).over(customer_window) == order_count,
        "earned": lead(revenue).over(customer_window) - revenue,
    }
    return (
        snapshots.withColumns(outcomes)
        .filter((col("as_of") == day_literal(horizon.start)) & (order_count > 0))
        .groupBy("value_tier", "support_risk")
        .agg(
            count("*").alias("buyers"),
            count_if("lapsed").alias("lapsed_buyers"),
            safe_divide(count_if("lapsed"), count("*")).alias("lapse_rate"),
            total(revenue).alias("revenue_before"),
            total("earned").alias("revenue_after"),
        )
    )


def draw_stratified_sample(
    profile: DataFrame, rows_per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw an equal-sized random sample from each combination of tier and risk flag, for manual spot checks.

    Rows are selected by a hash of the seed and source row number, so the sample is independent of partitioning.
    """
    stratum_columns = ["value_tier", "risk_flag"]
    population = materialize(
        profile.select(SOURCE_ROW, "customer_id", *stratum_columns, "total_net_revenue")
    )
    sample = top_per_group(
        population,
        stratum_columns,
        [xxhash64(lit(seed), SOURCE_ROW), SOURCE_ROW],
        rows_per_stratum,
    )
    stratum_sizes = population.groupBy(*stratum_columns).agg(
        count("*").alias("stratum_rows")
    )
    return sample.join(stratum_sizes, stratum_columns).select(
        *population.columns, "stratum_rows"
    )

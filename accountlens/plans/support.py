"""Support desk performance metrics. All functions take cleaned tickets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lag,
    least,
    lit,
    product,
    struct,
)

from accountlens.functions.aggregates import safe_divide
from accountlens.functions.dates import (
    SECONDS_PER_HOUR,
    Period,
    elapsed_seconds,
    hours_interval,
    start_of_day,
    resolution_days,
    time_bucket,
)
from accountlens.functions.parsing import to_number
from accountlens.functions.rules import is_true
from accountlens.operators.percentiles import compute_exact_percentiles
from accountlens.operators.reshape import computed_once, fill_gaps


def filter_tickets_with_valid_dates(tickets: DataFrame) -> DataFrame:
    """Keep tickets that have a creation date and were not resolved before it."""
    tickets_with_dates = computed_once(tickets, "created_date", "resolved_date")
    return tickets_with_dates.filter(
        coalesce("resolved_date", "created_date") >= col("created_date")
    )


def with_sla_outcome(tickets: DataFrame, as_of: date) -> DataFrame:
    """Keep tickets with valid dates and a positive SLA, parse ``sla_hours`` and add a ``breached`` flag.

    A ticket without a resolution date is treated as open regardless of its status, and is timed up to ``as_of``.
    """
    end_time = coalesce("resolved_date", start_of_day(as_of))
    elapsed_hours = safe_divide(
        elapsed_seconds(col("created_date"), end_time), lit(SECONDS_PER_HOUR)
    )
    return (
        filter_tickets_with_valid_dates(tickets)
        .withColumn("sla_hours", to_number(col("sla_hours")))
        .transform(computed_once, "sla_hours")
        .filter(col("sla_hours") > 0)
        .withColumn("breached", elapsed_hours > col("sla_hours"))
    )


def sla_compliance(tickets: DataFrame, as_of: date) -> DataFrame:
    """Compute the SLA breach rate by team and severity."""
    return (
        with_sla_outcome(tickets, as_of)
        .groupBy("assigned_team", "severity")
        .agg(
            count("*").alias("tickets"),
            count_if(col("resolved_date").isNull()).alias("open_tickets"),
            count_if("breached").alias("breached_tickets"),
        )
        .withColumn("breach_rate", safe_divide("breached_tickets", "tickets"))
    )


def ticket_backlog_daily(tickets: DataFrame, period: Period) -> DataFrame:
    """Count each team's opened, resolved and still-open tickets for every day of the period."""
    # Clamp events outside the period to the day before or after it. Null dates map to the day after.
    day_before, day_after = -1, period.days

    def build_event(timestamp_col: str, opened: int, resolved: int) -> Column:
        day = greatest(
            least(period.day_number(col(timestamp_col)), lit(day_after)),
            lit(day_before),
        )
        return struct(
            day.alias("day"),
            lit(opened).alias("opened"),
            lit(resolved).alias("resolved"),
        )

    daily_counts = (
        filter_tickets_with_valid_dates(tickets.dropna(subset="assigned_team"))
        .select(
            "assigned_team",
            inline(
                array(
                    build_event("created_date", 1, 0),
                    build_event("resolved_date", 0, 1),
                )
            ),
        )
        .groupBy("assigned_team", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("resolved").alias("resolved"))
    )
    cumulative_window = Window.partitionBy("assigned_team").orderBy("day")
    return (
        fill_gaps(daily_counts, ["assigned_team"], "day", day_before, day_after)
        .withColumn(
            "backlog", F.sum(col("opened") - col("resolved")).over(cumulative_window)
        )
        .filter(col("day").between(0, period.days - 1))
        .select(
            "assigned_team",
            period.day(col("day")).alias("backlog_day"),
            "opened",
            "resolved",
            "backlog",
        )
    )


def resolution_percentiles(
    tickets: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of resolution time in hours, by product area and severity."""
    group_keys = ["product_area", "severity"]
    seconds = elapsed_seconds(col("created_date"), col("resolved_date"))
    durations = filter_tickets_with_valid_dates(
        tickets.dropna(subset=group_keys)
    ).select(*group_keys, seconds.alias("seconds"))
    quantiles = {f"p{percent}_hours": Decimal(percent) / 100 for percent in percentiles}
    return compute_exact_percentiles(
        durations, group_keys, "seconds", quantiles
    ).select(
        *group_keys,
        col("group_rows").alias("tickets"),
        *[safe_divide(name, lit(SECONDS_PER_HOUR)).alias(name) for name in quantiles],
    )


def estimate_resolution_survival(
    tickets: DataFrame, as_of: date, group_keys: Sequence[str] = ("severity",)
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of tickets still unresolved at each age in whole days.

    Means and percentiles cover only resolved tickets, so they are biased low when difficult tickets stay open.
    Here open tickets are right-censored: they stay in the risk set (``tickets``) up to their age on ``as_of``.
    """
    age = resolution_days(
        col("created_date"), coalesce("resolved_date", start_of_day(as_of))
    )
    counts_by_age = (
        filter_tickets_with_valid_dates(tickets)
        .groupBy(*group_keys, age.alias("age_days"))
        .agg(count("resolved_date").alias("resolved"), count("*").alias("ending"))
        .filter(col("age_days") >= 0)
    )
    window = Window.partitionBy(*group_keys)
    risk_table = counts_by_age.withColumn(
        "tickets", F.sum("ending").over(window.orderBy(desc("age_days")))
    )
    return risk_table.select(
        *group_keys,
        "age_days",
        "tickets",
        "resolved",
        (col("ending") - col("resolved")).alias("still_open"),
        product(1 - safe_divide("resolved", "tickets"))
        .over(window.orderBy("age_days"))
        .alias("unresolved_share"),
    )


def support_episodes(tickets: DataFrame, gap_hours: int = 72) -> DataFrame:
    """Sessionize each customer's tickets into episodes, split by inactivity gaps longer than ``gap_hours``.

    Tickets in the same ``gap_hours`` time bucket always share an episode. They are pre-aggregated, so the window
    processes one row per bucket regardless of how many tickets a customer has.
    """
    buckets = (
        computed_once(tickets, "created_date")
        .dropna(subset=["customer_id", "created_date"])
        .groupBy(
            "customer_id", time_bucket(col("created_date"), gap_hours).alias("block")
        )
        .agg(
            F.min("created_date").alias("first_contact"),
            F.max("created_date").alias("last_contact"),
            count("*").alias("tickets"),
            count_if(col("resolved_date").isNull()).alias("open_tickets"),
            F.min("satisfaction_score").alias("lowest_score"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("block")
    inactivity_gap = col("first_contact") - lag("last_contact").over(customer_window)
    return (
        buckets.withColumn(
            "starts_episode", ~is_true(inactivity_gap <= hours_interval(gap_hours))
        )
        .withColumn("episode_no", count_if("starts_episode").over(customer_window))
        .groupBy("customer_id", "episode_no")
        .agg(
            F.min("first_contact").alias("first_contact"),
            F.max("last_contact").alias("last_contact"),
            F.sum("tickets").alias("tickets"),
            F.sum("open_tickets").alias("open_tickets"),
            F.min("lowest_score").alias("lowest_score"),
        )
    )

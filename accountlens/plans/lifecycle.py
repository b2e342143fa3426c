"""Customer lifecycle analytics: RFM scores, cohort retention, tier history and overdue reorders.

All functions take cleaned tables. Orders are pre-aggregated per customer and day, month or snapshot date before
any window or join, so the number of periods bounds the row count of even the largest customer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    lag,
    lit,
    median,
    sequence,
    unix_date,
    when,
)

from accountlens.functions.aggregates import or_zero, safe_divide, total
from accountlens.functions.dates import Period, day_literal, start_of_day
from accountlens.functions.money import TOTAL_TYPE
from accountlens.functions.rules import (
    DEFAULT_RULES,
    Rules,
    low_satisfaction,
    slow_resolution,
    value_tier,
)
from accountlens.operators.reshape import computed_once
from accountlens.operators.sequences import count_below
from accountlens.plans.profile import get_known_customer_ids, mean_score, score_sums
from accountlens.plans.revenue import filter_orders_in_period
from accountlens.session import get_parallelism
from accountlens.sources.datasets import Sources
from accountlens.workspace import materialize


def compute_rfm_metrics(orders: DataFrame, period: Period) -> DataFrame:
    """Compute each buyer's ``recency_days`` at period end, and ``frequency`` and ``monetary`` value in the period."""
    return (
        filter_orders_in_period(orders, period)
        .groupBy("customer_id")
        .agg(
            period.days_until_end(F.max("order_date")).alias("recency_days"),
            count("*").alias("frequency"),
            total("net_revenue").alias("monetary"),
        )
    )


def rfm_scores(orders: DataFrame, period: Period, num_grades: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``num_grades`` on recency, frequency and monetary value.

    Scores are based on the fraction of buyers with a strictly worse value, so ties get the same score.
    """
    buyers = materialize(compute_rfm_metrics(orders, period))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = buyers.unpivot(
        [],
        [metric.cast(TOTAL_TYPE).alias(name) for name, metric in metrics.items()],
        "score",
        "merit",
    )
    grade = 1 + floor(safe_divide(col("rows_below") * num_grades, "group_rows")).cast(
        "int"
    )
    # Each grade is defined by its minimum metric value, so only a few thresholds per score are collected.
    thresholds = (
        count_below(unpivoted, ["score"], "merit")
        .groupBy("score", grade.alias("grade"))
        .agg(F.min("merit"))
    )
    thresholds_desc = sorted(
        thresholds.collect(), key=lambda row: row["grade"], reverse=True
    )

    def build_score_column(name: str) -> Column:
        cases = [
            when(metrics[name] >= threshold, grade)
            for score, grade, threshold in thresholds_desc
            if score == name
        ]
        return coalesce(*cases, lit(1))

    return buyers.withColumns({name: build_score_column(name) for name in metrics})


def signup_cohort_retention(
    orders: DataFrame, customers: DataFrame, period: Period
) -> DataFrame:
    """Compute retention (the share of customers who ordered) and revenue per signup cohort and month since signup."""
    cohort_members = (
        customers.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.min("signup_date").alias("signed_up"))
        .filter(period.holds(col("signed_up")))
        .select("customer_id", period.month_number(col("signed_up")).alias("cohort"))
    )
    activity = (
        filter_orders_in_period(orders, period)
        .groupBy("customer_id", period.month_number(col("order_date")).alias("month"))
        .agg(total("net_revenue").alias("net_revenue"))
        .join(cohort_members, "customer_id")
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )
    month_spine = (
        cohort_members.groupBy("cohort")
        .agg(count("*").alias("cohort_size"))
        .withColumn(
            "months_since", explode(sequence(lit(0), period.months - 1 - col("cohort")))
        )
    )
    return month_spine.join(activity, ["cohort", "months_since"], "left").select(
        period.month(col("cohort")).alias("cohort_month"),
        "months_since",
        "cohort_size",
        or_zero("active_customers").alias("active_customers"),
        safe_divide(or_zero("active_customers"), "cohort_size").alias("retention"),
        or_zero("net_revenue").alias("net_revenue"),
    )


def trailing_customer_revenue(
    orders: DataFrame, window_days: int = 365, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute order count, revenue and tier over the trailing ``window_days`` for each customer and order day."""
    daily_totals = (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", col("order_date").cast("date").alias("order_day"))
        .agg(count("*").alias("day_orders"), total("net_revenue").alias("day_revenue"))
    )
    trailing_window = (
        Window.partitionBy("customer_id")
        .orderBy("day_number")
        .rangeBetween(1 - window_days, 0)
    )
    return (
        daily_totals.withColumn("day_number", unix_date("order_day"))
        .select(
            "customer_id",
            "order_day",
            "day_revenue",
            F.sum("day_orders").over(trailing_window).alias("trailing_orders"),
            F.sum("day_revenue").over(trailing_window).alias("trailing_revenue"),
        )
        .withColumn("trailing_tier", value_tier(col("trailing_revenue"), rules))
    )


def tier_migration(
    orders: DataFrame,
    customers: DataFrame,
    from_year: int,
    to_year: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count CRM customers per tier transition, basing each year's tier on that year's revenue alone.

    A customer with no orders in a year is ``Idle`` for that year.
    """
    years = from_year, to_year
    order_year = F.year("order_date")
    yearly_revenue = orders.groupBy("customer_id").agg(
        *[
            F.sum(when(order_year == year, or_zero("net_revenue"))).alias(
                f"revenue_{year}"
            )
            for year in years
        ]
    )

    def build_tier_column(year: int) -> Column:
        revenue = col(f"revenue_{year}")
        return (
            when(revenue.isNull(), "Idle")
            .otherwise(value_tier(revenue, rules))
            .alias(f"tier_{year}")
        )

    return (
        get_known_customer_ids(customers)
        .join(yearly_revenue, "customer_id", "left")
        .groupBy(*map(build_tier_column, years))
        .agg(
            count("*").alias("customers"),
            *[total(f"revenue_{year}").alias(f"revenue_{year}") for year in years],
        )
    )


def overdue_reorders(
    orders: DataFrame, period: Period, min_order_days: int = 4, gap_factor: int = 3
) -> DataFrame:
    """Find regular buyers whose days since last order, at period end, exceed ``gap_factor`` times their median gap."""
    order_days = (
        filter_orders_in_period(orders, period)
        .select("customer_id", col("order_date").cast("date").alias("day"))
        .distinct()
    )
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    )
    reorder_stats = (
        order_days.withColumn("gap", gap_days)
        .groupBy("customer_id")
        .agg(
            count("*").cast("int").alias("order_days"),
            F.max("day").alias("last_order_day"),
            median("gap").alias("median_gap_days"),
            period.days_until_end(F.max("day")).alias("silent_days"),
        )
    )
    return reorder_stats.filter(
        (col("order_days") >= min_order_days)
        & (col("silent_days") > gap_factor * col("median_gap_days"))
    )


def profile_snapshots(
    cleaned: Sources, dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build snapshots of each CRM id's orders, revenue, tier and support risk as of just before each of ``dates``.

    Orders take effect on their order date and tickets on their resolution date. The active flag is ignored
    because it has no history. The fact tables are scanned once, regardless of the number of dates.
    """
    dates = sorted(set(dates))

    def get_next_snapshot_date(timestamp_col: str) -> Column:
        later_dates = [
            when(col(timestamp_col) < start_of_day(day), day_literal(day))
            for day in dates
        ]
        return coalesce(*later_dates).alias("as_of")

    order_totals = cleaned.orders.groupBy(
        "customer_id", get_next_snapshot_date("order_date")
    ).agg(count("order_id").alias("orders"), F.sum("net_revenue").alias("revenue"))
    tickets = computed_once(cleaned.tickets, "resolved_date", "resolution_days")
    ticket_totals = tickets.groupBy(
        "customer_id", get_next_snapshot_date("resolved_date")
    ).agg(
        F.sum("resolution_days").alias("days_sum"),
        count("resolution_days").alias("timed"),
        *score_sums(),
    )
    facts = order_totals.unionByName(ticket_totals, allowMissingColumns=True).dropna(
        subset=["customer_id", "as_of"]
    )
    snapshot_spine = get_known_customer_ids(cleaned.customers).select(
        "customer_id",
        explode(array(*map(day_literal, dates))).alias("as_of"),
        lit(True).alias("is_snapshot"),
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("as_of")
    running_totals = {
        name: or_zero(F.sum(name).over(cumulative_window))
        for name in facts.drop("customer_id", "as_of").columns
    }
    # AQE sizes partitions by bytes, and these rows compress so well that each task would have millions to sort.
    num_partitions = get_parallelism(facts.sparkSession)
    timeline = facts.unionByName(snapshot_spine, allowMissingColumns=True).repartition(
        num_partitions, "customer_id"
    )
    snapshots = timeline.withColumns(running_totals).filter("is_snapshot")

    avg_resolution_days = safe_divide("days_sum", "timed")
    return snapshots.select(
        "customer_id",
        "as_of",
        col("orders").alias("order_count"),
        col("revenue").alias("total_net_revenue"),
        value_tier(col("revenue"), rules).alias("value_tier"),
        avg_resolution_days.alias("avg_resolution_days"),
        mean_score().alias("avg_satisfaction_score"),
        (
            low_satisfaction(mean_score(), rules)
            | slow_resolution(avg_resolution_days, rules)
        ).alias("support_risk"),
    )

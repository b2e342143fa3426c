"""Predict each buyer's lapse (churn) probability and revenue from a cutoff to the end of the period.

Both models are trained on a cutoff one horizon earlier, whose outcomes are known by the prediction cutoff. Features
are rates rather than totals, so they generalise to the longer history available at prediction time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    inline,
    least,
    lit,
    log,
    log1p,
    make_ym_interval,
    struct,
    when,
)

from accountlens.functions.aggregates import or_zero, total
from accountlens.functions.dates import Period, start_of_day, shift_months
from accountlens.models.linear import fit_linear_score
from accountlens.operators.reshape import computed_once
from accountlens.plans.revenue import filter_orders_in_period
from accountlens.workspace import materialize

# Short histories are noisy, so smooth their estimates with pseudo-counts of days and average-value orders.
_PRIOR_DAYS = 60
_PRIOR_ORDERS = 4
_NEUTRAL_SCORE = 3.5


@dataclass(frozen=True)
class OutlierLimits:
    """Caps on the influence of outlier buyers and orders. No rows are dropped; ``math.inf`` disables a cap.

    ``missed_orders`` caps the missed-orders feature, beyond which a buyer has effectively lapsed. ``expected_orders``
    caps a buyer's sample weight. When estimating a buyer's typical order value, each order is capped at
    ``value_factor`` times the overall average.
    """

    missed_orders: float = 10
    expected_orders: float = 50
    value_factor: float = 20


DEFAULT_OUTLIER_LIMITS = OutlierLimits()


def predict_lapse(
    orders: DataFrame,
    tickets: DataFrame,
    period: Period,
    cutoff: date,
    limits: OutlierLimits = DEFAULT_OUTLIER_LIMITS,
) -> DataFrame:
    """Return each buyer's ``lapse_probability`` (no orders from the cutoff on) and the actual ``lapsed`` outcome."""
    horizon = Period(cutoff, period.end)
    rated_tickets = _explode_cutoffs(
        computed_once(tickets, "resolved_date", "satisfaction_score"), horizon
    ).filter(
        (col("resolved_date") < col("cutoff")) & col("satisfaction_score").between(1, 5)
    )
    satisfaction = rated_tickets.groupBy("customer_id", "cutoff").agg(
        (F.sum(col("satisfaction_score") - _NEUTRAL_SCORE) / (count("*") + 1)).alias(
            "mood"
        )
    )
    histories = _aggregate_order_history(
        filter_orders_in_period(orders, period), horizon
    ).join(satisfaction, ["customer_id", "cutoff"], "left")
    training_df, scoring_df = _split_by_cutoff(materialize(histories), cutoff)

    features = [
        *_cadence_features(limits),
        log(_orders_per_day()),
        log1p("recent_orders"),
        or_zero("mood"),
    ]
    lapsed = col("later_orders") == 0
    score = fit_linear_score(training_df, features, lapsed, "binomial")
    return scoring_df.select(
        "customer_id",
        lapsed.alias("lapsed"),
        (1 / (1 + exp(-score))).alias("lapse_probability"),
    )


def forecast_customer_value(
    orders: DataFrame,
    period: Period,
    cutoff: date,
    limits: OutlierLimits = DEFAULT_OUTLIER_LIMITS,
) -> DataFrame:
    """Return each buyer's predicted and actual revenue from the cutoff on, and revenue for an equal period before it.

    ``predicted_revenue`` is the expected order count times the buyer's smoothed average order value.
    """
    horizon = Period(cutoff, period.end)
    orders = materialize(
        filter_orders_in_period(orders, period).select(
            "customer_id", "order_date", "net_revenue"
        )
    )
    order_value = when(
        col("net_revenue") > 0, col("net_revenue").cast("double")
    ).otherwise(0)
    [average_value] = (
        orders.filter(col("order_date") < start_of_day(cutoff))
        .agg(or_zero(avg(order_value)))
        .first()
    )

    order_date = col("order_date")
    cutoff_col = col("cutoff")
    lookback = make_ym_interval(months=lit(horizon.months))
    histories = _aggregate_order_history(
        orders,
        horizon,
        total(
            least(order_value, lit(limits.value_factor * average_value)),
            where=order_date < cutoff_col,
        ).alias("usual_spend"),
        total(
            "net_revenue",
            where=(order_date >= cutoff_col - lookback) & (order_date < cutoff_col),
        ).alias("previous_revenue"),
        total("net_revenue", where=order_date >= cutoff_col).alias("actual_revenue"),
    )
    training_df, scoring_df = _split_by_cutoff(materialize(histories), cutoff)

    baseline_orders = _orders_per_day() * horizon.days
    score = fit_linear_score(
        training_df,
        _cadence_features(limits),
        label=col("later_orders") / baseline_orders,
        family="poisson",
        weight=least(baseline_orders, lit(limits.expected_orders)),
    )
    smoothed_order_value = (col("usual_spend") + _PRIOR_ORDERS * average_value) / (
        col("orders") + _PRIOR_ORDERS
    )
    predicted = baseline_orders * exp(score) * smoothed_order_value
    return scoring_df.select(
        "customer_id",
        "previous_revenue",
        "actual_revenue",
        predicted.alias("predicted_revenue"),
    )


def _explode_cutoffs(facts: DataFrame, horizon: Period) -> DataFrame:
    """Emit each row once per ``cutoff`` (training and prediction), with the end of its horizon as ``until``."""
    training_horizon = Period(
        shift_months(horizon.start, -horizon.months), horizon.start
    )
    windows = [
        struct(
            start_of_day(p.start).alias("cutoff"), start_of_day(p.end).alias("until")
        )
        for p in (training_horizon, horizon)
    ]
    return facts.select("*", inline(array(*windows)))


def _aggregate_order_history(
    orders: DataFrame, horizon: Period, *extra_aggregates: Column
) -> DataFrame:
    age_days = datediff(col("cutoff").cast("date"), col("order_date").cast("date"))
    return (
        _explode_cutoffs(orders, horizon)
        .filter(col("order_date") < col("until"))
        .groupBy("customer_id", "cutoff")
        .agg(
            count_if(age_days > 0).alias("orders"),
            count_if(age_days.between(1, 90)).alias("recent_orders"),
            F.max(age_days).alias("known_days"),
            F.min(when(age_days > 0, age_days)).alias("silent_days"),
            count_if(age_days <= 0).alias("later_orders"),
            *extra_aggregates,
        )
        .filter(col("orders") > 0)
    )


def _split_by_cutoff(histories: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_current = col("cutoff") == start_of_day(cutoff)
    return histories.filter(~is_current), histories.filter(is_current)


def _orders_per_day() -> Column:
    return col("orders") / (col("known_days") + _PRIOR_DAYS)


def _cadence_features(limits: OutlierLimits) -> list[Column]:
    """Build cadence features, mainly the orders missed since the last order given the buyer's earlier order rate."""
    active_order_rate = col("orders") / (
        col("known_days") - col("silent_days") + _PRIOR_DAYS
    )
    missed_orders = least(
        active_order_rate * (col("silent_days") - 1), lit(limits.missed_orders)
    )
    return [missed_orders, log1p(missed_orders), 1 / col("orders")]

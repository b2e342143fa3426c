"""Monthly revenue forecasts by product category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    dayofmonth,
    greatest,
    last_day,
    lit,
    median,
    regr_slope,
    when,
)

from accountlens.functions.aggregates import or_zero, safe_divide
from accountlens.functions.dates import Period
from accountlens.plans.revenue import compute_monthly_category_revenue
from accountlens.workspace import materialize


def forecast_category_revenue(
    orders: DataFrame, period: Period, cutoff: date, share_months: int = 12
) -> DataFrame:
    """Return monthly forecast and actual revenue from the cutoff on, for each category with order history.

    Fits a linear trend to total revenue per day, then allocates it by each category's median share of the trend over
    the last ``share_months``. The median makes the share robust to a single mistyped amount.
    """
    history_months = Period(period.start, cutoff).months
    month = col("month")
    days_in_month = dayofmonth(last_day(period.month(month)))
    monthly_revenue = materialize(compute_monthly_category_revenue(orders, period))
    history = monthly_revenue.filter(month < history_months)

    monthly_totals = (
        history.filter(col("order_rows") > 0)
        .groupBy(month)
        .agg(F.sum("net_revenue").alias("revenue"))
    )
    daily_revenue = safe_divide("revenue", days_in_month)
    level, mean_month, slope = monthly_totals.agg(
        or_zero(avg(daily_revenue)),
        or_zero(avg(month)),
        or_zero(regr_slope(daily_revenue, month)),
    ).first()
    trend_revenue = greatest(
        (level + slope * (month - mean_month)) * days_in_month, lit(0.0)
    )

    recent_share = when(
        month >= history_months - share_months,
        safe_divide("net_revenue", trend_revenue),
    )
    shares = (
        history.groupBy("product_category")
        .agg(
            median(recent_share).alias("share"),
            F.sum("order_rows").alias("history_rows"),
        )
        .filter(col("history_rows") > 0)
    )
    return (
        monthly_revenue.filter(month >= history_months)
        .join(shares, "product_category")
        .select(
            "product_category",
            period.month(month).alias("forecast_month"),
            col("net_revenue").alias("actual_revenue"),
            F.round(greatest(col("share") * trend_revenue, lit(0.0)), 2).alias(
                "forecast_revenue"
            ),
        )
    )

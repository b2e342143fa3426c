"""Machine learning reports. Predictive reports are backtests on the final months of the reporting period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountlens.functions.dates import Period, shift_months
from accountlens.models import buyers, forecast, recommendations, segments, support
from accountlens.plans import risk
from accountlens.queries.warehouse import (
    REPORTING_PERIOD,
    Warehouse,
    cast_decimals_to_double,
)

LAST_HALF_YEAR_START = shift_months(REPORTING_PERIOD.end, -6)
LAST_QUARTER_START = shift_months(REPORTING_PERIOD.end, -3)


def behaviour_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        segments.segment_buyers(Warehouse(spark, folder).orders, REPORTING_PERIOD)
    )


def risk_flag_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Count buyers who lapsed in the last six months, by their tier and support risk at the start of that window."""
    horizon = Period(LAST_HALF_YEAR_START, REPORTING_PERIOD.end)
    return cast_decimals_to_double(
        risk.backtest_risk_flag(Warehouse(spark, folder).cleaned, horizon)
    )


def lapse_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's predicted probability of lapsing (no orders in the last six months) and actual outcome."""
    warehouse = Warehouse(spark, folder)
    return buyers.predict_lapse(
        warehouse.orders, warehouse.tickets, REPORTING_PERIOD, LAST_HALF_YEAR_START
    )


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's predicted and actual revenue for the last six months."""
    return cast_decimals_to_double(
        buyers.forecast_customer_value(
            Warehouse(spark, folder).orders, REPORTING_PERIOD, LAST_HALF_YEAR_START
        )
    )


def category_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend three new categories for each buyer, as of six months before the end of the period."""
    return recommendations.category_recommendations(
        Warehouse(spark, folder).orders, REPORTING_PERIOD, LAST_HALF_YEAR_START
    )


def category_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's forecast and actual monthly revenue for the last quarter."""
    orders = Warehouse(spark, folder).orders
    return cast_decimals_to_double(
        forecast.forecast_category_revenue(orders, REPORTING_PERIOD, LAST_QUARTER_START)
    )


def sla_breach_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted SLA breach probability and actual outcome for each ticket in the last six months."""
    return support.predict_sla_breaches(
        Warehouse(spark, folder).tickets, LAST_HALF_YEAR_START, REPORTING_PERIOD.end
    )


def satisfaction_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effects of slow resolution, SLA breaches and reopened tickets on the satisfaction score."""
    return support.fit_satisfaction_drivers(
        Warehouse(spark, folder).tickets, REPORTING_PERIOD.end
    )

"""Reports on support performance and the relationship between tickets and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountlens.plans import support, timeline
from accountlens.queries.warehouse import (
    REPORTING_PERIOD,
    Warehouse,
    cast_decimals_to_double,
)


def sla_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the resolution SLA breach rate by team and severity."""
    return support.sla_compliance(
        Warehouse(spark, folder).tickets, REPORTING_PERIOD.end
    )


def ticket_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of opened, resolved and still-open tickets for each team."""
    return support.ticket_backlog_daily(
        Warehouse(spark, folder).tickets, REPORTING_PERIOD
    )


def resolution_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact percentiles of resolution time in hours, by product area and severity."""
    return support.resolution_percentiles(Warehouse(spark, folder).tickets)


def resolution_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each severity's survival curve (share of tickets unresolved after N days), including open tickets."""
    return support.estimate_resolution_survival(
        Warehouse(spark, folder).tickets, REPORTING_PERIOD.end
    )


def support_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each customer's tickets into episodes of repeated contact."""
    return support.support_episodes(Warehouse(spark, folder).tickets)


def ticket_preceding_order(spark: SparkSession, folder: str) -> DataFrame:
    """Join each ticket to the customer's latest preceding order (an as-of join)."""
    warehouse = Warehouse(spark, folder)
    return timeline.ticket_preceding_order(warehouse.orders, warehouse.tickets)


def spend_around_bad_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer spend in the 90 days before and after a ticket with a low satisfaction score."""
    warehouse = Warehouse(spark, folder)
    return cast_decimals_to_double(
        timeline.spend_around_bad_tickets(warehouse.orders, warehouse.tickets)
    )


def recent_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's ten most recent interactions (orders and tickets)."""
    return timeline.recent_interactions(Warehouse(spark, folder).cleaned)

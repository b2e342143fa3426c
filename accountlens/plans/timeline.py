"""Per-customer timelines of orders and support tickets. All functions take cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    desc,
    lit,
    unix_date,
)

from accountlens.functions.aggregates import or_zero
from accountlens.functions.rules import DEFAULT_RULES, Rules, low_satisfaction
from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import top_per_group
from accountlens.operators.sequences import as_of_join
from accountlens.plans.profile import get_known_customer_ids
from accountlens.sources.datasets import SOURCE_ROW, Sources


def ticket_preceding_order(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """As-of join each ticket to the customer's latest order at or before its creation, with no lookback limit."""
    order_history = orders.select(
        "customer_id",
        col(SOURCE_ROW).alias("order_source_row"),
        "order_id",
        "order_date",
        "product_category",
    )
    return as_of_join(
        tickets.select("ticket_id", "customer_id", "created_date"),
        lookup_join(
            order_history, get_known_customer_ids(tickets), ["customer_id"], "left_semi"
        ),
        ["customer_id"],
        moment="created_date",
        history_moment="order_date",
        tie_break="order_source_row",
    )


def spend_around_bad_tickets(
    orders: DataFrame, tickets: DataFrame, days: int = 90, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum a customer's orders and revenue in the ``days`` before and after each day with a low-satisfaction ticket.

    Orders and tickets are aggregated by day and summed over sliding windows, which avoids a range join.
    """
    ticket_events = tickets.filter(
        low_satisfaction(col("satisfaction_score"), rules)
    ).select(
        "customer_id",
        col("created_date").alias("moment"),
        lit(True).alias("is_contact"),
    )
    order_events = orders.select(
        "customer_id",
        col("order_date").alias("moment"),
        lit(False).alias("is_contact"),
        "net_revenue",
    )
    daily_totals = (
        order_events.unionByName(ticket_events, allowMissingColumns=True)
        .dropna(subset=["customer_id", "moment"])
        .groupBy("customer_id", unix_date(col("moment").cast("date")).alias("day"))
        .agg(
            count_if("is_contact").alias("bad_tickets"),
            count_if(~col("is_contact")).alias("orders"),
            F.sum("net_revenue").alias("revenue"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    windows = {
        "before": customer_window.rangeBetween(-days, -1),
        "after": customer_window.rangeBetween(1, days),
    }
    window_sums = [
        or_zero(F.sum(measure).over(window)).alias(f"{measure}_{suffix}")
        for measure in ("orders", "revenue")
        for suffix, window in windows.items()
    ]
    contact_day = date_from_unix_date("day").alias("contact_day")
    return daily_totals.select(
        "customer_id", contact_day, "bad_tickets", *window_sums
    ).filter(col("bad_tickets") > 0)


def recent_interactions(cleaned: Sources, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` interactions (orders and tickets) for each CRM customer, ranked newest first."""

    def to_interactions(
        df: DataFrame, kind: str, id_col: str, timestamp_col: str
    ) -> DataFrame:
        return df.select(
            "customer_id",
            lit(kind).alias("kind"),
            col(id_col).alias("reference_id"),
            col(timestamp_col).alias("happened_at"),
        ).dropna()

    # Cleaned orders are already unique by id, so only tickets need deduplication.
    interactions = to_interactions(
        cleaned.orders, "order", "order_id", "order_date"
    ).unionByName(
        to_interactions(
            cleaned.tickets, "ticket", "ticket_id", "created_date"
        ).distinct()
    )
    latest = top_per_group(
        interactions,
        ["customer_id"],
        [desc("happened_at"), "kind", "reference_id"],
        limit,
    )
    return latest.join(get_known_customer_ids(cleaned.customers), "customer_id").select(
        "customer_id", "position", "kind", "reference_id", "happened_at"
    )

"""Maintain a streaming watch list of at-risk customers based on their support tickets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from accountlens.functions.rules import DEFAULT_RULES, Rules
from accountlens.plans.cleaning import clean_tickets
from accountlens.plans.profile import summarize_tickets
from accountlens.plans.risk import with_support_reasons
from accountlens.sources.stored import REMOVES, StoredTable
from accountlens.streaming.runtime import process_batches


def watch_list(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of customers currently at risk, with their ticket metrics and risk reasons."""
    return StoredTable(
        spark, folder, "watch_list", ["customer_id"], lookup_by="customer_id"
    )


def start_watch_list(
    tickets: DataFrame,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts and deletes rows in :func:`watch_list`. Tickets may arrive out of order."""
    listed = watch_list(tickets.sparkSession, folder)
    add_risk_reasons = partial(with_support_reasons, rules=rules)
    return process_batches(
        summarize_tickets(clean_tickets(tickets)),
        add_risk_reasons,
        partial(_update_watch_list, listed),
        listed,
        every,
    )


def read_watch_list(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current rows of :func:`watch_list`."""
    return watch_list(spark, folder).read()


def _update_watch_list(
    listed: StoredTable, standings: DataFrame, batch_id: int
) -> None:
    """Upsert at-risk customers and delete listed ones no longer at risk. Nothing is written for other customers."""
    at_risk = col("low_satisfaction") | col("slow_resolution")
    not_at_risk_ids = standings.filter(~at_risk).select("customer_id")
    tombstones = listed.lookup(
        batch_id, not_at_risk_ids, matching=not_at_risk_ids
    ).withColumn(REMOVES, lit(True))
    listed.append(
        batch_id,
        standings.filter(at_risk).unionByName(tombstones, allowMissingColumns=True),
    )

"""Count the tickets per day that follow a recent order by the same customer.

A stream-stream join would pair every ticket with every recent order of its customer, and would need unbounded
state on both sides. Instead, time is bucketed into blocks of the window length, and only the first and last order
timestamps are stored per customer and block. These bounds cover any number of orders between them, so a ticket
only needs to check two blocks: its own and the previous one. Only unmatched tickets are retained for late-arriving
orders, and each micro-batch reads only the blocks it needs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit
from pyspark.sql.streaming import StreamingQuery

from accountlens.functions.aggregates import total
from accountlens.functions.dates import hours_interval, time_bucket
from accountlens.plans.cleaning import clean_tickets, type_orders
from accountlens.session import run_concurrently
from accountlens.sources.datasets import SOURCE_ROW
from accountlens.sources.stored import REMOVES, StoredTable
from accountlens.streaming.repeats import deduplicate_batch, get_seen_orders_table
from accountlens.streaming.runtime import process_batches, unchanged
from accountlens.workspace import materialize

_BLOCK_KEYS = ["customer_id", "block"]
# Tickets with the same key match the same orders, so they are aggregated into one row with a count.
_CONTACT_KEYS = ["customer_id", "created_date", "arrived_in"]


def tickets_after_orders(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of ``tickets`` and ``tickets_after_order`` counts per ``ticket_day``."""
    return StoredTable(spark, folder, "tickets_after_orders", ["ticket_day"])


def get_unmatched_contacts_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the state table of tickets that have not matched an order yet."""
    return StoredTable(spark, folder, "contacts", _CONTACT_KEYS, lookup_by="block")


def start_tickets_after_orders(
    orders: DataFrame,
    tickets: DataFrame,
    folder: str,
    window_hours: int = 72,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates :func:`tickets_after_orders` from both streams, however they interleave.

    A ticket matches an order dated up to ``window_hours`` before it, even if the order arrives much later.
    """
    daily = tickets_after_orders(orders.sparkSession, folder)
    order_events = type_orders(orders).select(
        SOURCE_ROW, "order_id", "customer_id", "order_date"
    )
    ticket_events = clean_tickets(tickets.select("customer_id", "created_date"))
    events = order_events.unionByName(ticket_events, allowMissingColumns=True)
    batch_handler = partial(_match_batch, daily, window_hours)
    return process_batches(events, unchanged, batch_handler, daily, every)


def _match_batch(
    daily: StoredTable, window_hours: int, events: DataFrame, batch_id: int
) -> None:
    """Match new tickets against all orders so far, and previously unmatched tickets against new orders."""
    blocks_table = StoredTable(
        daily.spark, daily.folder, "order_blocks", lookup_by="block"
    )
    unmatched_table = get_unmatched_contacts_table(daily.spark, daily.folder)
    new_orders = deduplicate_batch(
        events.dropna(subset=SOURCE_ROW), batch_id, get_seen_orders_table(daily)
    )
    new_blocks, new_contacts = run_concurrently(
        daily.spark,
        lambda: blocks_table.append_and_read(
            batch_id, _build_order_blocks(new_orders, window_hours)
        ),
        lambda: materialize(_aggregate_contacts(events, batch_id, window_hours)),
    )

    def match_contacts(contacts: DataFrame, orders: DataFrame) -> DataFrame:
        exploded = contacts.withColumn("_own", col("block")).withColumn(
            "block", _explode_block_with_offset(contacts, -1)
        )
        in_window = col("created_date").between(
            col("first_order"), col("last_order") + hours_interval(window_hours)
        )
        joined = exploded.join(orders, _BLOCK_KEYS).filter(in_window)
        return joined.withColumn("block", col("_own")).select(*contacts.columns)

    def get_lookup_blocks(df: DataFrame, offset: int) -> DataFrame:
        return materialize(
            df.select(_explode_block_with_offset(df, offset).alias("block")).distinct()
        )

    order_blocks, pending_contacts = run_concurrently(
        daily.spark,
        lambda: _merge_blocks(
            blocks_table.lookup(
                batch_id + 1, new_blocks, matching=get_lookup_blocks(new_contacts, -1)
            )
        ),
        lambda: unmatched_table.lookup(
            batch_id, new_contacts, matching=get_lookup_blocks(new_blocks, 1)
        ),
    )
    matches = materialize(
        match_contacts(new_contacts, order_blocks)
        .union(match_contacts(pending_contacts, new_blocks))
        .distinct()
    )
    unmatched = new_contacts.dropna(subset="customer_id").join(
        matches, _CONTACT_KEYS, "left_anti"
    )
    tombstones = matches.filter(col("arrived_in") < batch_id).withColumn(
        REMOVES, lit(True)
    )
    run_concurrently(
        daily.spark,
        lambda: unmatched_table.append(
            batch_id, unmatched.unionByName(tombstones, allowMissingColumns=True)
        ),
        lambda: _update_daily_counts(daily, batch_id, new_contacts, matches),
    )


def _build_order_blocks(new_orders: DataFrame, window_hours: int) -> DataFrame:
    order_date = col("order_date")
    orders = new_orders.dropna(subset=["customer_id", "order_date"])
    block = time_bucket(order_date, window_hours)
    return _merge_blocks(
        orders.withColumns(
            {"block": block, "first_order": order_date, "last_order": order_date}
        )
    )


def _merge_blocks(blocks: DataFrame) -> DataFrame:
    bounds = F.min("first_order").alias("first_order"), F.max("last_order").alias(
        "last_order"
    )
    return blocks.groupBy(*_BLOCK_KEYS).agg(*bounds)


def _aggregate_contacts(
    events: DataFrame, batch_id: int, window_hours: int
) -> DataFrame:
    tickets = events.dropna(subset="created_date").withColumn(
        "arrived_in", lit(batch_id).cast("bigint")
    )
    block = time_bucket(col("created_date"), window_hours)
    return tickets.groupBy(*_CONTACT_KEYS).agg(
        count("*").alias("tickets"), block.alias("block")
    )


def _explode_block_with_offset(df: DataFrame, offset: int) -> Column:
    """Explode each row into ``block`` and ``block + offset``. Keep the type, as widening it adds a shuffle to joins."""
    return explode(
        array("block", (col("block") + offset).cast(df.schema["block"].dataType))
    )


def _update_daily_counts(
    daily: StoredTable, batch_id: int, new_contacts: DataFrame, new_matches: DataFrame
) -> None:
    """Add the batch's counts to the daily totals. The table has one row per day, so a full rewrite is cheap."""
    count_columns = ("tickets", "tickets_after_order")
    combined = new_contacts.unionByName(
        new_matches.withColumnRenamed(*count_columns), allowMissingColumns=True
    )
    increments = combined.select(
        col("created_date").cast("date").alias("ticket_day"), *count_columns
    )
    grouped_by_day = increments.unionByName(daily.lookup(batch_id, increments)).groupBy(
        "ticket_day"
    )
    daily.append(
        batch_id,
        grouped_by_day.agg(*[total(name).alias(name) for name in count_columns]),
    )

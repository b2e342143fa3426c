"""Deduplicate a stream by order id, keeping the first row and dropping duplicates however late they arrive.

``dropDuplicates`` would keep an arbitrary row within a batch. It would also hold every id ever seen in Spark's state
store, whose partition count is fixed at the first start and which is on-heap by default. Instead, the ids are written
to a stored table, and each batch looks up its ids there. The table holds no order data.

Batches must arrive in ascending ``source_row`` order. Row order within a batch does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from accountlens.operators.joins import lookup_join, split_by_bloom_filter
from accountlens.plans.cleaning import deduplicate_orders
from accountlens.sources.stored import StoredTable
from accountlens.workspace import materialize

_DEDUP_KEYS = ["order_id"]


def get_seen_orders_table(output_table: StoredTable) -> StoredTable:
    """Return the state table of order ids seen in each batch of the job that writes ``output_table``."""
    return StoredTable(
        output_table.spark,
        output_table.folder,
        f"{output_table.name}_order_ids",
        lookup_by="order_id",
    )


def deduplicate_batch(
    orders: DataFrame, batch_id: int, seen_table: StoredTable
) -> DataFrame:
    """Record the batch's ids in ``seen_table`` and return the first row for each id not seen in an earlier batch.

    The batch is scanned several times, and only potential duplicates are shuffled. This is idempotent: replaying a
    batch returns the same rows.
    """
    id_counts = seen_table.append_and_read(
        batch_id, orders.groupBy(*_DEDUP_KEYS).count()
    )
    seen_ids = materialize(
        seen_table.lookup(
            batch_id,
            id_counts.select(*_DEDUP_KEYS),
            matching=id_counts.select(*_DEDUP_KEYS),
        )
    )
    unique_orders, possible_duplicates = split_by_bloom_filter(
        orders,
        id_counts.filter(col("count") > 1).select(*_DEDUP_KEYS).union(seen_ids),
        _DEDUP_KEYS,
    )
    return unique_orders.unionByName(
        deduplicate_orders(
            lookup_join(
                possible_duplicates,
                seen_ids,
                _DEDUP_KEYS,
                "left_anti",
                match_nulls=True,
            )
        )
    )

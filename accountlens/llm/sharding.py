"""Sharding by weighted rendezvous hashing.

Each (key, shard) pair is hashed to an exponentially distributed score whose rate is the shard's weight, and the key
is assigned to the shard with the lowest score (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).
Scores are independent across shards, so adding a shard only moves records into that shard, and removing a shard
only reassigns its own records.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    floor,
    lit,
    log,
    row_number,
    struct,
    xxhash64,
)

from accountlens.functions.text import column_named
from accountlens.llm.frames import serialize_columns, uniform, unique_column_name
from accountlens.session import get_parallelism

# Either a count of equally weighted shards or a mapping from shard id to weight.
Shards = int | Mapping[int, float]

_SLICES_PER_TASK = 8


def shard_for_key(key: Column, shards: Shards) -> Column:
    """Return a key's shard. Keys are hashed as strings, so type widening moves no records. Null is a valid key."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive and finite."
        )
    scores = {
        shard: -log(uniform(key.cast("string"), lit(shard))) / weight
        for shard, weight in weights.items()
    }
    candidates = [
        struct(score.alias("wait"), lit(shard).alias("shard"))
        for shard, score in scores.items()
    ]
    return array_min(array(*candidates))["shard"]


def assign_shards(
    df: DataFrame, key: str, shards: Shards, identity: Sequence[str] | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, where ``slot`` is a contiguous zero-based index within the shard.

    Slots are ordered by the hash of the ``identity`` columns, giving each shard a deterministic pseudorandom order.
    The default is all columns, so even the records of a hot key are spread across all tasks. Passing a unique id
    avoids reading the other columns twice. Duplicate rows get consecutive slots, and empty input gives an empty result.

    To avoid processing a whole shard in one task, each is split into hash range slices that are numbered separately.
    """
    num_tasks = get_parallelism(df.sparkSession)
    num_slices = math.ceil(
        _SLICES_PER_TASK
        * num_tasks
        / max(shards if isinstance(shards, int) else len(shards), 1)
    )
    sort_col, hash_col, slice_col, offset_col = (
        unique_column_name(df, name)
        for name in ("_draw", "_content", "_slice", "_before")
    )
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(col(key), shards),
            sort_col: uniform(serialize_columns(identity or df.columns)),
            hash_col: xxhash64(serialize_columns(df.columns)),
        }
    ).withColumn(slice_col, floor(col(sort_col) * num_slices))

    # One row per slice, so the broadcast size is bounded by the shuffle partition and shard counts.
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy(slice_col)) - col(
        "count"
    )
    offsets_df = broadcast(
        sharded_df.groupBy("shard", slice_col)
        .count()
        .select("shard", slice_col, offset.alias(offset_col))
    )
    ranked_df = sharded_df.withColumn(
        "slot",
        row_number().over(
            Window.partitionBy("shard", slice_col).orderBy(sort_col, hash_col)
        ),
    )
    indexed_df = ranked_df.join(offsets_df, ["shard", slice_col]).withColumn(
        "slot", col(offset_col) + col("slot") - 1
    )
    return indexed_df.select(
        *map(column_named, ranked_df.drop(sort_col, hash_col, slice_col).columns)
    )


def write_shards(
    df: DataFrame,
    path: str,
    key: str,
    shards: Shards,
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot, and return it as a DataFrame."""
    sharded_df = assign_shards(df, key, shards, identity)
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)

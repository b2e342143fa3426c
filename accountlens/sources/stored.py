"""An append-only Parquet table for jobs that must tolerate restarts and batch replays.

Each batch writes only its inserted or updated rows to a new folder, which becomes visible once Spark marks it
complete. Files are never overwritten or deleted, so an interrupted job always leaves the last committed state.

Tables used for lookups are clustered for data skipping. Each part is partitioned and sorted by a hash bucket of the
lookup column, then sorted by the column itself, and uses small Parquet pages. A lookup pushes its bucket and value
range predicates down to the scan, which skips files, row groups and pages that cannot match.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
)
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from accountlens.errors import NotPublishedError
from accountlens.functions.rules import is_true
from accountlens.operators.joins import (
    lookup_join,
    hint_sort_merge_if_large,
    split_by_bloom_filter,
)
from accountlens.operators.ranking import keep_last
from accountlens.sources import filesystem
from accountlens.workspace import materialize, passing_step

# Optional flag that distinguishes updates from inserts, so reads need not search for older versions of new keys.
REPLACES = "_replaces"
# Tombstone flag: when true, the row deletes its key from the table.
REMOVES = "_removes"

_BATCH = "_batch"
_BUCKET = "_bucket"
_METADATA_COLUMNS = {_BATCH: LongType(), _BUCKET: IntegerType(), REMOVES: BooleanType()}
_NUM_BUCKETS = 4_096
_ROWS_PER_PAGE = 1_000
_PART_NAME_PATTERN = re.compile(r"(\d{12})-(\d{12})-[0-9a-f]+")


class _Part(NamedTuple):
    first_batch: int
    last_batch: int
    path: str


@dataclass(frozen=True)
class StoredTable:
    """A table stored under ``name`` in ``folder``. Rows are upserted by ``keys``, if any are given.

    To keep reads cheap, every ``merge_every`` batches are compacted into one part, and those parts are compacted in
    turn by the same factor. Even after a million batches, a row has been rewritten only a few times. Only one job may
    write to a table at a time. ``lookup_by`` names the lookup column and must not change for an existing table.
    """

    spark: SparkSession
    folder: str
    name: str
    keys: Sequence[str] = ()
    merge_every: int = 32
    lookup_by: str | None = None

    def __post_init__(self) -> None:
        if self.merge_every < 2:
            raise ValueError("A merge takes at least two batches")

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        parts = self._parts()
        return parts[-1].last_batch if parts else -1

    def append(self, batch_id: int, df: DataFrame) -> bool:
        """Write a batch and return True, or return False if it is already committed. Batch IDs start at 0."""
        if batch_id <= self.last_batch():
            return False
        self._write(
            batch_id, batch_id, df.withColumn(_BATCH, lit(batch_id).cast("bigint"))
        )
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * self.merge_every) == 0:
            compaction_span *= self.merge_every
        if compaction_span > 1:
            parts_to_compact = [
                part
                for part in self._parts()
                if part.last_batch > batch_id - compaction_span
            ]
            with passing_step(self.spark):
                merged_df = self._combined(parts_to_compact)
                self._write(
                    parts_to_compact[0].first_batch,
                    batch_id,
                    (
                        merged_df
                        if parts_to_compact[0].first_batch
                        else _drop_tombstones(merged_df)
                    ),
                )
        return True

    def append_and_read(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, then read its rows back for downstream processing."""
        self.append(batch_id, df)
        stored_df = self._scan(self._parts(batch_id + 1)[-1:], df)
        return stored_df.filter(col(_BATCH) == batch_id).drop(*_METADATA_COLUMNS)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        parts = self._parts()
        if not parts:
            raise NotPublishedError(
                f"Nothing is stored in {filesystem.join(self.folder, self.name)} yet"
            )
        return _drop_tombstones(self._combined(parts)).drop(
            *_METADATA_COLUMNS, REPLACES
        )

    def lookup(
        self,
        before_batch: int,
        template_df: DataFrame,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the snapshot preceding a batch, with the schema of ``template_df``. It is empty if nothing was stored.

        If ``matching`` is given, apply a null-safe semi join on all its columns. These columns must be immutable
        for a given key. If they include ``lookup_by``, the scan is pruned, and ``matching`` is broadcast only if
        it is small.
        """
        parts = self._parts(before_batch)
        if not parts:
            return template_df.limit(0)
        df = self._scan(parts, template_df)
        if matching is not None:
            if self.lookup_by in matching.columns:
                pruning_filter, row_count = self._extent(matching)
                df = df.filter(pruning_filter)
                matching = hint_sort_merge_if_large(matching, row_count)
            df = lookup_join(
                df, matching, matching.columns, "left_semi", match_nulls=True
            )
        return _drop_tombstones(
            keep_last(df, self.keys, _BATCH) if self.keys else df
        ).drop(*_METADATA_COLUMNS)

    def superseded(self) -> list[str]:
        """List the folders no longer needed for reads or replays, which a retention job can delete."""
        last_batch_id = self.last_batch()
        required_parts = {*self._parts(), *self._parts(last_batch_id)}
        return sorted(
            part.path
            for part in self._listed()
            if part.last_batch < last_batch_id and part not in required_parts
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(col(self.lookup_by).cast("string")), lit(_NUM_BUCKETS))

    def _extent(self, matching: DataFrame) -> tuple[Column, int]:
        """Return a pruning filter that retains all matching rows, and the row count of ``matching``.

        The filter is bounded in size and can be evaluated against Parquet statistics.
        """
        lookup_col = col(self.lookup_by)
        row_count, buckets, min_value, max_value, has_null = matching.agg(
            count("*"),
            collect_set(self._bucket()),
            F.min(lookup_col),
            F.max(lookup_col),
            bool_or(lookup_col.isNull()),
        ).first()
        if not buckets:
            return lit(False), row_count
        in_buckets = expr(f"{_BUCKET} IN ({', '.join(map(str, buckets))})")
        if isinstance(matching.schema[self.lookup_by].dataType, StructType):
            return in_buckets, row_count
        return (
            in_buckets
            & (
                lookup_col.between(min_value, max_value)
                | (lookup_col.isNull() & has_null)
            ),
            row_count,
        )

    def _combined(self, parts: Sequence[_Part]) -> DataFrame:
        """Merge parts, keeping each key's latest version. Find updated keys first to shuffle only candidate rows."""
        template_df = self.spark.read.parquet(parts[0].path).drop(*_METADATA_COLUMNS)
        if not self.keys or len(parts) == 1:
            return self._scan(parts, template_df)
        newer_df = self._scan(parts[1:], template_df)
        updates_df = (
            newer_df.filter(REPLACES) if REPLACES in template_df.columns else newer_df
        )
        latest_batches_df = materialize(
            updates_df.groupBy(*self.keys).agg(F.max(_BATCH).alias("_newest"))
        )
        unchanged_df, candidates_df = split_by_bloom_filter(
            self._scan(parts[:-1], template_df), latest_batches_df, self.keys
        )
        joined_df = lookup_join(
            candidates_df, latest_batches_df, self.keys, match_nulls=True
        )
        current_df = joined_df.filter(coalesce("_newest", _BATCH) == col(_BATCH)).drop(
            "_newest"
        )
        return unchanged_df.unionByName(current_df).unionByName(
            self._scan(parts[-1:], template_df)
        )

    def _scan(self, parts: Sequence[_Part], template_df: DataFrame) -> DataFrame:
        schema = StructType(
            [
                *template_df.schema,
                *(StructField(*column) for column in _METADATA_COLUMNS.items()),
            ]
        )
        return self.spark.read.schema(schema).parquet(*[part.path for part in parts])

    def _write(self, first_batch: int, last_batch: int, df: DataFrame) -> None:
        part_name = f"{first_batch:012d}-{last_batch:012d}-{uuid.uuid4().hex}"
        writer = df.write
        if self.lookup_by:
            bucketed_df = df.withColumn(_BUCKET, self._bucket()).hint(
                "rebalance", _BUCKET
            )
            writer = bucketed_df.sortWithinPartitions(_BUCKET, self.lookup_by).write
            writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        writer.parquet(filesystem.join(self.folder, self.name, part_name))

    def _listed(self) -> list[_Part]:
        entries = filesystem.entries(
            self.spark, filesystem.join(self.folder, self.name)
        )
        matches = (
            (_PART_NAME_PATTERN.fullmatch(entry.name), entry.path) for entry in entries
        )
        return [
            _Part(int(match[1]), int(match[2]), path)
            for match, path in matches
            if match
        ]

    def _parts(self, before_batch: float = math.inf) -> list[_Part]:
        """Return the fewest committed parts that cover each earlier batch exactly once, oldest first."""
        parts = []
        for part in sorted(
            self._listed(), key=lambda part: (-part.last_batch, part.first_batch)
        ):
            if part.last_batch < before_batch and filesystem.is_complete(
                self.spark, part.path
            ):
                parts.append(part)
                before_batch = part.first_batch
        return parts[::-1]


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~is_true(col(REMOVES)))

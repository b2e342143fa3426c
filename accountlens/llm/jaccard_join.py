"""Near-duplicate detection using an exact Jaccard similarity join over parity sketches (see ``parity_sketch.py``).

1. Deduplicate identical shingle sets. Duplicates are linked to the smallest id, and only that document continues.
2. Shuffle the segment keys of every sketch once, as packed arrays, to find keys shared by multiple documents.
3. Drop each document's spare keys, most frequent first. This removes it from hot buckets caused by boilerplate and
   leaves most documents in no bucket at all.
4. Compare each remaining document with the smallest id it shares a bucket with. This resolves large clusters of
   near duplicates in linear time.
5. For buckets that still span several components, compare across components in tiles of bounded size. Large buckets
   are first pruned of documents that only share a passage, as they have too many unique shingles to match.

Candidate pairs are never materialized. Each task receives shingle sets, filters by Hamming distance, verifies the
remaining pairs, and returns only the edges that merge components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from accountlens.llm.frames import (
    serialize_columns,
    hash_bucket,
    explode_buckets,
    unique_column_name,
)
from accountlens.llm.parity_sketch import BAND_BITS, Sketcher
from accountlens.llm.ragged import to_byte_buffers, chunk_batches, run_offsets
from accountlens.operators.components import connected_components
from accountlens.operators.joins import lookup_join
from accountlens.session import get_parallelism
from accountlens.workspace import materialize, materialize_step, releasing_shuffles

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Keys are counted per logical partition (the "lot" column). A task holds one in memory at a time.
_SHINGLES_PER_PARTITION = 2_000_000
_BYTES_PER_CHUNK = 1 << 23
# Block weight is measured in shingles. This per-document overhead also bounds blocks of short documents.
_DOCUMENT_WEIGHT = 1_000
# With up to this many blocks outside a group's main component, comparing all pairs is cheaper than another linear pass.
_SMALL_BLOCK_COUNT = 8
_PACKED_KEYS_SCHEMA = (
    "lot int, is_shared boolean, key array<long>, doc_id array<long>, spare array<int>"
)


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_weight: int = 1_000_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Two documents are linked if the Jaccard similarity
    of their shingle sets is at least ``threshold``. There are no false negatives; shingles are compared as 64-bit
    hashes. ``block_weight`` limits how much data a task compares at once and does not affect the result.

    A text with fewer than ``shingle_words`` words produces one shingle. Null or blank text produces none and is never
    linked. Rows with the same id are all returned, in the same component. A null id is never linked and gets a null
    component. Empty input returns an empty result, and other columns are ignored.
    """
    sketcher = Sketcher(shingle_words, threshold)
    texts = documents.select(
        col(id_column).cast("long"), col(text_column).cast("string").cast("binary")
    )
    texts = texts.toDF("doc_id", "text")

    def build_groups() -> DataFrame:
        fingerprints = materialize(_compute_fingerprints(texts, sketcher))
        valid_docs = fingerprints.filter("n_shingles > 0").dropna()
        canonical = valid_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("original"), count("*").alias("rows")
        )
        duplicates = lookup_join(
            valid_docs, canonical.filter("rows > 1"), ["fingerprint"], "inner"
        )

        total_shingles = fingerprints.agg(F.sum("n_shingles")).first()[0] or 0
        shared_keys = _find_shared_keys(texts.dropna(), sketcher, total_shingles)
        shared_keys = materialize(
            shared_keys.join(canonical, col("doc_id") == col("original"), "left_semi")
        )
        buckets = materialize(_drop_spare_keys(shared_keys))
        sets = materialize(
            _build_shingle_sets(
                texts.join(buckets.select("doc_id").distinct(), "doc_id"), sketcher
            )
        )

        components = _CandidateLinker(buckets, sets, sketcher, block_weight).components(
            duplicates.select("doc_id", "original")
        )
        return _with_component_labels(fingerprints, components).select(
            "doc_id", "n_shingles", col("label").alias("component_id")
        )

    with releasing_shuffles(documents.sparkSession):
        return materialize_step(documents.sparkSession, build_groups)


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved. Rows with the same id and text are deduplicated to the first one, ordered by their
    serialized columns. Rows that share only an id are kept or dropped together. Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(
        documents, threshold, shingle_words, id_column, text_column
    )
    join_key, rank_column = (
        unique_column_name(documents, name) for name in ("_repeat", "_rank")
    )

    def join_on_id(ids: DataFrame, how: str) -> DataFrame:
        return documents.join(ids.toDF(join_key), col(id_column) == col(join_key), how)

    is_canonical = col("doc_id") == col("component_id")
    dropped_ids = groups.filter(~is_canonical).select("doc_id")
    repeated_ids = (
        groups.filter(is_canonical)
        .groupBy("doc_id")
        .count()
        .filter(col("count") > 1)
        .select("doc_id")
    )
    if repeated_ids.isEmpty():
        return join_on_id(dropped_ids, "left_anti")
    # Spark also applies the top-1 window limit before the shuffle, so heavily duplicated rows do not cause skew.
    dedup_window = Window.partitionBy(id_column, text_column).orderBy(
        serialize_columns(documents.columns)
    )
    ranked = join_on_id(repeated_ids, "left_semi").withColumn(
        rank_column, row_number().over(dedup_window)
    )
    return join_on_id(dropped_ids.union(repeated_ids), "left_anti").union(
        ranked.filter(col(rank_column) == 1).drop(rank_column)
    )


def _shingle_batch(batch: pa.RecordBatch, sketcher: Sketcher) -> list[np.ndarray]:
    return [sketcher.shingles(text) for text in batch["text"].to_pylist()]


def _compute_fingerprints(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            sets = _shingle_batch(chunk, sketcher)
            columns = {
                "n_shingles": list(map(len, sets)),
                "fingerprint": list(map(xxh3_128_digest, sets)),
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, n_shingles long, fingerprint binary"
    )


def _build_shingle_sets(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            sets = _shingle_batch(chunk, sketcher)
            weights = [len(shingles) + _DOCUMENT_WEIGHT for shingles in sets]
            packed = [shingles.tobytes() for shingles in sets]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "weight": weights, "shingles": packed}
            )

    return texts.mapInArrow(
        shingle_batches, "doc_id long, weight long, shingles binary"
    )


def _find_shared_keys(
    texts: DataFrame, sketcher: Sketcher, total_shingles: int
) -> DataFrame:
    """Return every occurrence of a repeated ``key``, with its ``doc_id`` and the sketch's ``spare`` key count."""
    num_tasks = get_parallelism(texts.sparkSession)
    num_partitions = num_tasks * (
        total_shingles // (num_tasks * _SHINGLES_PER_PARTITION) + 1
    )

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", _BYTES_PER_CHUNK):
            sets = zip(chunk["doc_id"].to_pylist(), _shingle_batch(chunk, sketcher))
            sketches = [
                (keys, doc_id, spare)
                for doc_id, shingles in sets
                for keys, spare in sketcher.join_keys(shingles)
            ]
            if sketches:
                yield _pack_sketch_keys(sketches, num_partitions)

    def filter_shared_keys(packed: pa.Table) -> pa.Table:
        entries = pa.table(
            {name: pc.list_flatten(packed[name]) for name in ("key", "doc_id", "spare")}
        )
        is_shared = np.repeat(
            packed["is_shared"].to_numpy(),
            pc.list_value_length(packed["key"]).to_numpy(),
        )
        keys = np.sort(entries["key"].to_numpy())
        return entries.filter(
            pc.or_(
                is_shared,
                pc.is_in(entries["key"], pa.array(keys[1:][keys[1:] == keys[:-1]])),
            )
        )

    partitioned = texts.mapInArrow(partition_keys, _PACKED_KEYS_SCHEMA).repartitionById(
        num_tasks, "lot"
    )
    return partitioned.groupBy("lot").applyInArrow(
        filter_shared_keys, "key long, doc_id long, spare int"
    )


def _pack_sketch_keys(
    sketches: list[tuple[np.ndarray, int, int]], num_partitions: int
) -> pa.RecordBatch:
    """Pack sketch keys into array columns, grouped by the partition in which they are counted.

    Two occurrences are enough to detect a shared key. Any others are flagged as shared and salted by document id to
    spread hot keys across partitions.
    """
    keys, doc_ids, spare_counts = zip(*sketches)
    sizes = list(map(len, keys))
    key = np.concatenate(keys)
    doc_id = np.repeat(doc_ids, sizes)
    spare = np.repeat(np.array(spare_counts, np.int32), sizes)
    key_order = np.argsort(key)
    is_salted = np.zeros(len(key), bool)
    is_salted[key_order[2:]] = key[key_order[2:]] == key[key_order[:-2]]

    row_ids = (
        2 * (((key >> BAND_BITS) + is_salted * doc_id) % num_partitions) + is_salted
    )
    order = np.argsort(
        row_ids.astype(np.min_scalar_type(2 * num_partitions)), kind="stable"
    )
    offsets = run_offsets(row_ids[order])
    partition_ids, is_shared = np.divmod(row_ids[order[offsets[:-1]]], 2)
    columns = {"key": key, "doc_id": doc_id, "spare": spare}
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, column[order])
        for name, column in columns.items()
    }
    return pa.record_batch(
        {
            "lot": partition_ids.astype(np.int32),
            "is_shared": is_shared == 1,
            **list_columns,
        }
    )


def _drop_spare_keys(shared_keys: DataFrame) -> DataFrame:
    frequencies = shared_keys.groupBy("key").count().filter(col("count") > 1)
    window = Window.partitionBy("doc_id", pmod("key", lit(1 << BAND_BITS))).orderBy(
        desc("count"), "key"
    )
    ranked = lookup_join(shared_keys, frequencies, ["key"], "inner").withColumn(
        "rank", row_number().over(window)
    )
    return ranked.filter(col("rank") > col("spare")).select("key", "doc_id")


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, col("doc_id") == col("node"), "left")
    return joined.select(*df.columns, coalesce("component", "doc_id").alias("label"))


class _CandidateLinker:
    """Resolves candidate buckets into connected components.

    Buckets overlap heavily, so those with the same minimum component id are merged into one ``group``, and each
    shingle set is shuffled once per group. Within a group, ``label`` is a document's current component.
    """

    def __init__(
        self, buckets: DataFrame, sets: DataFrame, sketcher: Sketcher, block_weight: int
    ) -> None:
        self._buckets = buckets
        self._sets = sets
        self._sketcher = sketcher
        self._block_weight = block_weight

    def components(self, known_edges: DataFrame) -> DataFrame:
        components = connected_components(
            known_edges.union(self._compare(self._first_blocks()))
        )
        plan, max_outer_blocks = self._plan(components)
        if max_outer_blocks > _SMALL_BLOCK_COUNT:
            unmatchable_ids = self._hopeless(plan.select("doc_id").distinct())
            self._buckets = materialize(
                self._buckets.join(unmatchable_ids, "doc_id", "left_anti")
            )
            plan, max_outer_blocks = self._plan(components)

        # Rehashing a large group into new blocks merges components cheaply. Repeat while the outer block count halves.
        previous_max = math.inf
        while _SMALL_BLOCK_COUNT < max_outer_blocks <= previous_max / 2:
            components = self._joined(
                components, self._blocks(plan, seed=max_outer_blocks)
            )
            previous_max = max_outer_blocks
            plan, max_outer_blocks = self._plan(components)
        return (
            self._joined(components, self._tiles(plan))
            if max_outer_blocks
            else components
        )

    def _joined(self, components: DataFrame, tiles: DataFrame) -> DataFrame:
        edges = materialize(self._compare(tiles))
        return (
            components
            if edges.isEmpty()
            else connected_components(components.union(edges))
        )

    def _first_blocks(self) -> DataFrame:
        """Group documents by the smallest id they share a bucket with, replicating that leader to each of its blocks."""
        min_ids = self._buckets.groupBy("key").agg(F.min("doc_id").alias("first"))
        assignments = (
            lookup_join(self._buckets, min_ids, ["key"])
            .groupBy("doc_id")
            .agg(F.min("first").alias("group"))
        )
        members = materialize(
            self._weighed(assignments.filter(col("doc_id") != col("group")))
        )
        block_counts = members.groupBy("group").agg(
            ceil(F.sum("weight") / self._block_weight).alias("blocks")
        )
        member_blocks = self._blocks(
            lookup_join(members, block_counts, ["group"]).withColumn(
                "label", col("doc_id")
            ),
            seed=0,
        )
        leader_blocks = block_counts.select(
            "group", explode_buckets(col("blocks")).alias("tile"), "group", "group"
        )
        return member_blocks.union(leader_blocks)

    def _open_groups(self, components: DataFrame) -> DataFrame:
        labelled = _with_component_labels(self._buckets, components)
        label_ranges = labelled.groupBy("key").agg(
            F.min("label").alias("group"), F.max("label").alias("last")
        )
        members = lookup_join(
            labelled, label_ranges.filter(col("group") < col("last")), ["key"], "inner"
        )
        return self._weighed(members.select("group", "doc_id", "label").distinct())

    def _weighed(self, members: DataFrame) -> DataFrame:
        return members.join(
            self._sets.groupBy("doc_id").agg(F.sum("weight").alias("weight")), "doc_id"
        )

    def _plan(self, components: DataFrame) -> tuple[DataFrame, int]:
        """Return the members of unresolved groups and the maximum number of ``outer`` blocks in any group.

        ``main`` is a group's largest component by weight. ``blocks`` is its total block count, of which ``outer``
        blocks hold the other components.
        """
        members = materialize(self._open_groups(components))
        weights = members.groupBy("group", "label").agg(F.sum("weight").alias("weight"))
        main_blocks = ceil(F.max("weight") / self._block_weight)
        outer_blocks = ceil((F.sum("weight") - F.max("weight")) / self._block_weight)
        main_label = max_by("label", struct("weight", "label")).alias("main")
        group_plans = materialize(
            weights.groupBy("group").agg(
                main_label,
                outer_blocks.alias("outer"),
                (main_blocks + outer_blocks).alias("blocks"),
            )
        )
        return (
            lookup_join(members, group_plans, ["group"]),
            group_plans.agg(F.max("outer")).first()[0] or 0,
        )

    def _hopeless(self, ids: DataFrame) -> DataFrame:
        """Return the ids that cannot reach the threshold, even if all their shared shingles matched one candidate."""

        @arrow_udf("array<long>")
        def unpack_shingles(shingles: pa.Array) -> pa.Array:
            data, offsets = to_byte_buffers(shingles)
            return pa.ListArray.from_arrays(offsets // 8, data.view(np.int64))

        sets = self._sets.join(ids, "doc_id")
        by_shingle = sets.select(
            "doc_id", explode(unpack_shingles("shingles")).alias("shingle")
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            count("*").alias("owners"), F.min("doc_id").alias("doc_id")
        ).filter("owners = 1")
        sizes = sets.groupBy("doc_id").agg(
            count("*").alias("texts"), F.max("weight").alias("weight")
        )
        set_size = col("weight") - _DOCUMENT_WEIGHT
        below_threshold = (
            set_size - col("count")
        ) * self._sketcher.union < set_size * self._sketcher.shared
        unique_counts = (
            unique_shingles.groupBy("doc_id")
            .count()
            .join(sizes.filter("texts = 1"), "doc_id")
        )
        return unique_counts.filter(below_threshold).select("doc_id")

    @staticmethod
    def _blocks(plan: DataFrame, seed: int) -> DataFrame:
        """Hash each document into one block of its group."""
        tile = hash_bucket(col("blocks"), "doc_id", lit(seed))
        return plan.select("group", tile.alias("tile"), "doc_id", "label")

    @staticmethod
    def _tiles(plan: DataFrame) -> DataFrame:
        """Build block pairs that cover every document pair in a group, except pairs within its main component."""
        outer_blocks = col("outer")
        num_blocks = col("blocks")
        is_main = col("label") == col("main")
        block_id = when(
            is_main, outer_blocks + hash_bucket(num_blocks - outer_blocks, "doc_id")
        ).otherwise(hash_bucket(outer_blocks, "doc_id"))
        paired = plan.withColumn(
            "other", explode_buckets(when(is_main, outer_blocks).otherwise(num_blocks))
        )
        tile = least(block_id, "other") * num_blocks + greatest(block_id, "other")
        return paired.filter(col("other") != block_id).select(
            "group", tile.alias("tile"), "doc_id", "label"
        )

    def _compare(self, tiles: DataFrame) -> DataFrame:
        sketcher = self._sketcher

        def find_edges(tile: pa.Table) -> pa.Table:
            sets = [
                np.frombuffer(shingles, np.uint64)
                for shingles in tile["shingles"].to_pylist()
            ]
            pairs = np.array(
                list(sketcher.link(sets, tile["label"].to_numpy())), np.int64
            ).reshape(-1, 2)
            left, right = tile["label"].to_numpy()[pairs.T]
            return pa.table({"left": left, "right": right})

        with_shingles = tiles.join(self._sets.select("doc_id", "shingles"), "doc_id")
        partitioned = with_shingles.repartition(
            get_parallelism(tiles.sparkSession), "group", "tile"
        )
        return partitioned.groupBy("group", "tile").applyInArrow(
            find_edges, "left long, right long"
        )

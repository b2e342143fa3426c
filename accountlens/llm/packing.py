"""Pack documents into fixed-length training sequences that each follow a target source mixture.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In each round, a queue
is credited with its quantum (its share of one sequence) and emits as many whole tokens as its credit allows. The
fractional remainder is its deficit, which carries over to the next round. The output stream is split into
sequences, and only the last one can be partially filled.

After ``c`` rounds, a queue has emitted ``floor(c * quantum)`` tokens, capped at its total. Any task can compute the
deficits at any point from this formula, so they carry across sequences and partitions without coordination between
tasks, and the result matches a single sequential pass over all queues.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from accountlens.llm.frames import uniform
from accountlens.llm.ragged import (
    to_binary_array,
    to_byte_buffers,
    chunk_batches,
    lengths_to_offsets,
    concat_ranges,
)
from accountlens.llm.tokenization import ID_FORMAT, Vocabulary
from accountlens.session import get_parallelism
from accountlens.workspace import materialize

SEQUENCE_LENGTH = 2048

_ENCODED_SCHEMA = (
    "doc_id long, source string, part int, doc_tokens long, ahead long, ids binary"
)
_PIECES_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"
# Credit granularity in tokens. A power of two, so it is exactly representable in floating point.
_CREDIT_UNIT = 2.0**-20


@dataclass(frozen=True)
class RoundRobinScheduler:
    """Deficit round-robin scheduler defined by per-queue ``quanta`` and token ``totals``."""

    quanta: np.ndarray
    totals: np.ndarray

    @classmethod
    def for_shares(
        cls, shares: np.ndarray, totals: np.ndarray, window: int
    ) -> RoundRobinScheduler:
        """Create a scheduler where each queue's quantum is its share of ``window``, with a minimum of one token."""
        return cls(
            np.maximum(np.ceil(shares * window / _CREDIT_UNIT) * _CREDIT_UNIT, 1.0),
            totals,
        )

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after the given number of rounds."""
        return np.minimum(
            (rounds * self.quanta[queue]).astype(np.int64), self.totals[queue]
        )

    def turn_start(self, queue: np.ndarray, round_idx: np.ndarray) -> np.ndarray:
        """Return the output stream offset at which a queue's turn starts in the given round."""
        queue_ids = range(len(self.quanta))
        starts = np.empty(len(queue), np.int64)
        rounds, inverse = np.unique(round_idx, return_inverse=True)
        position = sum(self.sent(queue_id, rounds) for queue_id in queue_ids)
        order = np.argsort(queue, kind="stable")
        for queue_id, indices in zip(
            queue_ids, np.split(order, np.searchsorted(queue[order], queue_ids[1:]))
        ):
            starts[indices] = position[inverse[indices]]
            position += self.sent(queue_id, rounds + 1) - self.sent(queue_id, rounds)
        return starts

    def serve(
        self, queue: np.ndarray, queue_offsets: np.ndarray, doc_tokens: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split documents into the spans emitted in each round, given their token offsets within their queues.

        Returns the document index, output offset and length of each span, in document token order.
        """
        first_round = np.maximum(
            (queue_offsets / self.quanta[queue]).astype(np.int64) - 1, 0
        )
        num_rounds = (
            ((queue_offsets + doc_tokens) / self.quanta[queue]).astype(np.int64)
            + 2
            - first_round
        )
        doc_idx = np.repeat(np.arange(len(queue)), num_rounds)
        round_idx = concat_ranges(first_round, num_rounds)
        queue = queue[doc_idx]
        sent = self.sent(queue, round_idx)
        start = np.maximum(sent, queue_offsets[doc_idx])
        length = (
            np.minimum(
                self.sent(queue, round_idx + 1), (queue_offsets + doc_tokens)[doc_idx]
            )
            - start
        )
        mask = length > 0
        return (
            doc_idx[mask],
            self.turn_start(queue[mask], round_idx[mask]) + (start - sent)[mask],
            length[mask],
        )


def pack_mixture(
    documents: DataFrame,
    vocabulary: Vocabulary,
    mixture: Mapping[str, float] | None = None,
    window: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    max_queues: int | None = None,
) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a sequence of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, ``start`` (within the document), ``length``,
    ``sequence_id``, ``offset`` (within the sequence) and ``ids`` (little-endian unsigned 32-bit integers).

    ``mixture`` maps sources to target shares. Unlisted sources use a shared queue that gets the remaining share. No
    token is dropped or duplicated: once a queue is exhausted, the others fill the sequences proportionally. Without
    a mixture, each queue's target is its share of the corpus tokens, so all queues finish together, and each source
    that averages at least one token per sequence gets a dedicated queue. Smaller sources cannot appear in every
    sequence, so they use the shared queue with their combined share. In this mode, ``max_queues`` optionally limits
    dedicated queues to the top sources by token count.

    Documents are queued in id hash order, regardless of partitioning. Null or empty text is encoded as just the end
    token, and null sources use the shared queue. Duplicate rows and null ids are packed normally, empty input
    produces no pieces, and extra columns are ignored.
    """
    input_df = documents.select(
        col(id_column).cast("long"),
        col(source_column).cast("string"),
        col(text_column).cast("string"),
    ).toDF("doc_id", "source", "text")
    if mixture is not None and (
        min(mixture.values(), default=1) <= 0 or sum(mixture.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "The shares of a mixture must be positive and add up to at most 1."
        )

    encoded_df = materialize(
        _encode_documents(input_df, vocabulary), compression="zstd"
    )
    sources = sorted(
        _select_major_sources(encoded_df, window)[:max_queues]
        if mixture is None
        else mixture
    )
    queued_df = _assign_queues(encoded_df, sources)
    # One row per partition and queue, so the size is bounded by configuration rather than data volume.
    token_counts_df = materialize(
        queued_df.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("tokens"))
    )
    partition_offset = F.sum("tokens").over(
        Window.partitionBy("queue").orderBy("part")
    ) - col("tokens")
    offsets_df = broadcast(
        token_counts_df.select("queue", "part", partition_offset.alias("carried"))
    )

    tokens_by_queue = dict(token_counts_df.groupBy("queue").sum("tokens").collect())
    totals = np.array(
        [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    )
    if mixture is None:
        shares = totals / max(totals.sum(), 1)
    else:
        shares = np.array(
            [1 - sum(mixture.values()), *(mixture[source] for source in sources)]
        )
    scheduler = RoundRobinScheduler.for_shares(shares, totals, window)
    storage_format = vocabulary.storage_format

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "ids"):
            yield _split_into_pieces(chunk, scheduler, window, storage_format)

    joined_df = queued_df.join(offsets_df, ["queue", "part"]).withColumn(
        "ahead", col("ahead") + col("carried")
    )
    return joined_df.mapInArrow(split_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, the piece ``offsets``, and ``ids`` padded to ``window``."""
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(np.array(pad_id, ID_FORMAT).tobytes())
    padded = call_function("rpad", ids, lit(window * ID_FORMAT.itemsize), padding)
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document and compute its token offset (``ahead``) within its source and partition."""
    num_parts = get_parallelism(documents.sparkSession)
    encoder = vocabulary.encoder_per_worker(documents.sparkSession)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_by_source = Counter()
        for chunk in chunk_batches(batches, "text"):
            ids, offsets = encoder().encode(chunk["text"])
            lengths, starts = np.diff(offsets), []
            for source, length in zip(chunk["source"].to_pylist(), lengths.tolist()):
                starts.append(tokens_by_source[source])
                tokens_by_source[source] += length
            keys = {name: chunk[name] for name in ("doc_id", "source", "part")}
            yield pa.record_batch(
                {
                    **keys,
                    "doc_tokens": lengths,
                    "ahead": starts,
                    "ids": to_binary_array(ids, offsets),
                }
            )

    return (
        documents.withColumn("part", (uniform("doc_id") * num_parts).cast("int"))
        .repartitionById(num_parts, "part")
        .sortWithinPartitions(uniform("doc_id"), "doc_id", "source", "text")
        .mapInArrow(encode_partition, _ENCODED_SCHEMA)
    )


def _select_major_sources(encoded_df: DataFrame, window: int) -> list[str]:
    """Return the sources averaging at least one token per sequence, largest first. At most ``window`` qualify."""
    corpus_tokens = encoded_df.agg(F.sum("doc_tokens")).first()[0] or 0
    token_counts_df = (
        encoded_df.dropna(subset="source")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    major_sources = token_counts_df.filter(
        col("tokens") * window >= corpus_tokens
    ).collect()
    return [
        row.source
        for row in sorted(major_sources, key=lambda row: (-row.tokens, row.source))
    ]


def _assign_queues(encoded_df: DataFrame, sources: list[str]) -> DataFrame:
    """Add a ``queue`` column. The ``ahead`` offsets only need recomputing for the shared queue (queue 0)."""
    ids = pa.array(range(1, len(sources) + 1), pa.int32())
    lookup_df = encoded_df.sparkSession.createDataFrame(
        pa.table({"source": pa.array(sources, pa.utf8()), "queue": ids})
    )
    partition_window = Window.partitionBy("part").orderBy(
        uniform("doc_id"), "doc_id", "source", "ahead"
    )
    queue_columns = {
        "queue": lit(0),
        "ahead": F.sum("doc_tokens").over(partition_window) - col("doc_tokens"),
    }
    shared_df = encoded_df.filter(
        col("source").isNull() | ~col("source").isin(sources)
    ).withColumns(queue_columns)
    return encoded_df.join(broadcast(lookup_df), "source").unionByName(shared_df)


def _split_into_pieces(
    batch: pa.RecordBatch,
    scheduler: RoundRobinScheduler,
    window: int,
    storage_format: np.dtype,
) -> pa.RecordBatch:
    queue, queue_offsets, doc_tokens = (
        batch[name].to_numpy() for name in ("queue", "ahead", "doc_tokens")
    )
    doc_idx, start, length = scheduler.serve(queue, queue_offsets, doc_tokens)

    # Merge contiguous spans of the same document, which occur when only one queue has tokens left.
    is_contiguous = (doc_idx[1:] == doc_idx[:-1]) & (start[1:] == (start + length)[:-1])
    run_starts = np.flatnonzero(np.concatenate([[True], ~is_contiguous]))
    doc_idx, start, end = (
        doc_idx[run_starts],
        start[run_starts],
        start[run_starts] + np.add.reduceat(length, run_starts),
    )

    num_sequences = (end - 1) // window - start // window + 1
    sequence_ids = concat_ranges(start // window, num_sequences)
    doc_idx, start, end = (
        np.repeat(column, num_sequences) for column in (doc_idx, start, end)
    )
    start, end = np.maximum(start, sequence_ids * window), np.minimum(
        end, (sequence_ids + 1) * window
    )

    offsets = lengths_to_offsets(end - start)
    ids = to_byte_buffers(batch["ids"])[0].view(storage_format).astype(ID_FORMAT)
    return pa.record_batch(
        {
            **{
                name: batch[name].take(doc_idx)
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": offsets[:-1] - lengths_to_offsets(doc_tokens)[doc_idx],
            "length": end - start,
            "sequence_id": sequence_ids,
            "offset": start - sequence_ids * window,
            "ids": to_binary_array(ids, offsets),
        }
    )

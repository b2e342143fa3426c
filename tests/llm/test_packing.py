from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Row

from accountlens.llm import queries
from accountlens.llm.packing import (
    RoundRobinScheduler,
    assemble_sequences,
    pack_mixture,
)
from accountlens.llm.ragged import concat_ranges
from tests.helpers import make_df, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    encode_with_reference_tokenizer,
    generate_prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
BYTE_BPE = "byte_bpe_50k.json"


def assert_windows_are_full(pieces: list[Row], window_size: int) -> None:
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window_size)
        assert 0 < piece.length <= window_size - piece.offset
        position += piece.length


def test_closed_form_schedule_matches_deficit_round_robin():
    rng = random.Random(1)
    queues = [[rng.randint(1, 60) for _ in range(size)] for size in (30, 0, 5, 12, 3)]
    scheduler = RoundRobinScheduler.for_shares(
        np.array([0.37, 0.1, 0.41, 0.119, 0.001]), np.array(list(map(sum, queues))), 32
    )

    schedule = []
    deficits = np.zeros(len(queues))
    remaining = scheduler.totals.copy()
    while remaining.any():
        for queue, quantum in enumerate(scheduler.quanta):
            deficits[queue] += quantum
            num_tokens = min(int(deficits[queue]), remaining[queue])
            schedule += [queue] * num_tokens
            deficits[queue] -= num_tokens
            remaining[queue] -= num_tokens

    documents = [
        (queue, sum(sizes[:i]), size)
        for queue, sizes in enumerate(queues)
        for i, size in enumerate(sizes)
    ]
    _, starts, lengths = scheduler.serve(*np.array(documents).T)
    assert (
        concat_ranges(starts, lengths).tolist()
        == np.argsort(schedule, kind="stable").tolist()
    )


def test_windows_match_mixture_regardless_of_partitioning(spark):
    rng = random.Random(2)
    documents_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, "abcd"[doc_id % 4], generate_prose(rng, "xyz", rng.randint(1, 80)))
            for doc_id in range(200)
        ],
    )
    packing_args = queries.load_packing_vocabulary(), {"a": 0.5, "b": 0.3}, 64
    pieces = pack_mixture(documents_df, *packing_args).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert sorted(
            pack_mixture(documents_df.repartition(5), *packing_args).collect()
        ) == sorted(pieces)
    assert_windows_are_full(pieces, 64)

    token_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece.sequence_id][piece.source] += piece.length
    steady_state_windows = range(
        max(piece.sequence_id for piece in pieces if piece.source == "a") - 1
    )
    assert len(steady_state_windows) > 50
    assert all(
        abs(token_counts[i]["a"] - 32) <= 2 and abs(token_counts[i]["b"] - 19.2) <= 2
        for i in steady_state_windows
    )
    assert sum(token_counts[i]["b"] for i in steady_state_windows) == pytest.approx(
        19.2 * len(steady_state_windows), abs=2
    )


def test_distributes_sources_proportionally_across_windows(spark):
    rng = random.Random(3)
    document_specs = (
        [(f"site{i % 80}", 60) for i in range(240)]
        + [("book", 4_000)]
        + [(f"note{i}", 1) for i in range(60)]
    )
    documents_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, source_name, generate_prose(rng, "xyz", num_words))
            for doc_id, (source_name, num_words) in enumerate(document_specs)
        ],
    )
    pieces = pack_mixture(
        documents_df, queries.load_packing_vocabulary(), window=512
    ).collect()
    assert_windows_are_full(pieces, 512)

    token_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts["notes" if piece.source.startswith("note") else piece.source][
            piece.sequence_id
        ] += piece.length
    corpus_tokens = sum(piece.length for piece in pieces)
    assert len(token_counts) == 82
    for source, counts_by_window in token_counts.items():
        expected_per_window = 512 * counts_by_window.total() / corpus_tokens
        cumulative_tokens = np.cumsum(
            [counts_by_window[i] for i in range(corpus_tokens // 512)]
        )
        # A window boundary can fall before or after a source is scheduled, so allow one quantum of drift.
        assert (
            np.abs(
                cumulative_tokens
                - expected_per_window * np.arange(1, len(cumulative_tokens) + 1)
            ).max()
            <= expected_per_window + 1
        ), source


def test_preserves_all_tokens_of_edge_case_documents(spark):
    documents = [
        (doc_id, [None, "a", "b", "c"][doc_id % 4], text)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    documents += [(None, "a", "no id"), *[(50, "b", "again and again")] * 2]
    input_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, documents), "queue", "part", "ids", "offset"
    )
    packed_df = pack_mixture(
        input_df, queries.load_packing_vocabulary(), window=256, max_queues=2
    )
    pieces = packed_df.collect()
    assert_windows_are_full(pieces, 256)

    actual_tokens = [
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
    ]
    encoded = zip(
        documents,
        encode_with_reference_tokenizer(BYTE_BPE, [text for *_, text in documents], 1),
    )
    assert Counter(actual_tokens) == Counter(
        (row[0], len(ids), position, token)
        for row, ids in encoded
        for position, token in enumerate(ids)
    )

    stream = b"".join(
        piece.ids
        for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    )
    sequences = sorted(assemble_sequences(packed_df, pad_id=9, window=256).collect())
    assert b"".join(row.ids for row in sequences) == stream + b"\x09\0\0\0" * (
        -len(actual_tokens) % 256
    )


def test_handles_empty_input_and_rejects_invalid_shares(spark):
    empty_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert pack_mixture(empty_df, queries.load_packing_vocabulary()).isEmpty()
    with pytest.raises(ValueError, match="shares"):
        pack_mixture(empty_df, queries.load_packing_vocabulary(), {"a": 0.7, "b": 0.6})


def test_packed_pieces_query_matches_reference_tokenizer(spark, small_tables):
    documents = dict(
        queries.read_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    token_ids_by_doc = dict(
        zip(documents, encode_with_reference_tokenizer(BYTE_BPE, documents.values(), 1))
    )
    pieces = queries.packed_pieces(spark, small_tables).collect()
    assert_windows_are_full(pieces, 2048)
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
            )
        )

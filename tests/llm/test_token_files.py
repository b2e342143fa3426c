from __future__ import annotations

import io
import random
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from accountlens.llm import queries, tokenization
from accountlens.llm.seekable import DamagedFileError, FrameReader, FrameWriter
from accountlens.llm.token_files import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from accountlens.llm.tokenization import Encoder, Vocabulary, get_tokenizer_path
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    encode_with_reference_tokenizer,
    generate_fuzz_texts,
    make_documents_df,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"


def to_expected_records(documents: list[tuple]) -> list[tuple]:
    """Return the expected reader output for ``documents``, which must be in file order."""
    encoded = encode_with_reference_tokenizer(
        WORD_BPE, [text for _, text in documents], 2
    )
    documents_with_offsets = zip(
        documents, accumulate(map(len, encoded), initial=0), encoded
    )
    return [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in documents_with_offsets
    ]


def serialize_token_file(documents: list[list[int]]) -> bytes:
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink, np.dtype("<u4"), 3)
    for doc_id, ids in enumerate(documents):
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return sink.getvalue().to_pybytes()


def read_frames(content: bytes, *frame_indices: int) -> list[int]:
    return [
        int(token_id)
        for _, ids in FrameReader(pa.BufferReader(content), "file").read(
            np.array(frame_indices)
        )
        for token_id in ids
    ]


@pytest.mark.parametrize("wordwise", [True, False])
@pytest.mark.parametrize("file", [WORD_BPE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_across_cache_evictions(
    file, wordwise, monkeypatch
):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 500)
    encoder = Encoder(Vocabulary.load(get_tokenizer_path(file), 2, wordwise))
    rng = random.Random(1)
    for texts in (
        generate_fuzz_texts(rng, 1_000),
        EDGE_CASE_TEXTS,
        generate_fuzz_texts(rng, 1_000),
        [None],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == encode_with_reference_tokenizer(file, texts, 2)


def test_token_file_is_readable_by_standard_zstd_decoder():
    documents = [[1, 2, 3], [70_000], list(range(500))]
    stream = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(serialize_token_file(documents)), read_across_frames=True
    )
    assert np.frombuffer(stream.read(), "<u4").tolist() == list(chain(*documents))


def test_detects_corruption_and_reads_intact_frames():
    content = serialize_token_file([[0xAAAAAAAA], [0xBBCCDDEE], [7, 8]])
    # Deliberately corrupt one byte of the second document.
    corrupted = content.replace(b"\xee\xdd\xcc\xbb", b"\xee\xdd\xcc\xba")
    assert read_frames(corrupted, 0, 2) == [0xAAAAAAAA, 7, 8]
    with pytest.raises(DamagedFileError, match="frame 1 fails its checksum"):
        read_frames(corrupted, 1)
    for truncated in (content[:-1], content[1:], content[:3]):
        with pytest.raises(DamagedFileError):
            read_frames(truncated, 0)


def test_edge_case_documents_round_trip_via_full_scan_and_id_lookup(spark, tmp_path):
    documents = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, *generate_fuzz_texts(random.Random(2), 100)]),
    ]
    documents += [(200, "a"), (200, "b"), (200, "b")]
    input_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", documents[::-1]),
        "start",
        "ids",
        "file",
    )
    output_dir = str(tmp_path / "token files")
    write_token_files(
        input_df,
        output_dir,
        Vocabulary.load(get_tokenizer_path(WORD_BPE), 2),
        tokens_per_file=100,
    )
    assert read_manifest(spark, output_dir).count() > 8

    # Simulate an orphaned file left by a failed task.
    (tmp_path / "token files" / "tokens-lost.zst").write_bytes(b"half a file")
    expected = to_expected_records(documents)
    assert_same_rows(read_token_files(spark, output_dir).collect(), expected)
    lookup_ids_df = make_df(
        spark,
        "id int",
        [(doc_id,) for doc_id in (0, 4, 5, 5, 50, 200, 150, -1, 999, None)],
    )
    expected_subset = [row for row in expected if row[0] in (0, 4, 5, 50, 200)]
    assert_same_rows(
        read_token_files(spark, output_dir, lookup_ids_df).collect(), expected_subset
    )


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path / "tokens"),
        Vocabulary.load(get_tokenizer_path(WORD_BPE), 2),
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()


def test_stored_tokens_query_matches_reference_tokenizer(spark, small_tables):
    documents = sorted(
        queries.read_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in to_expected_records(documents)
    ]
    assert_same_rows(queries.stored_tokens(spark, small_tables).collect(), expected)

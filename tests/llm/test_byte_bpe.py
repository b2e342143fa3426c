from __future__ import annotations

import random
import sys
from hashlib import sha256

import pytest
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql.functions import array_join, lit, regexp_extract_all

from accountlens.llm import queries
from accountlens.llm.byte_bpe import SPLIT_PATTERN, decode, encode, load_ranks
from accountlens.llm.split_pattern import to_jvm_regex
from accountlens.llm.tokenization import get_tokenizer_path
from tests.helpers import assert_same_rows, get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_fuzz_texts,
    make_documents_df,
    with_conflicting_columns,
)

TINY_RANKS = {
    **{bytes([byte]): byte for byte in range(256)},
    b"bc": 256,
    b"ab": 257,
    b"aa": 258,
    b"abc": 259,
}


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_cases_and_full_vocabulary_match_tiktoken_and_round_trip(
    spark, ranks, library
):
    vocabulary_text = "\n".join(token.decode(errors="ignore") for token in ranks)
    recent_unicode_texts = [
        f"a{char}'s {char}1  {char}."
        for char in "\u0870\U00031350\U0001e4f0\U00010d4a\u0378"
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        *generate_fuzz_texts(random.Random(1), 1_000),
        vocabulary_text,
        *recent_unicode_texts,
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, texts), "ids", "_constant0", "word", "count"
    )
    actual = (
        encode(input_df, ranks)
        .select("doc_id", "ids", decode("ids", ranks), "_constant0")
        .collect()
    )
    non_null_texts = [text or "" for text in texts]
    expected = [
        (n, library.encode_ordinary(text), text.encode(), "mine")
        for n, text in enumerate(non_null_texts)
    ]
    assert sorted(map(tuple, actual)) == expected


@pytest.mark.parametrize("category", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_character_classes_match_tiktoken_for_all_code_points(spark, category):
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    matcher = tiktoken.Encoding(
        "test", pat_str=category, mergeable_ranks=TINY_RANKS, special_tokens={}
    )
    matches = array_join(regexp_extract_all("text", lit(to_jvm_regex(category)), 0), "")
    [actual] = make_documents_df(spark, [all_chars]).select(matches).first()
    assert not set(actual) ^ set(matcher.decode(matcher.encode_ordinary(all_chars)))


@pytest.mark.parametrize("table_bytes", [0, 1 << 20])
def test_merges_lowest_rank_first_with_or_without_lookup_table(spark, table_bytes):
    encoded = encode(
        make_documents_df(spark, ["abc", "abc", "aaaaa", "aab"]),
        TINY_RANKS,
        table_bytes=table_bytes,
    )
    assert dict(rows(encoded, "doc_id", "ids")) == {
        0: [259],
        1: [259],
        2: [258, 258, 97],
        3: [97, 257],
    }
    assert "_constant" not in get_physical_plan(
        encoded
    ) and "Python" not in get_physical_plan(encoded)


def test_handles_empty_input_and_rejects_unknown_token_ids(spark):
    assert encode(make_documents_df(spark, []), TINY_RANKS).collect() == []
    with pytest.raises(PySparkException, match="260 is no token id"):
        spark.range(1).select(decode(lit([97, 260]), TINY_RANKS)).collect()


def test_bpe_round_trip_query_matches_tiktoken(spark, small_tables, library):
    expected = []
    for row in queries.read_table(spark, small_tables, "documents").collect():
        ids = library.encode_ordinary(row.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row.text)
        )
        expected.append((row.doc_id, len(ids), *digests))
    report = queries.bpe_round_trip(spark, small_tables)
    assert len(get_physical_plan(report)) < 500_000
    assert_same_rows(report.collect(), expected)

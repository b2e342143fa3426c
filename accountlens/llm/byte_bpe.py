"""Byte-level BPE encoding and decoding using Spark's higher-order functions.

A word starts as one symbol per byte. ``aggregate`` then runs the merge loop: each step looks up all adjacent pairs
in a literal rank map and merges those with the lowest rank, until no pair has a rank. A symbol is a four-byte
character whose code point increases with its rank, so merging is a ``replace``, and a long run of one letter takes
a few steps instead of thousands.

Joining on every word would shuffle several times the size of the corpus. Instead, distinct words are counted, and
the most frequent that fit a fixed byte budget are encoded once and sent to every task as a lookup table. The other
words are encoded inline by the same merge loop. No text is shuffled, and the table size does not affect results.

Map lookups in Spark are linear scans, so both maps are bucketed by key hash into an array of very small maps.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    flatten,
    floor,
    format_string,
    from_json,
    get,
    length,
    lit,
    log2,
    map_from_entries,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from accountlens.llm.frames import let, unique_column_name
from accountlens.llm.split_pattern import to_jvm_regex
from accountlens.session import get_parallelism
from accountlens.workspace import materialize, materialize_step

# Pre-tokenization pattern that GPT-2-style tokenizers use to split text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = Mapping[bytes, int]

_FIRST_SYMBOL = 0x10000
_SYMBOL_BYTES = 4


def load_ranks(path: Path | str) -> Ranks:
    """Load a ``.tiktoken`` vocabulary. Each line holds a base64 token and its rank, which is also its token id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some single bytes have no rank."
        )
    return ranks


def encode(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
    table_bytes: int = 64 << 20,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, encoding each match of ``pattern`` independently.

    The ranks must come from BPE training, where a token ranks after its two parts. There are no special tokens.
    A null or empty text yields no ids, and every row is encoded regardless of its other columns. Letter and number
    classes follow Unicode 16, as in ``tiktoken``. ``table_bytes`` caps the size of the frequent-word lookup table.
    """
    text = coalesce(col(text_column).cast("string"), lit(""))
    words = regexp_extract_all(text, lit(to_jvm_regex(pattern)), 0)
    spark = documents.sparkSession
    merger = _BpeMerger(ranks)
    # In a single-row table, the literal is evaluated once and stays out of the many plan strings Spark retains.
    rank_map = spark.sql("VALUES (0)").select(merger.rank_map.alias("rules"))

    def encode_frequent_words() -> DataFrame:
        counts = materialize(
            documents.select(explode(words).alias("word")).groupBy("word").count()
        )
        return _with_token_ids(
            _select_frequent_words(counts, table_bytes),
            partial(merger.ids, col("word")),
            rank_map,
        )

    frequent_words = materialize_step(spark, encode_frequent_words)
    num_buckets = _bucket_count(frequent_words.count())

    def encode_text(rules: Column, lookup: Column) -> Column:
        ids = transform(
            words,
            lambda word: coalesce(
                _look_up(lookup, num_buckets, word), merger.ids(word, rules)
            ),
        )
        return flatten(ids)

    return _with_token_ids(
        documents,
        encode_text,
        rank_map,
        _build_bucketed_map(frequent_words, num_buckets),
    )


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode token ids to bytes. An empty array gives empty bytes, null gives null, and an unknown id is an error."""
    tokens = {rank: base64.b64encode(token).decode() for token, rank in ranks.items()}
    # Spark concatenates only strings in linear time, and casting between string and binary preserves the bytes.
    vocab = _large_literal(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], "array<binary>"
    ).cast("array<string>")

    def decode_token(table: Column, token_id: Column) -> Column:
        return coalesce(
            get(table, token_id),
            raise_error(format_string("%s is no token id.", token_id)),
        )

    decoded_tokens = let(
        vocab,
        lambda table: transform(ids, lambda token_id: decode_token(table, token_id)),
    )
    return array_join(decoded_tokens, "").cast("binary")


class _BpeMerger:
    """Applies BPE merges to one word. A rule is the merged symbol followed by its pair, so rules sort by rank."""

    def __init__(self, ranks: Ranks) -> None:
        def to_symbol(token: bytes) -> str:
            return chr(_FIRST_SYMBOL + ranks[token])

        def precedes(part: bytes, token: bytes) -> bool:
            return len(part) == 1 or ranks.get(part, ranks[token]) < ranks[token]

        merges = {
            to_symbol(token[:split_at]) + to_symbol(token[split_at:]): to_symbol(token)
            for token in ranks
            for split_at in range(1, len(token))
            if precedes(token[:split_at], token) and precedes(token[split_at:], token)
        }
        self._buckets = _bucket_count(2 * len(merges))
        rules: list[dict[str, str]] = [{} for _ in range(self._buckets)]
        for pair, merged in merges.items():
            rules[zlib.crc32(pair.encode()) % self._buckets][pair] = merged + pair
        self.rank_map = _large_literal(rules, "array<map<string, string>>").cast(
            "array<map<binary, string>>"
        )
        self._byte_symbols = "".join(to_symbol(bytes([byte])) for byte in range(256))

    def ids(self, word: Column, rules: Column) -> Column:
        characters = F.decode(word.cast("binary"), "ISO-8859-1")
        initial = self._state(
            translate(characters, "".join(map(chr, range(256))), self._byte_symbols),
            lit(False),
        )
        steps = array_repeat(lit(0), octet_length(word) - 1)
        merged = aggregate(steps, initial, lambda state, _: self._step(state, rules))
        return transform(
            split(merged["symbols"].cast("string"), ""),
            lambda char: F.ascii(char) - _FIRST_SYMBOL,
        )

    def _step(self, state: Column, rules: Column) -> Column:
        def apply_merge(rule: Column) -> Column:
            symbols = state["symbols"].cast("string")
            merged = replace(symbols, substring(rule, 2, 2), substring(rule, 1, 1))
            return self._state(coalesce(merged, symbols), rule.isNull())

        return when(state["done"], state).otherwise(
            let(self._lowest_rule(state["symbols"], rules), apply_merge)
        )

    def _lowest_rule(self, symbols: Column, rules: Column) -> Column:
        starts = sequence(lit(1), length(symbols), lit(_SYMBOL_BYTES))
        pairs = transform(
            starts, lambda start: substring(symbols, start, 2 * _SYMBOL_BYTES)
        )
        return array_min(
            transform(pairs, lambda pair: _look_up(rules, self._buckets, pair))
        )

    @staticmethod
    def _state(symbols: Column, done: Column) -> Column:
        return struct(symbols.cast("binary").alias("symbols"), done.alias("done"))


def _with_token_ids(
    df: DataFrame, encode_fn: Callable[..., Column], *constants: DataFrame
) -> DataFrame:
    """Add ``ids`` by calling ``encode_fn`` on the values of single-row tables. It may reference each only once.

    A scalar subquery cannot be written inside a lambda, but the optimizer inlines a column that is used only once.
    """
    columns = {
        unique_column_name(df, f"_constant{index}"): table.scalar()
        for index, table in enumerate(constants)
    }
    return (
        df.withColumns(columns)
        .withColumn("ids", encode_fn(*map(col, columns)))
        .drop(*columns)
    )


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer parses once."""
    return from_json(
        lit(json.dumps(value, ensure_ascii=False, separators=(",", ":"))), data_type
    )


def _bucket_count(num_entries: int) -> int:
    """Return the power-of-two bucket count that gives two to four entries per bucket."""
    return 1 << (num_entries // 4).bit_length()


def _bucket(num_buckets: int, key: Column) -> Column:
    return crc32(key.cast("binary")).bitwiseAND(num_buckets - 1)


def _look_up(maps: Column, num_buckets: int, key: Column) -> Column:
    return maps[_bucket(num_buckets, key)][key]


def _select_frequent_words(counts: DataFrame, table_bytes: int) -> DataFrame:
    """Select repeated words by descending frequency class, taking each class that still fits in ``table_bytes``."""
    # Worst case: every byte becomes a four-byte token id, plus per-entry overhead for headers and padding.
    size = 5 * octet_length("word") + 56
    repeated = counts.filter(col("count") > 1).withColumn(
        "class", floor(4 * log2("count"))
    )
    selected_classes = []
    for frequency_class, class_bytes in sorted(
        repeated.groupBy("class").agg(F.sum(size)).collect(), reverse=True
    ):
        if class_bytes <= table_bytes:
            selected_classes.append(frequency_class)
            table_bytes -= class_bytes
    words = repeated.filter(col("class").isin(selected_classes)).select("word")
    return words.repartition(get_parallelism(counts.sparkSession), "word")


def _build_bucketed_map(words: DataFrame, num_buckets: int) -> DataFrame:
    """Build a single-row DataFrame holding an array of ``num_buckets`` maps from word to token ids."""
    entries = words.groupBy(_bucket(num_buckets, col("word")).alias("id")).agg(
        collect_list(struct("word", "ids")).alias("entries")
    )
    sorted_buckets = sort_array(collect_list(struct("id", "entries")))
    maps = transform(sorted_buckets, lambda bucket: map_from_entries(bucket["entries"]))
    return (
        words.sparkSession.range(num_buckets)
        .join(entries, "id", "left")
        .agg(maps.alias("words"))
    )

"""Encode text as token ids inside Spark tasks, using a ``tokenizers`` tokenizer file."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from accountlens.llm.ragged import (
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
)

# Operators emit each text's token ids as one binary value with this dtype, so training code can map it directly.
ID_FORMAT = np.dtype("<u4")

_REMEMBERED_WORDS = 1_000_000
_WORD_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 4_096
# UTF-8 leading bytes that never start a whitespace character.
_IS_WORD_START = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder, name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document id. Serialized with each task, so executors need no local file.

    Set ``wordwise`` if the tokenizer never merges a word (including its leading space) with preceding text or
    trailing punctuation. This holds for byte-level and end-of-word BPE, and allows token ids to be cached per word.
    """

    definition: str = field(repr=False)
    end_id: int
    storage_format: np.dtype
    wordwise: bool = True

    @classmethod
    def load(cls, path: Path | str, end_id: int, wordwise: bool = True) -> Vocabulary:
        definition = Path(path).read_text(encoding="utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            definition,
            end_id,
            np.dtype("<u2") if max_token_id < 1 << 16 else ID_FORMAT,
            wordwise,
        )

    def encoder_per_worker(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Return a getter for a per-worker encoder, so tasks on the same worker reuse its word cache."""
        # Each worker caches its own copy of a broadcast value across tasks.
        encoder_cache = spark.sparkContext.broadcast([])

        def get_encoder() -> Encoder:
            if not encoder_cache.value:
                encoder_cache.value.append(Encoder(self))
            return encoder_cache.value[0]

        return get_encoder


class Encoder:
    """Encodes full texts using a bounded cache of token ids per word.

    The end-of-document id is the only special token added. Special token strings in the input are treated as plain text.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, vocabulary.storage_format)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Each text ends with ``end_id``; nulls count as empty."""
        data, byte_offsets = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._vocabulary.wordwise:
            separators = np.flatnonzero(data[:-1] < ord("0"))
            is_boundary[separators] = _IS_LETTER[data[separators - 1]] | (
                (data[separators] == ord(" ")) & _IS_WORD_START[data[separators + 1]]
            )
        is_boundary[byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._slots_of(words.dictionary)[words.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        offsets = lengths_to_offsets(lengths)[np.searchsorted(boundaries, byte_offsets)]
        ids = np.insert(
            self._ids[concat_ranges(starts, lengths)],
            offsets[1:],
            self._vocabulary.end_id,
        )
        return ids, offsets + np.arange(len(offsets))

    def _slots_of(self, unique_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and caching any misses."""
        if (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > _WORD_CACHE_BYTES
        ):
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self._words = self._words[: len(self._words) // 2]
            self._offsets = self._offsets[: len(self._words) + 1]
            self._ids = self._ids[: self._offsets[-1]]

        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(unique_words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        decoded_words = [
            word.decode("utf-8", "replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        ids, offsets = [self._ids], [self._offsets]
        for start in range(0, len(decoded_words), _WORDS_PER_CALL):
            batch = decoded_words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            ids.append(np.array(encoded.ids, self._ids.dtype))
            offsets.append(offsets[-1][-1] + np.cumsum(lengths))
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)

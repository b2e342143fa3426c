"""Executor-side helpers for building shingle sets and their parity sketches.

A parity sketch hashes each set element to a bucket and XORs it in. Elements common to two sets cancel out, and each
remaining element changes one bucket, so the Hamming distance between two sketches never exceeds the size of the sets'
symmetric difference. Similar sets have a small difference, which gives two filters with no false negatives:

- With 64-bit buckets (*segments*), similar sets match in at least one of any ``d + 1`` segments, where ``d`` is the
  maximum allowed difference (pigeonhole principle). Segments can therefore serve as join keys.
- With 1-bit buckets, a popcount prunes almost all dissimilar pairs before the exact comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

from accountlens.llm.ragged import run_offsets

# The lowest bits of a join key hold its size band.
BAND_BITS = 6

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEGMENTS_PER_DIFFERENCE = 1.5
_EXTRA_SEGMENTS = 16
_BITS_PER_ELEMENT = 8


class Sketcher:
    """Builds and compares word shingle sets. Sets are similar if their Jaccard similarity is at least ``threshold``.

    The threshold is stored as the exact fraction ``shared / union``.
    """

    def __init__(self, shingle_size: int, threshold: float) -> None:
        if shingle_size < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
            )
        self._words = shingle_size
        self.shared, self.union = (
            Fraction(str(threshold)).limit_denominator().as_integer_ratio()
        )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. Text shorter than the shingle size forms one shingle."""
        words = (text or b"").lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        num_shingles = max(len(words) - self._words + 1, 1)
        shingle_hashes = word_hashes[:num_shingles].copy()
        for offset in range(1, min(self._words, len(words))):
            shingle_hashes *= _MULTIPLIER
            shingle_hashes += word_hashes[offset : offset + num_shingles]
        shingle_hashes ^= shingle_hashes >> 32
        shingle_hashes.sort()
        return shingle_hashes[run_offsets(shingle_hashes)[:-1]]

    def join_keys(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield ``(keys, num_prunable)`` for each size band where this set could be the larger of a similar pair.

        Each band spans from one power of two to the next, and a pair is joined in the band of its smaller set. Two
        similar sets still share a key after each drops ``num_prunable`` keys, provided all sets prune in the same order.
        """
        size = len(shingles)
        if not size:
            return
        min_match_size = -(-size * self.shared // self.union)
        for band in range(min_match_size.bit_length(), size.bit_length() + 1):
            band_max_size = (1 << band) - 1
            num_segments = (
                math.ceil(_SEGMENTS_PER_DIFFERENCE * self._difference(band_max_size))
                + _EXTRA_SEGMENTS
            )
            segment_ids = ((shingles >> 32) * np.uint64(num_segments)) >> 32
            parities = np.bitwise_xor.reduceat(shingles, run_offsets(segment_ids)[:-1])
            num_prunable = (
                len(parities) - self._difference(min(size, band_max_size)) - 1
            )
            # Empty segments would match almost every set, so only use them when there are too few non-empty ones.
            if num_prunable < 0:
                parities = np.append(parities, np.uint64(0))
                num_prunable = 0
            yield ((parities << BAND_BITS) | np.uint64(band)).view(
                np.int64
            ), num_prunable

    def link(
        self, shingle_sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield enough index pairs of similar sets to produce the same connected components as all similar pairs.

        Sets with the same label are already connected and are not compared, so a cluster of near-duplicates needs
        one comparison per member.
        """
        _, labels, component_sizes = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        order = np.lexsort((labels, component_sizes[labels]))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        sketches = compute_bit_sketches(shingle_sets)
        for num_visited, i in enumerate(order.tolist(), start=1):
            candidates = order[num_visited:][labels[order[num_visited:]] != labels[i]]
            if not len(candidates):
                return
            max_distances = (
                (sizes[candidates] + sizes[i])
                * (self.union - self.shared)
                // (self.union + self.shared)
            )
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                axis=1, dtype=np.int64
            )
            for j in candidates[distances <= max_distances].tolist():
                if labels[j] != labels[i] and self.are_similar(
                    shingle_sets[i], shingle_sets[j]
                ):
                    labels[labels == labels[j]] = labels[i]
                    yield i, j

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([left, right]))
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return (
            intersection_size * self.union
            >= (len(merged) - intersection_size) * self.shared
        )

    def _difference(self, smaller_size: int) -> int:
        """Return the maximum symmetric difference size of two similar sets, given the size of the smaller one."""
        return smaller_size * (self.union - self.shared) // self.shared


def compute_bit_sketches(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one parity sketch per set, as a row of 64-bit words in which each element flips one bit."""
    sizes = [len(shingles) for shingles in shingle_sets]
    width = 4 + _BITS_PER_ELEMENT * max(sizes) // 64
    hashes = np.concatenate(shingle_sets)
    word_idx = np.repeat(np.arange(len(shingle_sets)) * width, sizes) + (
        (hashes >> 6) % np.uint64(width)
    ).astype(np.int64)
    sketches = np.zeros(len(shingle_sets) * width, np.uint64)
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (hashes & np.uint64(63)))
    return sketches.reshape(len(shingle_sets), width)

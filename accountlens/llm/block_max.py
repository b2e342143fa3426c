"""Exact nearest neighbours among sparse vectors with positive weights, for use inside tasks.

After Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Every posting list is cut at
the same block boundaries and keeps its largest weight in each block. Those maxima bound what any vector of a block
can score, so blocks are opened best first and the rest are skipped once they cannot reach the k-th best.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from accountlens.llm.ragged import run_offsets, concat_ranges

# Ascending term numbers, and their weights.
SparseVector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """An inverted index of non-empty ``vectors`` over terms numbered below ``term_count``."""

    def __init__(
        self, vectors: Sequence[SparseVector], term_count: int, block_size: int = 64
    ) -> None:
        terms = np.concatenate(
            [np.empty(0, np.int64), *(terms for terms, _ in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(weights for _, weights in vectors)])
        # Vectors with the same rarest term share blocks, which keeps the bounds of all other blocks low.
        frequencies = np.bincount(terms, minlength=term_count)
        self._rows = np.argsort(
            [own[frequencies[own].argmin()] for own, _ in vectors], kind="stable"
        )
        self._first_rows = np.minimum.reduceat(
            self._rows, np.arange(0, len(vectors), block_size)
        )
        places = np.repeat(np.argsort(self._rows), [len(own) for own, _ in vectors])

        order = np.lexsort((places, terms))
        terms, self._places, self._weights = terms[order], places[order], weights[order]
        # A segment is the part of one posting list that lies in one block.
        self._segments = run_offsets(
            terms * len(self._first_rows) + self._places // block_size
        )
        self._blocks = self._places[self._segments[:-1]] // block_size
        self._maxima = np.maximum.reduceat(self._weights, self._segments[:-1])
        self._term_segments = np.searchsorted(
            terms[self._segments[:-1]], np.arange(term_count + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` vectors with the highest positive inner product, ties to the earlier."""
        terms, weights = query
        counts = self._term_segments[terms + 1] - self._term_segments[terms]
        segments = concat_ranges(self._term_segments[terms], counts)
        factors = np.repeat(weights, counts)
        blocks = self._blocks[segments]
        bounds = np.bincount(
            blocks, factors * self._maxima[segments], len(self._first_rows)
        )
        waiting = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        step = 8
        while len(waiting):
            is_open = np.zeros(len(bounds), bool)
            is_open[waiting[:step]] = True
            found, sums = self._score(
                segments[is_open[blocks]], factors[is_open[blocks]]
            )
            rows = np.concatenate([rows, found])
            scores = np.concatenate([scores, sums])
            best = np.lexsort((rows, -scores))[:k]
            rows = rows[best]
            scores = scores[best]
            waiting = waiting[step:]
            step = 4 * step
            if len(rows) == k:
                wins_tie = (bounds[waiting] == scores[-1]) & (
                    self._first_rows[waiting] < rows[-1]
                )
                waiting = waiting[(bounds[waiting] > scores[-1]) | wins_tie]
        return rows, scores

    def _score(
        self, segments: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._segments[segments + 1] - self._segments[segments]
        postings = concat_ranges(self._segments[segments], lengths)
        sums = np.bincount(
            self._places[postings],
            np.repeat(factors, lengths) * self._weights[postings],
        )
        places = np.flatnonzero(sums > 0)
        return self._rows[places], sums[places]

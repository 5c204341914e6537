"""Prediction by partial matching (PPM), with escape method C and full exclusion (Moffat, 1990).

An *n-gram* is a byte plus its *context*, the preceding bytes, packed into an integer with the
predicted byte in the least significant position. Its *order* is the context length in bytes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.common.arrays import (
    find_sorted_indices,
    group_sums,
    counts_to_offsets,
)
from shelfcast.llm.common.batches import TextBatch

MAX_ORDER = 6


def ngram_mask(order: int) -> int:
    """Return the bitmask for an n-gram of the given order."""
    return 256 ** (order + 1) - 1


def byte_ngrams(batch: TextBatch, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte, left-padding texts with 0xFF (unused in UTF-8)."""
    size = len(batch.raw)
    ngrams = np.ndarray(size, ">i8", bytes(7) + batch.raw, strides=(1,)).astype(
        np.int64
    )
    for offset in range(order):
        ngrams[
            batch.bounds[:-1][np.diff(batch.bounds) > offset] + offset
        ] |= ~ngram_mask(offset)
    ngrams &= ngram_mask(order)
    return ngrams


@dataclass(frozen=True)
class _ContextLevel:
    """N-gram counts and per-context statistics for a single order.

    For each context, ``total`` is the number of bytes observed after it and ``distinct`` is the
    number of unique symbols among them. ``shorter`` is the combined count of those symbols in the
    next shorter context, where they are excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    shorter: np.ndarray


class ContextTree:
    """A static PPM model for one language, holding the next-byte counts of each context."""

    def __init__(
        self, counts_by_order: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        """Build the tree from the sorted n-grams and counts of each order, starting at 0.

        Every n-gram's lower-order suffixes must also be present.
        """
        self.levels: list[_ContextLevel] = []
        for order, (ngrams, counts) in enumerate(counts_by_order):
            contexts, distinct = np.unique(ngrams >> 8, return_counts=True)
            suffix_counts = counts
            if order:
                lower_level = self.levels[-1]
                suffix_counts = lower_level.counts[
                    find_sorted_indices(
                        lower_level.grams, ngrams & ngram_mask(order - 1)
                    )
                ]
            total, suffix_total = (
                group_sums(values, counts_to_offsets(distinct))
                for values in (counts, suffix_counts)
            )
            self.levels.append(
                _ContextLevel(ngrams, counts, contexts, total, distinct, suffix_total)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits to encode each n-gram's last byte, backing off from its longest known context."""
        probabilities = np.ones(len(ngrams))
        excluded_total, excluded_distinct = np.zeros((2, len(ngrams)), np.int64)
        pending = np.arange(len(ngrams))
        for order, level in reversed(list(enumerate(self.levels))):
            suffixes = ngrams[pending] & ngram_mask(order)
            context_idx = find_sorted_indices(level.contexts, suffixes >> 8)
            known = np.flatnonzero(context_idx >= 0)
            input_idx = pending[known]
            context_idx = context_idx[known]
            ngram_idx = find_sorted_indices(level.grams, suffixes[known])
            escape_count = level.distinct[context_idx]
            probabilities[input_idx] *= np.where(
                ngram_idx >= 0, level.counts[ngram_idx], escape_count
            ) / (level.total[context_idx] - excluded_total[input_idx] + escape_count)
            excluded_total[input_idx], excluded_distinct[input_idx] = (
                level.shorter[context_idx],
                escape_count,
            )
            pending = np.delete(pending, known[ngram_idx >= 0])
        probabilities[pending] /= 256 - excluded_distinct[pending]
        return -np.log2(probabilities)

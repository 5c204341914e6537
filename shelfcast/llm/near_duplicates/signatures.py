"""Compute shingle sets, SuperMinHash signatures (Ertl, 2017) and LSH band hashes."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from shelfcast.llm.common.arrays import (
    distinct_by_group,
    expand_group_indices,
    group_sums,
    mix64,
    sequence_hashes,
    window_hashes,
)
from shelfcast.llm.common.batches import (
    NON_WHITESPACE_BYTES,
    TextBatch,
    lists,
    records,
    make_text_udf,
)

# A signature value stores a random fraction in this many low bits, and a rank in the high bits.
FRACTION_BITS = 40

_ELEMENTS_PER_CHUNK = 1 << 16
_SKETCH_SCHEMA = (
    "n_shingles long, set_hash struct<low: long, high: long>, buckets array<long>"
)


@dataclass(frozen=True)
class Similarity:
    """Configuration for near-duplicate matching.

    Two texts match if the Jaccard similarity of their word shingles is at least ``threshold``.
    ``miss_chance`` bounds the false negative rate: the probability that a pair exactly at the
    threshold shares no LSH band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    signature_size: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.signature_size < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def band_size(self) -> int:
        """The largest band size that satisfies ``miss_chance``, to minimize false positives."""
        size = self.signature_size
        miss_rates = {
            n: (1 - self.threshold**n) ** (size // n) for n in range(1, size + 1)
        }
        return max(
            (n for n, rate in miss_rates.items() if rate <= self.miss_chance), default=1
        )

    @property
    def overlap_share(self) -> Fraction:
        """The minimum intersection size for a match, as a fraction of the two sets' summed sizes."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return threshold / (1 + threshold)


def shingle_set(text: Column, similarity: Similarity) -> Column:
    """Return the 64-bit hashes of the text's distinct shingles."""

    def compute_shingles(batch: TextBatch) -> pa.Array:
        return lists(*_shingle_sets(batch, similarity.shingle_words))

    return make_text_udf(compute_shingles, "array<long>", lower=True)(text)


def compute_sketch(text: Column, similarity: Similarity) -> Column:
    """Summarize the shingle set as ``n_shingles``, a 128-bit ``set_hash`` and LSH ``buckets``."""
    return make_text_udf(
        partial(_compute_sketch_batch, similarity), _SKETCH_SCHEMA, lower=True
    )(text)


def superminhash(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute a SuperMinHash signature of length ``size`` for each set of hashed elements.

    ``offsets`` holds the set boundaries, in the format returned by ``counts_to_offsets``.

    Each element generates its own permutation of the slots. Its candidate value for the slot at
    rank ``j`` is ``j`` plus a random fraction, and each slot keeps its minimum candidate. Because
    an element uses each rank only once, the slots are spread over more elements than in MinHash,
    which lowers the variance. A set exits early once all its slots are below the next rank.
    """
    signatures = np.full((len(offsets) - 1, size), size << FRACTION_BITS, np.int64)
    all_set_ids, _ = expand_group_indices(np.diff(offsets))
    slot_indices = np.arange(size, dtype=np.min_scalar_type(size))
    for chunk_start in range(0, len(elements), _ELEMENTS_PER_CHUNK):
        rng_state = elements[chunk_start : chunk_start + _ELEMENTS_PER_CHUNK]
        set_ids = all_set_ids[chunk_start : chunk_start + _ELEMENTS_PER_CHUNK]
        permutations = np.tile(slot_indices, len(rng_state))
        perm_offsets = np.arange(len(rng_state)) * size
        is_active = np.bincount(set_ids, minlength=len(signatures)) > 0
        for rank in range(size):
            rng_state = mix64(rng_state)
            random_bits = (rng_state >> np.uint64(1)).view(np.int64)
            swap_indices = (
                perm_offsets + rank + (random_bits >> FRACTION_BITS) % (size - rank)
            )
            slots = permutations[swap_indices]
            permutations[swap_indices] = permutations[perm_offsets + rank]
            candidates = (rank << FRACTION_BITS) | (
                random_bits & ((1 << FRACTION_BITS) - 1)
            )
            np.minimum.at(signatures.reshape(-1), set_ids * size + slots, candidates)

            is_active[is_active] = (
                signatures[is_active].max(axis=1) >> FRACTION_BITS > rank
            )
            active_indices = np.flatnonzero(is_active[set_ids])
            if not len(active_indices):
                break
            rng_state = rng_state[active_indices]
            set_ids = set_ids[active_indices]
            perm_offsets = perm_offsets[active_indices]
    return signatures


def _shingle_sets(
    batch: TextBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = batch.words(NON_WHITESPACE_BYTES)
    hashes = batch.hashes(words.start, words.end)
    shingles = window_hashes(hashes, shingle_words)
    is_valid = words.remaining() >= shingle_words
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    short_starts = words.bounds[short_texts]
    shingles[short_starts], is_valid[short_starts] = (
        sequence_hashes(hashes, short_starts, words.counts[short_texts]),
        True,
    )
    starts = np.flatnonzero(is_valid)
    return distinct_by_group(shingles[starts], np.searchsorted(starts, words.bounds))


def _compute_sketch_batch(similarity: Similarity, batch: TextBatch) -> pa.Array:
    shingles, offsets = _shingle_sets(batch, similarity.shingle_words)
    signatures = superminhash(shingles, offsets, similarity.signature_size).view(
        np.uint64
    )
    band_size = similarity.band_size
    num_bands = similarity.signature_size // band_size
    buckets = mix64(np.arange(num_bands))
    for row in range(band_size):
        buckets = mix64(
            buckets + signatures[:, row : num_bands * band_size : band_size]
        )
    low, high = (
        group_sums(values, offsets, np.uint64) for values in (shingles, mix64(shingles))
    )
    return records(
        n_shingles=np.diff(offsets),
        set_hash=records(low=low, high=high),
        buckets=lists(buckets.ravel(), np.arange(len(batch) + 1) * num_bands),
    )

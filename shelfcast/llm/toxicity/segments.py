"""Find all maximal scoring segments of a text in linear time (Ruzzo and Tompa, 1999)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from shelfcast.llm.common.arrays import group_sums, counts_to_offsets
from shelfcast.llm.common.batches import (
    NORMALIZED_WORD_BYTES,
    TextBatch,
    lists,
    records,
    make_text_udf,
)
from shelfcast.llm.toxicity.lexicon import LOG_ODDS_SCALE, Lexicon

_SCAN_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, log_odds: double>>"
)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, int]]:
    """Return the start, exclusive end and sum of each maximal scoring segment.

    These are the maximum-sum subarray and, recursively, the maximal segments on either side of it.
    """
    prefix_sums = counts_to_offsets(scores)
    positive_indices = np.flatnonzero(scores > 0)
    candidates = np.column_stack(
        [
            positive_indices,
            prefix_sums[positive_indices],
            prefix_sums[positive_indices + 1],
        ]
    )
    # Each entry holds the start, the end, the prefix sum at both, and the index of the nearest
    # earlier segment with a lower starting prefix sum.
    stack: list[tuple[int, int, int, int, int]] = []
    for start, start_sum, end_sum in candidates.tolist():
        end, prev_index = start + 1, len(stack) - 1
        while prev_index >= 0:
            prev_start, _, prev_start_sum, prev_end_sum, back_pointer = stack[
                prev_index
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                start, start_sum = prev_start, prev_start_sum
                del stack[prev_index:]
            prev_index = back_pointer
        stack.append((start, end, start_sum, end_sum, prev_index))
    return [
        (start, end, end_sum - start_sum) for start, end, start_sum, end_sum, _ in stack
    ]


def scan_segments(text: Column, lexicon: Lexicon) -> Column:
    """Return a struct of ``n_words`` and the maximal ``segments``, with zero-based word offsets."""
    return make_text_udf(partial(_scan, lexicon), _SCAN_SCHEMA, lower=True)(text)


def _scan(lexicon: Lexicon, batch: TextBatch) -> pa.Array:
    words = batch.words(NORMALIZED_WORD_BYTES)
    scores = lexicon.word_scores(batch, words)
    all_segments = []
    segment_counts = np.zeros(len(batch), np.int64)
    for doc_index in np.flatnonzero(group_sums(scores > 0, words.bounds)):
        segments = maximal_segments(
            scores[words.bounds[doc_index] : words.bounds[doc_index + 1]]
        )
        all_segments += segments
        segment_counts[doc_index] = len(segments)
    start, end, total = np.array(all_segments, np.int64).reshape(-1, 3).T
    segments = records(start=start, end=end, log_odds=total / LOG_ODDS_SCALE)
    return records(
        n_words=words.counts,
        segments=lists(segments, counts_to_offsets(segment_counts)),
    )

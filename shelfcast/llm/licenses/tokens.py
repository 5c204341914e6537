"""Tokenize texts and locate license names and template tokens.

Tokens are word bigrams, so matching is sensitive to word order.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from shelfcast.llm.common.arrays import find_sorted_indices, window_hashes
from shelfcast.llm.common.batches import (
    NORMALIZED_WORD_BYTES,
    TextBatch,
    WordSpans,
    lists,
    records,
    make_text_udf,
)

_TOKEN_WORDS = 2
_OCCURRENCES_SCHEMA = (
    "n_words long, names array<struct<position: long, name: long>>, "
    "tokens array<struct<position: long, token: long>>"
)


def word_hashes(text: str) -> np.ndarray:
    """Return the hash of each lowercased word in the text."""
    batch = TextBatch(pa.array([text]), lower=True)
    words = batch.words(NORMALIZED_WORD_BYTES)
    return batch.hashes(words.start, words.end)


def token_set(text: str) -> set[int]:
    """Return the distinct tokens in the text."""
    tokens = window_hashes(word_hashes(text), _TOKEN_WORDS)[: 1 - _TOKEN_WORDS]
    return set(tokens.view(np.int64).tolist())


def find_occurrences(
    text: Column, names: Sequence[str], vocabulary: set[int]
) -> Column:
    """Return a struct of ``n_words``, matched ``names`` (by index) and in-vocabulary ``tokens``."""
    sorted_vocabulary = np.array(sorted(vocabulary), np.int64)
    batch_fn = partial(
        _find_occurrences_batch,
        [word_hashes(name) for name in names],
        sorted_vocabulary,
    )
    return make_text_udf(batch_fn, _OCCURRENCES_SCHEMA, lower=True)(text)


def _find_occurrences_batch(
    names: Sequence[np.ndarray], vocabulary: np.ndarray, batch: TextBatch
) -> pa.Array:
    words = batch.words(NORMALIZED_WORD_BYTES)
    hashes = batch.hashes(words.start, words.end)
    remaining = words.remaining()
    tokens = window_hashes(hashes, _TOKEN_WORDS).view(np.int64)
    match_indices = np.flatnonzero(
        (find_sorted_indices(vocabulary, tokens) >= 0) & (remaining >= _TOKEN_WORDS)
    )

    is_name_start = np.zeros((len(hashes), len(names)), bool)
    for index, name in enumerate(names):
        starts = np.flatnonzero((hashes == name[0]) & (remaining >= len(name)))
        is_name_start[starts, index] = (
            hashes[starts[:, None] + np.arange(len(name))] == name
        ).all(1)
    starts, name_indices = np.nonzero(is_name_start)
    return records(
        n_words=words.counts,
        names=_group_by_text(words, starts, name=name_indices),
        tokens=_group_by_text(words, match_indices, token=tokens[match_indices]),
    )


def _group_by_text(
    words: WordSpans, word_indices: np.ndarray, **fields: np.ndarray
) -> pa.Array:
    occurrences = records(
        position=word_indices - words.bounds[words.text_of(word_indices)], **fields
    )
    return lists(occurrences, np.searchsorted(word_indices, words.bounds))

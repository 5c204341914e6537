"""Language-agnostic text statistics for quality filtering."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common.arrays import (
    distinct_by_group,
    find_sorted_indices,
    group_sums,
    mix64,
    window_hashes,
)
from shelfcast.llm.common.batches import (
    NON_WHITESPACE_BYTES,
    TextBatch,
    WordSpans,
    byte_class,
    records,
    make_text_udf,
)
from shelfcast.llm.common.frames import with_struct_fields

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

_REPEAT_WINDOW = 3
_LINE_FEED = byte_class("\n")
_SYMBOLS = byte_class("#*$%&|<>")
_CAPITALS = byte_class(string.ascii_uppercase)
_DIGITS = byte_class(string.digits)
_PUNCTUATION = byte_class(string.punctuation)
# Match the first byte of each code point in a word; 0x80 to 0xBF are UTF-8 continuation bytes.
_WORD_CHARACTERS = bytes(
    NON_WHITESPACE_BYTES[code] and not 0x80 <= code < 0xC0 for code in range(256)
)


def rule_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add ``COUNT_COLUMNS`` for each full text, and flag short or repetitive ones as ``base_failed``.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a word trigram that occurs at least twice.

    Rows are processed independently. Null text is treated as empty: all counts are 0 and it fails.
    """
    return_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    stats_df = with_struct_fields(
        docs, make_text_udf(_compute_text_statistics, return_schema)("text")
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    return stats_df.withColumn("base_failed", (n_words < min_words) | is_repetitive)


def _compute_text_statistics(batch: TextBatch) -> pa.Array:
    words = batch.words(NON_WHITESPACE_BYTES)
    return records(
        n_words=words.counts,
        word_chars=batch.count(_WORD_CHARACTERS),
        n_symbols=batch.count(_SYMBOLS),
        n_dup_lines=_count_repeated_lines(batch, words),
        n_repeat_words=_count_repeated_words(batch, words),
        n_capitals=batch.count(_CAPITALS),
        n_digits=batch.count(_DIGITS),
        n_punctuation=batch.count(_PUNCTUATION),
    )


def _count_repeated_lines(batch: TextBatch, words: WordSpans) -> np.ndarray:
    end = np.flatnonzero(batch.mask(_LINE_FEED))
    start = np.concatenate([[0], end + 1])[:-1]
    has_words = np.diff(np.searchsorted(words.start, end), prepend=0) > 0
    bounds = np.searchsorted(start[has_words], batch.bounds)
    _, distinct_bounds = distinct_by_group(
        batch.hashes(start[has_words], end[has_words]), bounds
    )
    return np.diff(bounds) - np.diff(distinct_bounds)


def _count_repeated_words(batch: TextBatch, words: WordSpans) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= _REPEAT_WINDOW)
    doc_salts = np.repeat(mix64(np.arange(len(batch))), words.counts)
    word_hashes = batch.hashes(words.start, words.end)
    window_keys = (window_hashes(word_hashes, _REPEAT_WINDOW) ^ doc_salts)[starts]
    sorted_keys = np.sort(window_keys)
    repeat_starts = starts[
        find_sorted_indices(
            sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], window_keys
        )
        >= 0
    ]
    is_repeated = np.zeros(len(words.start), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return group_sums(is_repeated, words.bounds)

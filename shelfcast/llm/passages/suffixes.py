"""Select the suffixes of a sparse suffix array and extend them in both directions.

A *window* is a sequence of consecutive words of the minimum passage length. A *head* is the word
n-gram starting at a given position, and a window's *minimizer* is the position whose head has the
lowest hash (Roberts et al., 2004). Identical windows have their minimizer at the same offset, and
adjacent windows usually share one. Indexing only the few suffixes that start at minimizers is
therefore enough to find all repeats.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.common.arrays import (
    expand_group_indices,
    sequence_hashes,
    window_hashes,
)
from shelfcast.llm.common.batches import (
    NON_WHITESPACE_BYTES,
    TextBatch,
    lists,
    records,
    iter_text_slices,
    make_text_udf,
)

_SUFFIXES_SCHEMA = (
    "array<struct<head: long, right: long, left: long, start: int, end: int>>"
)
_EXTENSIONS_SCHEMA = "array<struct<head: long, words: long, start: int, end: int>>"
_WINDOWS_PER_CHUNK = 1 << 14


@dataclass(frozen=True)
class WindowLengths:
    """The number of words in a window and in a head."""

    window: int
    head: int


def sparse_suffixes(text: Column, lengths: WindowLengths) -> Column:
    """Return the suffix at each minimizer of the text.

    The windows that share the minimizer span word offsets ``start`` to ``end`` (exclusive). That
    span is encoded as three fingerprints: the ``head``, and the words to its ``right`` and ``left``.
    """
    return make_text_udf(partial(_sparse_suffixes_batch, lengths), _SUFFIXES_SCHEMA)(
        text
    )


def suffix_extensions(text: Column, suffixes: Column, lengths: WindowLengths) -> Column:
    """Expand each suffix into all the windows that share its minimizer.

    Each extension holds the ``head``, a fingerprint of the window's ``words``, and the window's
    ``start`` and ``end``.
    """

    def extend_suffixes(texts: pa.Array, suffix_lists: pa.Array) -> pa.Array:
        results, offset = [], 0
        for chunk in iter_text_slices(texts):
            results.append(
                _suffix_extensions_batch(
                    lengths,
                    TextBatch(chunk),
                    suffix_lists[offset : offset + len(chunk)],
                )
            )
            offset += len(chunk)
        return pa.concat_arrays(results)

    return F.arrow_udf(extend_suffixes, _EXTENSIONS_SCHEMA)(text, suffixes)


def _sparse_suffixes_batch(lengths: WindowLengths, batch: TextBatch) -> pa.Array:
    words = batch.words(NON_WHITESPACE_BYTES)
    hashes = batch.hashes(words.start, words.end)
    head_hashes = window_hashes(hashes, lengths.head)
    window_starts = np.flatnonzero(words.remaining() >= lengths.window)
    minimizers = window_starts.copy()
    for chunk_start in range(0, len(window_starts), _WINDOWS_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _WINDOWS_PER_CHUNK)
        candidates = sliding_window_view(
            head_hashes, lengths.window - lengths.head + 1
        )[window_starts[chunk]]
        minimizers[chunk] += candidates.argmin(axis=1)

    first_windows = np.flatnonzero(np.diff(minimizers, prepend=-1))
    last_windows = np.flatnonzero(np.diff(minimizers, append=-1))
    head_start = minimizers[first_windows]
    start = window_starts[first_windows]
    end = window_starts[last_windows] + lengths.window
    text_start = words.bounds[words.text_of(head_start)]
    suffixes = records(
        head=head_hashes[head_start],
        right=sequence_hashes(
            hashes, head_start + lengths.head, end - head_start - lengths.head
        ),
        left=sequence_hashes(hashes, start, head_start - start),
        start=(start - text_start).astype(np.int32),
        end=(end - text_start).astype(np.int32),
    )
    return lists(suffixes, np.searchsorted(head_start, words.bounds))


def _suffix_extensions_batch(
    lengths: WindowLengths, batch: TextBatch, suffix_lists: pa.Array
) -> pa.Array:
    words = batch.words(NON_WHITESPACE_BYTES)
    suffixes = suffix_lists.flatten()
    head, start, end = (
        suffixes.field(name).to_numpy() for name in ("head", "start", "end")
    )
    suffix_indices, window_offsets = expand_group_indices(
        end - start - lengths.window + 1
    )
    text_indices = expand_group_indices(suffix_lists.value_lengths().to_numpy())[0][
        suffix_indices
    ]
    window_starts = (start[suffix_indices] + window_offsets).astype(np.int32)
    hashes = batch.hashes(words.start, words.end)
    window_sizes = np.full(len(window_starts), lengths.window)
    windows = records(
        head=head[suffix_indices],
        words=sequence_hashes(
            hashes, words.bounds[text_indices] + window_starts, window_sizes
        ),
        start=window_starts,
        end=window_starts + np.int32(lengths.window),
    )
    return lists(windows, np.searchsorted(text_indices, np.arange(len(batch) + 1)))

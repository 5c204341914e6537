"""Text batches stored as flat byte arrays, for vectorized processing without per-word loops."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common.arrays import (
    expand_group_indices,
    group_sums,
    mix64,
    counts_to_offsets,
)

SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def byte_class(characters: str, beyond_ascii: bool = False) -> bytes:
    """Build a lookup table mapping the given ASCII characters to 1 and other ASCII bytes to 0."""
    return bytes(
        chr(code) in characters if code < 128 else beyond_ascii for code in range(256)
    )


# Byte lookup tables for whitespace-delimited words and for words without ASCII punctuation.
NON_WHITESPACE_BYTES = bytes(chr(code) not in string.whitespace for code in range(256))
NORMALIZED_WORD_BYTES = byte_class(
    string.ascii_letters + string.digits, beyond_ascii=True
)


@dataclass(frozen=True)
class WordSpans:
    """Start and end byte offsets of a batch's words, with per-text word offsets in ``bounds``."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.start))


class TextBatch:
    """A UTF-8 buffer of concatenated, newline-terminated texts. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.bounds = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        buffer = terminated.buffers()[2][: self.bounds[-1]].to_pybytes()
        self.raw = buffer.lower() if lower else buffer

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def mask(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``byte_class`` table."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def count(self, lookup_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a ``byte_class`` table."""
        return group_sums(self.mask(lookup_table), self.bounds)

    def words(self, lookup_table: bytes) -> WordSpans:
        """Tokenize the batch into spans of consecutive bytes that match a ``byte_class`` table."""
        boundaries = np.flatnonzero(np.diff(self.mask(lookup_table), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return WordSpans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.raw), "<u8", self.raw + bytes(7), strides=(1,)
        )
        lengths = ends - starts
        hashes = mix64(
            (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + mix64(lengths)
        )
        long_spans = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_spans] - 1) // 8
        span_idx, chunk_idx = expand_group_indices(extra_chunk_counts)
        chunk_starts = starts[long_spans][span_idx] + 8 * (chunk_idx + 1)
        chunks = (
            uint64_view[chunk_starts]
            & _LOW_BYTE_MASKS[np.minimum(ends[long_spans][span_idx] - chunk_starts, 8)]
        )
        hashes[long_spans] += group_sums(
            mix64(chunks + mix64(~chunk_idx)),
            counts_to_offsets(extra_chunk_counts),
            np.uint64,
        )
        return hashes


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``size`` bytes to bound task memory, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    split_indices = (
        np.flatnonzero(np.diff(counts_to_offsets(lengths + 1)[:-1] // size)) + 1
    )
    for start, end in zip(
        [0, *split_indices], [*split_indices, len(texts)], strict=True
    ):
        yield texts[start:end]
    # Workers are reused across tasks and would otherwise hold freed buffers through later stages.
    pa.default_memory_pool().release_unused()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to twice ``SLICE_BYTES``, unless the session already sets a limit.

    With Spark's default, every running task holds several copies of a 64 MB batch off-heap.
    """
    spark.conf.set(
        _BATCH_BYTES_CONF_KEY,
        spark.conf.get(_BATCH_BYTES_CONF_KEY, str(2 * SLICE_BYTES)),
    )


def make_text_udf(
    batch_fn: Callable[[TextBatch], pa.Array], return_type: str, lower: bool = False
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that returns one value per text, optionally lowercasing A-Z first."""

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(TextBatch(text_slice, lower))
                for text_slice in iter_text_slices(texts)
            ]
        )

    # The UDF is deterministic, but this flag stops Spark from re-evaluating it in each filter.
    return F.arrow_udf(process_texts, return_type).asNondeterministic()


def records(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(
        [_to_arrow(v) for v in fields.values()], list(fields)
    )


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and group offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), _to_arrow(values))


def _to_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    if isinstance(values, pa.Array):
        return values
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)

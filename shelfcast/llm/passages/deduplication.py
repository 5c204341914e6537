"""Find long repeated passages and remove all but the first occurrence."""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common.expressions import WHITESPACE_PATTERN, WORD_PATTERN
from shelfcast.llm.common.frames import (
    KeyBloomFilter,
    join_document_attributes,
    document_key,
    with_text,
)
from shelfcast.llm.common.intervals import merge_intervals
from shelfcast.llm.passages.neighbours import compare_neighbours
from shelfcast.llm.passages.suffixes import (
    WindowLengths,
    suffix_extensions,
    sparse_suffixes,
)
from shelfcast.sources.sinks import (
    Materializer,
    scratch_tables,
    write_intermediate_table,
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, head_words: int | None = None
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words seen earlier in the corpus.

    Occurrences are ordered by document id (nulls first), then by position in the document. Text is
    tokenized on ASCII whitespace, and words are compared by fingerprint without normalization.

    Updates ``n_chars`` to match the new text and adds these columns:

    - ``repeated``: the ``start`` and exclusive ``end`` of each maximal repeated passage, as
      zero-based word offsets, including first occurrences.
    - ``removed``: the spans that were removed.
    - ``n_repeated_words`` and ``n_removed_words``: the corresponding word counts.

    ``head_words`` does not affect the result. Smaller values make the suffix array sparser, but
    let shorter repeats reach the extension step.

    No rows are dropped. Null texts and texts without repeats are unchanged and get empty arrays.
    Rows with the same id and text count as one document and get the same result.
    """
    lengths = WindowLengths(min_words, head_words or max(2 * min_words // 5, 1))
    if not 1 <= lengths.head <= lengths.window:
        raise ValueError("A head needs at least one word, and no more than a passage")

    def collect_spans(kind: str) -> Column:
        span = F.when(F.col("kind") == kind, F.struct("start", "end"))
        return F.sort_array(F.collect_list(span)).alias(kind)

    def count_words(spans: str) -> Column:
        return F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        )

    kinds = ["repeated", "removed"]
    with scratch_tables(docs.sparkSession, "suffix-array") as materialize:
        matches = _find_duplicate_spans(
            docs.select(document_key(), "text"), lengths, materialize
        )
        span_kinds = F.when(F.col("later"), F.lit(kinds)).otherwise(F.lit(kinds[:1]))
        tagged_spans = matches.repartition("doc").withColumn(
            "kind", F.explode(span_kinds)
        )
        passages = (
            merge_intervals(tagged_spans, "doc", "kind")
            .groupBy("doc")
            .agg(*map(collect_spans, kinds))
        )
        annotated = join_document_attributes(
            docs, write_intermediate_table(passages, "repeated-passages")
        )
    annotated = annotated.withColumns(
        {kind: F.coalesce(kind, F.array()) for kind in kinds}
    )
    with_counts = annotated.withColumns(
        {f"n_{kind}_words": count_words(kind) for kind in kinds}
    )
    affected_text = F.when(F.size("removed") > 0, F.col("text"))
    return with_text(
        with_counts,
        F.coalesce(
            F.arrow_udf(_remove_spans, "string")(affected_text, "removed"), "text"
        ),
    )


def _find_duplicate_spans(
    texts: DataFrame, lengths: WindowLengths, materialize: Materializer
) -> DataFrame:
    """Return spans covering all repeated windows, with ``later`` set on non-first occurrences.

    Inside a repeated passage, a suffix matches its neighbour across the full range of its windows,
    so one comparison resolves them all. Near passage boundaries the match is shorter, and the
    longest match may be with a non-adjacent suffix. When suffixes with the same head differ, each
    variant is therefore extended word by word and compared again.
    """
    suffixes = texts.select("doc", F.inline(sparse_suffixes(F.col("text"), lengths)))
    suffix_matches = compare_neighbours(
        suffixes, ["head", "right", "left"], materialize
    )

    unresolved_heads = materialize(
        suffix_matches.filter("before IN (1, 2)").select("head").distinct()
    )
    unresolved = materialize(
        suffix_matches.filter("before < 3")
        .join(unresolved_heads, "head", "left_semi")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("head", "start", "end")).alias("suffixes"))
    )
    with_texts = materialize(
        KeyBloomFilter(unresolved, "doc")
        .passing(texts)
        .distinct()
        .join(unresolved, "doc")
    )
    windows = with_texts.select(
        "doc", F.inline(suffix_extensions(F.col("text"), F.col("suffixes"), lengths))
    )
    window_matches = compare_neighbours(windows, ["head", "words"], materialize)
    return _select_full_matches(suffix_matches, 3).union(
        _select_full_matches(window_matches, 2)
    )


def _select_full_matches(matches: DataFrame, num_keys: int) -> DataFrame:
    matches_previous = F.col("before") == num_keys
    matches_next = F.col("after") == num_keys
    return matches.filter(matches_previous | matches_next).select(
        "doc", "start", "end", matches_previous.alias("later")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words in each text's spans, along with their trailing whitespace."""
    word_regex = re.compile(f"({WORD_PATTERN}{WHITESPACE_PATTERN}*)")

    def remove_from_text(text: str, text_spans: list[dict[str, int]]) -> str:
        parts = word_regex.split(text)
        for span in reversed(text_spans):
            del parts[2 * span["start"] + 1 : 2 * span["end"]]
        return "".join(parts)

    rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [text and remove_from_text(text, text_spans) for text, text_spans in rows],
        pa.string(),
    )

"""Annotate and redact PII in documents."""

import codecs
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.common.expressions import let
from shelfcast.llm.common.frames import (
    join_document_attributes,
    unique_column_name,
    with_text,
)
from shelfcast.llm.pii.bootstrap import bootstrap_pii_mentions
from shelfcast.llm.pii.mentions import DISCOVERED, SEED_KINDS, find_mentions
from shelfcast.sources.sinks import scratch_tables, write_intermediate_table

MIN_CONFIDENCE = 0.8


def find_personal_data(
    docs: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    max_iterations: int | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Add ``spans``, with the ``kind``, ``start``, ``end`` and ``confidence`` of each PII mention.

    The seeds are valid email addresses, IPv4 addresses, card numbers and international phone
    numbers. Other identifiers, with six or more characters and at least two digits or an at sign,
    have kind ``id``. They also act as seeds if they follow a label such as ``password:`` or appear
    in the ``value`` column of ``known``, and are discovered where they match a context pattern
    scoring at least ``min_confidence``. An identifier that is labelled or discovered in at least
    half of its distinct contexts is flagged in all of them. Bootstrapping runs until convergence,
    or for at most ``max_iterations`` if set.

    Offsets are in code points, with ``end`` exclusive. Spans are sorted by start, then by kind in
    the order listed above. Spans of different kinds can overlap.

    Texts are scanned in full. Null and empty texts have no spans. Duplicate rows get the same spans
    and count once as evidence. Ids may be null, and a null ``value`` matches nothing.
    """
    kinds = F.lit([*SEED_KINDS, DISCOVERED])
    span = F.struct(
        "kind", "start", "end", F.col("confidence").cast("double").alias("confidence")
    )
    sortable_span = F.struct(
        "start", F.array_position(kinds, F.col("kind")), span.alias("span")
    )
    sorted_spans = F.sort_array(F.collect_list(sortable_span))["span"].alias("spans")
    with _detect_spans(docs, known, min_confidence, max_iterations) as spans:
        annotated = join_document_attributes(
            docs,
            write_intermediate_table(
                spans.groupBy("doc").agg(sorted_spans), "personal-data"
            ),
        )
    return annotated.withColumn("spans", F.coalesce("spans", F.array()))


def redact_personal_data(
    docs: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    max_iterations: int | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Replace each span found by ``find_personal_data`` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest span, or the longest on a tie.
    All rows and columns are preserved, texts without PII are unchanged, and ``n_chars`` is updated
    to match the redacted text.
    """
    redactions_col = unique_column_name(docs, "cuts")
    span_window = Window.partitionBy("doc").orderBy("start", F.desc("end"), "kind")
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.when(F.col("start") >= F.col("resume"), F.struct("resume", "start", "kind"))
    redactions = F.struct(
        F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("end").alias("tail")
    )
    with _detect_spans(docs, known, min_confidence, max_iterations) as spans:
        spans_by_doc = spans.withColumn(
            "resume", F.coalesce(previous_max_end, F.lit(0))
        ).groupBy("doc")
        annotated = join_document_attributes(
            docs,
            write_intermediate_table(
                spans_by_doc.agg(redactions.alias(redactions_col)), "redactions"
            ),
        )
    redacted_text = F.when(F.isnull(redactions_col), F.col("text")).otherwise(
        _redact_spans(F.col("text"), F.col(redactions_col))
    )
    return with_text(annotated, redacted_text).drop(redactions_col)


@contextmanager
def _detect_spans(
    docs: DataFrame,
    known: DataFrame | None,
    min_confidence: float,
    max_iterations: int | None,
) -> Iterator[DataFrame]:
    """Yield a DataFrame with one row per PII span, valid only inside the ``with`` block."""
    with scratch_tables(docs.sparkSession, "identifiers") as materialize:
        mentions = materialize(find_mentions(docs))
        yield bootstrap_pii_mentions(
            mentions, known, materialize, min_confidence, max_iterations
        )


def _redact_spans(text: Column, redactions: Column) -> Column:
    """Replace each span with a placeholder for its kind.

    UTF-32 uses four bytes per code point, so segments can be sliced by byte offset without
    scanning from the start of the text.
    """

    def rebuild_text(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        segments = F.transform(
            redactions.gaps,
            lambda gap: F.format_string(
                "%s[%S]", slice_text(gap.resume, gap.start), gap.kind
            ),
        )
        return F.concat(
            F.array_join(segments, ""), slice_text(redactions.tail, F.length(text))
        )

    return let(F.encode(text, "UTF-32"), rebuild_text)

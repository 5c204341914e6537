"""Score documents from their segments using extreme-value statistics (Karlin and Altschul, 1993).

In ``n`` words of clean text, the number of segments scoring at least ``s`` is Poisson distributed
with mean ``K * n * exp(-decay * s)``, the segment's E-value. The maximum score therefore follows a
Gumbel distribution, and longer documents need higher-scoring passages to reach significance.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common.arrays import expand_group_indices, group_sums, mix64
from shelfcast.llm.common.batches import NORMALIZED_WORD_BYTES, TextBatch, make_text_udf
from shelfcast.llm.common.expressions import uniform_hash
from shelfcast.llm.common.frames import bounded_sample, unique_column_name
from shelfcast.llm.toxicity.lexicon import Lexicon, learn_lexicon
from shelfcast.llm.toxicity.segments import scan_segments
from shelfcast.operators.ranking import top_n_per_group
from shelfcast.sources.sinks import scratch_tables

_CALIBRATION_SHARE = 0.25
_TAIL_SEGMENTS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of word scores, with ``log(K)`` and ``decay`` calibrated on segments of clean text."""

    lexicon: Lexicon
    log_k: float
    decay: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_tokens: int = 100_000,
    prior_words: float = 5_000.0,
) -> ToxicityModel:
    """Fit a model on documents joined to ``labels`` by ``doc_id``, where ``toxic`` is 1 or 0 (clean).

    At most ``max_examples`` labelled documents are sampled by hash, then deduplicated by word
    sequence within each class. A quarter of the clean examples is held out of the lexicon to
    calibrate the null distribution of scores. Null labels and ids are ignored, and a document with
    conflicting labels is treated as toxic. Without examples of both classes, the model detects
    nothing.
    """
    doc_labels_df = (
        labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")).dropna()
    )
    sampled_labels_df = F.broadcast(
        bounded_sample(doc_labels_df, max_examples, "doc_id")
    )
    labelled_df = (
        docs.select("doc_id", "text")
        .join(sampled_labels_df, "doc_id")
        .withColumn(
            "wording", make_text_udf(_text_fingerprints, "long", lower=True)("text")
        )
    )
    with scratch_tables(docs.sparkSession, "toxicity-examples") as materialize:
        examples = materialize(
            top_n_per_group(
                labelled_df, ["wording", "toxic"], ["doc_id", "text"], 1, "rank"
            )
        )
        is_calibration = ~F.col("toxic") & (
            uniform_hash("wording") < _CALIBRATION_SHARE
        )
        lexicon = learn_lexicon(
            examples.filter(~is_calibration), materialize, prior_words, max_tokens
        )
        return _calibrate(lexicon, examples.filter(is_calibration))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    significance: float = 0.005,
    max_e_value: float = 0.1,
) -> DataFrame:
    """Add the significant ``passages``, ``p_value`` and ``score`` of each full text.

    Each passage has zero-based word offsets ``start`` and ``end`` (exclusive), its ``log_odds`` and
    its ``log_e_value``. Passages are kept if their E-value is at most ``max_e_value``, which must be
    below 1. The p-value is the probability of passages scoring at least as high in clean text of the
    same length. The score ranges from 0 to 1 and is 0.5 when the p-value equals ``significance``.

    Rows are scored independently. Texts with no passage, including null or empty, have p-value 1.
    """
    scan_name = unique_column_name(docs, "scan")
    scan = F.col(scan_name)

    def with_e_value(segment: Column) -> Column:
        log_e = model.log_k + F.log(scan.n_words) - model.decay * segment.log_odds
        return segment.withField("log_e_value", log_e)

    passages = F.filter(
        F.transform(scan.segments, with_e_value),
        lambda p: p.log_e_value <= math.log(max_e_value),
    )
    return (
        docs.withColumn(scan_name, scan_segments(F.col("text"), model.lexicon))
        .withColumn("passages", passages)
        .withColumn("p_value", _joint_p_value(F.col("passages.log_e_value")))
        .withColumn("score", significance / (significance + F.col("p_value")))
        .drop(scan_name)
    )


def _joint_p_value(log_e_values: Column) -> Column:
    """Return the minimum joint p-value of the top ``r`` passages over all ``r``.

    If their negated log E-values sum to ``t``, it is about ``exp(-t) t**(r-1) / (r! (r-1)!)``.
    """

    def make_state(
        count: Column, total: Column, log_denominator: Column, min_log_p: Column
    ) -> Column:
        return F.struct(
            count.alias("r"),
            total.alias("t"),
            log_denominator.alias("ways"),
            min_log_p.alias("best"),
        )

    def add_passage(acc: Column, log_e: Column) -> Column:
        count, total = acc.r + 1, acc.t - log_e
        log_denominator = acc.ways + F.log(count * F.greatest(acc.r, F.lit(1.0)))
        log_p = acc.r * F.log(total) - total - log_denominator
        return make_state(count, total, log_denominator, F.least(acc.best, log_p))

    initial_state = make_state(*[F.lit(0.0)] * 4)
    return F.aggregate(
        F.sort_array(log_e_values),
        initial_state,
        add_passage,
        lambda acc: F.exp(acc.best),
    )


def _calibrate(lexicon: Lexicon, clean_df: DataFrame) -> ToxicityModel:
    """Fit an exponential tail to the top segment scores of clean text using peaks over threshold.

    One pseudo-observation with decay 1, that of ideal log-odds, keeps the fit defined without data.
    """
    peaks_df = clean_df.select(
        scan_segments(F.col("text"), lexicon).alias("scan")
    ).select("scan.n_words", F.array_max("scan.segments.log_odds").alias("peak"))
    top_peaks = F.slice(
        F.sort_array(F.collect_list("peak"), asc=False), 1, _TAIL_SEGMENTS + 1
    )
    total_words, peaks = peaks_df.agg(F.zeroifnull(F.sum("n_words")), top_peaks).first()
    *tail, threshold = peaks or [0.0]
    decay = (len(tail) + 1) / (sum(tail) - threshold * len(tail) + 1)
    return ToxicityModel(
        lexicon,
        math.log((len(tail) + 1) / (total_words + 1)) + decay * threshold,
        decay,
    )


def _text_fingerprints(batch: TextBatch) -> pa.Array:
    """Hash each text's words and their positions into a fingerprint for deduplication."""
    words = batch.words(NORMALIZED_WORD_BYTES)
    positional_hashes = mix64(
        batch.hashes(words.start, words.end)
        + mix64(expand_group_indices(words.counts)[1])
    )
    return pa.array(
        group_sums(positional_hashes, words.bounds, np.uint64).view(np.int64)
    )

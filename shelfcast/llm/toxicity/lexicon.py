"""Log-odds ratios of words in toxic versus clean documents.

Ratios are smoothed with an informative Dirichlet prior (Monroe, Colaresi and Quinn, 2008): both
classes get the same pseudo-counts, proportional to each word's frequency across all examples.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common.arrays import expand_group_indices, find_sorted_indices, mix64
from shelfcast.llm.common.batches import (
    NORMALIZED_WORD_BYTES,
    TextBatch,
    WordSpans,
    lists,
    make_text_udf,
)
from shelfcast.sources.sinks import Materializer

# Scores are fixed-point integers with this many units per nat, so sums are exact in any order.
LOG_ODDS_SCALE = 1000
STEM_BYTES = 6

_MIN_LOG_ODDS = 1.5


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes and scores of discriminative words and stems, plus a default background score."""

    tokens: np.ndarray
    scores: np.ndarray
    background: int

    def word_scores(self, batch: TextBatch, words: WordSpans) -> np.ndarray:
        """Look up each word's score, falling back to its stem and then to the background score."""
        word_idx, stem_idx = (
            find_sorted_indices(self.tokens, tokens)
            for tokens in _hash_words_and_stems(batch, words)
        )
        return np.append(self.scores, self.background)[
            np.where(word_idx >= 0, word_idx, stem_idx)
        ]


def learn_lexicon(
    examples: DataFrame, materialize: Materializer, prior_words: float, max_tokens: int
) -> Lexicon:
    """Build a lexicon of discriminative words and stems from examples with ``text`` and ``toxic``.

    A token qualifies if its absolute log-odds ratio is large and its class counts differ so much
    that no token in the vocabulary is expected to do so by chance. The top ``max_tokens`` qualifying
    tokens by log-likelihood ratio are kept.
    """
    distinct_tokens_udf = make_text_udf(_distinct_tokens, "array<long>", lower=True)
    counts_df = materialize(
        examples.select("toxic", F.explode(distinct_tokens_udf("text")).alias("token"))
        .groupBy("token")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
        )
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    vocab_size, total_toxic, total_clean = counts_df.agg(
        F.count("*"), F.sum(toxic), F.sum(clean)
    ).first()
    if not total_toxic or not total_clean:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0, np.int64), -1)

    pooled_frequency = (toxic + clean) / (total_toxic + total_clean)

    def log_odds(count: Column, total: int) -> Column:
        smoothed = count + prior_words * pooled_frequency
        return F.log(smoothed) - F.log(total + prior_words - smoothed)

    def log_likelihood_term(count: Column, total: int) -> Column:
        return F.when(
            count > 0, count * F.log(count / (pooled_frequency * total))
        ).otherwise(0.0)

    score = log_odds(toxic, total_toxic) - log_odds(clean, total_clean)
    log_likelihood_ratio = log_likelihood_term(
        toxic, total_toxic
    ) + log_likelihood_term(clean, total_clean)
    top_tokens = (
        counts_df.filter(
            (log_likelihood_ratio > math.log(vocab_size))
            & (F.abs(score) >= _MIN_LOG_ODDS)
        )
        .orderBy(log_likelihood_ratio.desc(), "token")
        .limit(max_tokens)
        .select(
            "token",
            F.round(score * LOG_ODDS_SCALE).cast("long").alias("score"),
            toxic,
            clean,
        )
        .toArrow()
    )
    tokens, scores, toxic_counts, clean_counts = (
        column.to_numpy() for column in top_tokens.columns
    )
    background_ratio = (1 - toxic_counts.sum() / (total_toxic + 1)) / (
        1 - clean_counts.sum() / (total_clean + 1)
    )
    order = np.argsort(tokens.view(np.uint64))
    # The background score must be negative, or neutral words would never end a passage.
    background = min(round(math.log(background_ratio) * LOG_ODDS_SCALE), -1)
    return Lexicon(tokens.view(np.uint64)[order], scores[order], background)


def _hash_words_and_stems(
    batch: TextBatch, words: WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    stem_end = np.minimum(words.end, words.start + STEM_BYTES)
    return batch.hashes(words.start, words.end), mix64(
        batch.hashes(words.start, stem_end)
    )


def _distinct_tokens(batch: TextBatch) -> pa.Array:
    """Hash each text's distinct words and their stems. Repeats within a text add no evidence."""
    words = batch.words(NORMALIZED_WORD_BYTES)
    word_hashes, stem_hashes = _hash_words_and_stems(batch, words)
    _, first_indices = np.unique(
        word_hashes ^ mix64(expand_group_indices(words.counts)[0]), return_index=True
    )
    first_indices.sort()
    tokens = np.column_stack(
        [word_hashes[first_indices], stem_hashes[first_indices]]
    ).ravel()
    return lists(tokens, 2 * np.searchsorted(first_indices, words.bounds))

"""Train an anomaly detector on good documents, tune its threshold and score document quality."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common.frames import bounded_sample
from shelfcast.llm.quality.isolation_forest import IsolationForest, fit_isolation_forest
from shelfcast.sources.sinks import scratch_tables

# Features are (numerator, denominator) ratios, so length alone never makes a document anomalous.
# Line-based ratios are too noisy for short texts, and repeated words already capture repeated lines.
RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_punctuation", "word_chars"),
)

_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score at or above which a document is rejected.

    ``forest`` is None if there were no good training examples.
    """

    forest: IsolationForest | None
    threshold: float


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    num_trees: int = 100,
    samples_per_tree: int = 1024,
    max_examples: int = 25_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on the output of ``rule_statistics``.

    ``labels`` has the columns ``doc_id`` and ``quality`` (1 for good, 0 for bad).

    The forest is trained on at most ``max_examples`` distinct feature vectors from good documents,
    sampled by hash. The threshold minimizes misclassifications over *all* labelled documents.
    Null labels and documents that fail the base rules are ignored, and a document with conflicting
    labels counts as bad.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    with scratch_tables(statistics.sparkSession, "quality-examples") as materialize:
        features = statistics.filter(~F.col("base_failed")).select(
            "doc_id", _ratio_features().alias("point")
        )
        examples = materialize(features.join(doc_labels, "doc_id"))
        good_features = examples.filter("good").select("point").distinct()
        sample = bounded_sample(good_features, max_examples, "point").collect()
        feature_matrix = np.array([row.point for row in sample])
        if not len(feature_matrix):
            return QualityModel(None, 1.0)
        forest = fit_isolation_forest(feature_matrix, num_trees, samples_per_tree, seed)
        return QualityModel(forest, _find_best_threshold(examples, forest))


def judge_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``anomaly_score`` and ``kept`` to the result of ``rule_statistics``.

    A document is kept if it passes the base rules and scores below the threshold. Rows are scored
    independently, so identical texts get the same result. Without a forest, all scores are 0.
    """
    score = (
        model.forest.anomaly_score(_ratio_features()) if model.forest else F.lit(0.0)
    )
    is_inlier = F.col("anomaly_score") < model.threshold
    return statistics.withColumn("anomaly_score", score).withColumn(
        "kept", ~F.col("base_failed") & is_inlier
    )


def _ratio_features() -> Column:
    return F.array(
        *(
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            for numerator, denominator in RATIO_FEATURES
        )
    )


def _find_best_threshold(examples: DataFrame, forest: IsolationForest) -> float:
    """Find the threshold with the fewest errors from a score histogram, taking the median on ties."""
    binned = examples.select(
        F.floor(forest.anomaly_score(F.col("point")) * _SCORE_BINS).alias("bin"), "good"
    )
    net_good_counts = np.zeros(_SCORE_BINS + 2)
    for row in binned.groupBy("bin", "good").count().collect():
        net_good_counts[row.bin + 1] += row["count"] if row.good else -row["count"]
    cumulative_net_good = np.cumsum(net_good_counts)
    best_bins = np.flatnonzero(cumulative_net_good == cumulative_net_good.max())
    return float(best_bins[len(best_bins) // 2] / _SCORE_BINS)

"""Tests for quality rule statistics and the isolation forest."""

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.quality import fit_quality_model, judge_quality, rule_statistics
from shelfcast.llm.quality.isolation_forest import (
    average_path_length,
    fit_isolation_forest,
)
from shelfcast.sources.tables import create_small_dataframe
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, quality int"


def test_rule_statistics_on_edge_case_and_long_texts(spark):
    texts = [*corpus.EDGE_CASE_TEXTS, "x x x x", "a#b <c> d", "ab cd\n" * 300_000]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    statistics = rule_statistics(
        corpus.make_documents(spark, texts).coalesce(1)
    ).orderBy("doc_id")
    assert [tuple(row) for row in statistics.select(*columns).collect()] == [
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
        (1, 3, 0, 0, 0),
        (2, 6, 0, 0, 0),
        (7, 21, 0, 0, 0),
        (3, 9, 0, 0, 0),
        (9, 9, 0, 1, 9),
        (4, 4, 0, 0, 4),
        (3, 7, 3, 0, 0),
        (600_000, 1_200_000, 0, 299_999, 600_000),
    ]


def test_base_rules_at_threshold_boundaries(spark):
    words = [f"w{i}" for i in range(100)]
    word_lists = [
        words[:49],
        words[:50],
        words[:75] + words[:25],
        words[:74] + words[:25],
    ]
    statistics = rule_statistics(
        corpus.make_documents(spark, [" ".join(doc_words) for doc_words in word_lists])
    )
    assert [row.base_failed for row in statistics.orderBy("doc_id").collect()] == [
        True,
        False,
        False,
        True,
    ]


def test_path_length_decreases_with_outlier_distance():
    points = np.random.default_rng(0).uniform(size=(2000, 2))
    forest = fit_isolation_forest(points, trees=100, points_per_tree=256, seed=0)
    centre, corner, near_outlier, far_outlier = forest.path_lengths(
        np.array([[0.5, 0.5], [1, 1], [2, 2], [50, 50]])
    )
    assert centre > corner > near_outlier > far_outlier >= 1
    assert forest.path_lengths(points).mean() == pytest.approx(
        average_path_length(256), rel=0.1
    )


def test_identical_points_cannot_be_split():
    forest = fit_isolation_forest(np.ones((5, 3)), trees=3, points_per_tree=256, seed=0)
    assert forest.path_lengths(np.ones((1, 3))) == pytest.approx(
        [average_path_length(5)]
    )


def test_holdout_predictions_agree_with_labels(spark, medium_dir):
    statistics = rule_statistics(queries.read_table(spark, medium_dir, "documents"))
    labels = queries.read_table(spark, medium_dir, "labels")
    model = fit_quality_model(statistics, labels.filter("doc_id % 3 != 0"))
    predictions = judge_quality(statistics, model).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    rows = predictions.filter("NOT base_failed").collect()
    assert np.mean([row.kept for row in rows if row.quality]) > 0.95
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.25


@pytest.mark.parametrize(
    "labels", [[], [(8, None), (None, 1)], [(8, 0), (8, 1)], [(8, 1), (8, 1)]]
)
def test_falls_back_to_base_rules_without_informative_labels(spark, labels):
    clean_text = corpus.text_of(corpus.generate_words(80, seed=1))
    docs = corpus.make_documents_with_ids(
        spark,
        [
            *enumerate(corpus.EDGE_CASE_TEXTS),
            (8, clean_text),
            (8, clean_text),
            (None, clean_text),
        ],
    )
    statistics = rule_statistics(
        corpus.add_conflicting_columns(docs, "n_words", "kept", "good", "point")
    )
    predictions = judge_quality(
        statistics,
        fit_quality_model(
            statistics, create_small_dataframe(spark, labels, LABELS_SCHEMA)
        ),
    )
    assert [row.text for row in predictions.filter("kept").collect()] == [
        clean_text
    ] * 3
    corpus.assert_conflicting_columns_preserved(predictions)


def test_handles_empty_input(spark):
    statistics = rule_statistics(corpus.make_documents(spark, []))
    model = fit_quality_model(
        statistics, create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert judge_quality(statistics, model).count() == 0


def test_query_matches_reference_sql_and_rejects_base_rule_failures(spark, medium_dir):
    result = queries.quality_verdicts(spark, medium_dir)
    corpus.assert_matches_reference_sql(result, medium_dir, "rule_statistics")
    assert result.filter("base_failed AND kept").count() == 0
    assert result.filter("NOT base_failed AND NOT kept").count() > 0

"""Tests for toxic passage detection. The insults are made-up nonsense words."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfcast.llm.toxicity.segments import maximal_segments
from shelfcast.sources.tables import create_small_dataframe
from tests.llm import corpus

INSULTS = ["grobnark", "snivwit", "dulfmug"]
LABELS_SCHEMA = "doc_id long, toxic int"


def find_reference_segments(scores, offset=0):
    """Find the segment with the largest positive sum (shortest on ties), then recurse on both sides."""
    candidates = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        candidates,
        key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    left = find_reference_segments(scores[:start], offset)
    right = find_reference_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, sum(scores[start:end])), *right]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert maximal_segments(np.array(scores, np.int64)) == find_reference_segments(
        scores
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        corpus.text_of(corpus.generate_words(60, n, 300), INSULTS * (n < 40))
        for n in range(400)
    ]
    # Add many duplicates of one toxic text containing a benign word that appears nowhere else.
    texts += [
        corpus.text_of(corpus.generate_words(60, 400, 300), INSULTS, ["bystander"])
    ] * 50
    labels = [(n, int(n < 40 or n >= 400)) for n in range(len(texts))]
    return fit_toxicity_model(
        corpus.make_documents(spark, texts),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    filler = corpus.generate_words(150_000, seed=999, vocabulary=300)
    text = corpus.text_of(filler, INSULTS * 2, filler, map(str.upper, INSULTS))
    row = score_toxicity(corpus.make_documents(spark, [text]), model).first()
    assert [(p.start, p.end) for p in row.passages] == [
        (150_000, 150_006),
        (300_006, 300_009),
    ]
    total_score = -sum(passage.log_e_value for passage in row.passages)
    assert math.log(row.p_value) == pytest.approx(
        -total_score + math.log(total_score / 2)
    )
    assert row.score > 0.99


def test_same_passage_is_less_significant_in_longer_text(spark, model):
    texts = [
        corpus.text_of(corpus.generate_words(n, 1, 300), INSULTS[:1])
        for n in (99, 9999)
    ]
    rows = corpus.collect_by_doc_id(
        score_toxicity(corpus.make_documents(spark, texts), model, max_e_value=0.99)
    )
    assert rows[1].p_value == pytest.approx(100 * rows[0].p_value)


def test_benign_word_from_duplicated_toxic_text_is_not_flagged(spark, model):
    assert (
        score_toxicity(corpus.make_documents(spark, ["bystander " * 5]), model)
        .first()
        .passages
        == []
    )


def test_distinct_training_texts_with_shared_footer_are_not_deduplicated(spark):
    footer = corpus.generate_words(2000, 500, 300)
    insults = [f"grobnark{letter}" for letter in "abcdef"]
    toxic_passages = [[insult] * 3 for insult in insults for _ in range(10)]
    texts = [
        corpus.text_of(corpus.generate_words(5, n, 300), words, footer)
        for n, words in enumerate(toxic_passages + [[]] * 200)
    ]
    labels = create_small_dataframe(
        spark,
        [(n, int(n < len(toxic_passages))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    fitted_model = fit_toxicity_model(corpus.make_documents(spark, texts), labels)
    test_docs = corpus.make_documents(spark, [f"{insult} " * 9 for insult in insults])
    assert all(
        row.passages for row in score_toxicity(test_docs, fitted_model).collect()
    )


def test_scoring_handles_edge_case_rows(spark, model):
    toxic_text = corpus.text_of(INSULTS)
    docs = corpus.make_documents_with_ids(
        spark,
        [
            *enumerate(corpus.EDGE_CASE_TEXTS),
            *[(9, toxic_text)] * 2,
            (None, toxic_text),
        ],
    )
    scored = score_toxicity(
        corpus.add_conflicting_columns(docs, "score", "passages", "_scan"), model
    )
    for row in scored.collect():
        assert (
            row.score > 0.9
            if row.text == toxic_text
            else (row.p_value, row.passages) == (1, [])
        )
    corpus.assert_conflicting_columns_preserved(scored)
    assert score_toxicity(corpus.make_documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(3, 1), (4, None), (None, 0)], [(0, 1), (1, 0), (1, 0)]]
)
def test_model_trained_without_both_classes_flags_nothing(spark, labels):
    docs = corpus.make_documents(spark, corpus.EDGE_CASE_TEXTS)
    empty_model = fit_toxicity_model(
        docs, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert {row.p_value for row in score_toxicity(docs, empty_model).collect()} == {1}


def test_query_detects_toxic_holdout_documents(spark, medium_dir):
    result = queries.toxicity_scores(spark, medium_dir)
    holdout = result.filter("held_out").join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(holdout.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.02
    assert result.filter("score BETWEEN 0 AND 1").count() == 1000

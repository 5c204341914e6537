"""Tests for language identification based on PPM code lengths."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.language import (
    drop_unknown_languages,
    fit_language_model,
    identify_language,
)
from shelfcast.llm.language.identification import code_lengths
from shelfcast.sources.tables import create_small_dataframe
from tests.llm import corpus

TRAINING_EXAMPLES = [
    ("de", "Der Bär läuft über die Straße, und die Maus läuft hinterher."),
    ("de", "ab"),
    ("en", "The bear runs over the street, and then the mouse runs after the bear."),
    ("en", ""),
]


def fit(spark, examples, **settings):
    return fit_language_model(
        create_small_dataframe(spark, examples, "lang string, text string"), **settings
    )


def get_context_byte_pairs(text, order):
    padded = b"\xff" * order + (text or "").encode().lower() + b"\n"
    return [
        (padded[pos - order : pos], padded[pos]) for pos in range(order, len(padded))
    ]


def compute_reference_bits(training_texts, text, order):
    """Compute the code length in bits, byte by byte, using PPM method C with full exclusion."""
    counts = defaultdict(Counter)
    for example in training_texts:
        for context, byte in get_context_byte_pairs(example, order):
            for start in range(order + 1):
                counts[context[start:]][byte] += 1

    def compute_probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for byte_counts in filter(
            None, (counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            if byte in byte_counts:
                return escape_prob * byte_counts[byte] / total
            escape_prob, excluded = escape_prob * len(
                byte_counts
            ) / total, excluded | set(byte_counts)
        return escape_prob / (256 - len(excluded))

    return -sum(
        math.log2(compute_probability(*pair))
        for pair in get_context_byte_pairs(text, order)
    )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference(spark, order):
    model = fit(
        spark, [*TRAINING_EXAMPLES, (None, "unlabelled"), ("fr", None)], order=order
    )
    docs = corpus.make_documents(
        spark, [*corpus.EDGE_CASE_TEXTS, "the Bär runs", "die maus"]
    ).coalesce(1)
    assert list(model.trees) == ["de", "en"]
    for text, bits in docs.select("text", code_lengths(F.col("text"), model)).collect():
        training_sets = (
            [t for lang, t in TRAINING_EXAMPLES if lang == language]
            for language in model.trees
        )
        assert bits == pytest.approx(
            [compute_reference_bits(t, text, order) for t in training_sets]
        )


def test_pruned_trees_respect_max_grams_and_stay_normalized(spark):
    model = fit(spark, TRAINING_EXAMPLES, order=2, max_grams=80)
    assert (
        0
        < sum(len(level.grams) for t in model.trees.values() for level in t.levels)
        <= 80
    )
    for tree in model.trees.values():
        for context in (b"th", b"e ", b"zz"):
            ngrams = int.from_bytes(context) * 256 + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "max_grams"), [(0, 1), (2, 0), (2, 150), (4, 200), (6, 80)]
)
def test_predictions_match_reference_regardless_of_pruning(
    spark, tiny_batches, monkeypatch, order, max_grams
):
    monkeypatch.setattr("shelfcast.llm.language.coding._ROWS_PER_TASK", 100)
    texts = [
        "the Bär runs",
        "die maus " * 9,
        corpus.EDGE_CASE_TEXTS[5],
        *[TRAINING_EXAMPLES[0][1]] * 2,
    ]
    model = fit(spark, TRAINING_EXAMPLES, order=order, max_grams=max_grams)
    rows = identify_language(
        corpus.make_documents(spark, texts).select("text"), model
    ).collect()
    assert sorted(row.text for row in rows) == sorted(texts)
    for row in rows:
        bits = {
            language: compute_reference_bits(
                [t for lang, t in TRAINING_EXAMPLES if lang == language],
                row.text,
                order,
            )
            for language in ("de", "en")
        }
        min_bits = min(bits.values())
        assert row.lang_pred == min(bits, key=bits.get)
        assert row.bits_per_byte == pytest.approx(
            min_bits / (len(row.text.encode()) + 1)
        )
        assert row.score == pytest.approx(
            1 / sum(2 ** (min_bits - b) for b in bits.values())
        )


@pytest.mark.parametrize("max_grams", [80, 10_000])
def test_keeps_text_with_rare_ngrams_and_drops_unknown_languages(
    spark, many_tasks, max_grams
):
    rare_text = "Съешь же ещё этих мягких булок"
    model = fit(
        spark, [("en", "the bear " * 500), ("en", rare_text)], max_grams=max_grams
    )
    expected = [(0, rare_text), *[(None, "the bear")] * 2]
    docs = corpus.make_documents_with_ids(
        spark, [*expected, (1, None), (2, ""), (3, "12"), (0, "これは日本語")]
    )
    docs = corpus.add_conflicting_columns(
        docs, "_key", "_verdict", "digest", "accepted"
    )
    filtered_docs = drop_unknown_languages(docs, model)
    assert filtered_docs.columns == docs.columns
    for result in (filtered_docs, identify_language(docs, model).filter("accepted")):
        assert Counter((row.doc_id, row.text) for row in result.collect()) == Counter(
            expected
        )
        corpus.assert_conflicting_columns_preserved(result)
    assert drop_unknown_languages(corpus.make_documents(spark, []), model).count() == 0


def test_very_long_text_is_classified_without_truncation(spark):
    docs = corpus.make_documents(
        spark, ["die maus läuft " * 20_000 + "the mouse runs " * 300_000]
    )
    assert (
        identify_language(docs, fit(spark, TRAINING_EXAMPLES)).first().lang_pred == "en"
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 😀"),
        (3, "これは日本語の文です"),
        *[(None, "the bear")] * 2,
    ]
    docs = corpus.add_conflicting_columns(
        corpus.make_documents_with_ids(spark, rows), "score", "lang_pred"
    )
    result = identify_language(docs, fit(spark, TRAINING_EXAMPLES))
    predictions = corpus.collect_by_doc_id(result)
    assert {(predictions[n].lang_pred, predictions[n].score) for n in range(3)} == {
        ("und", 0)
    }
    assert [row.lang_pred for row in result.filter("accepted").collect()] == [
        "en",
        "en",
    ]
    corpus.assert_conflicting_columns_preserved(result)


def test_ties_are_broken_alphabetically_by_language(spark):
    model = fit(spark, [("b", "same"), ("a", "same")])
    row = identify_language(corpus.make_documents(spark, ["same"]), model).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)
    assert identify_language(corpus.make_documents(spark, []), model).count() == 0


def test_empty_model_rejects_only_texts_without_letters(spark):
    rows = identify_language(
        corpus.make_documents(spark, ["text", "42"]), fit(spark, [])
    ).collect()
    assert [(row.lang_pred, row.accepted) for row in rows] == [
        ("und", True),
        ("und", False),
    ]


def test_query_identifies_language_of_held_out_documents(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    rows = queries.document_languages(spark, medium_dir).join(docs, "doc_id").collect()
    assert len(rows) == 1000 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.99

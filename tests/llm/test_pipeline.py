"""End-to-end tests for the five-stage corpus pipeline. The email address is synthetic."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from shelfcast.sources.tables import create_small_dataframe
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_WORDS = corpus.generate_words(20, seed=99)


@pytest.fixture
def tables(spark, tmp_path):
    benchmark = create_small_dataframe(
        spark, [(0, corpus.text_of(BENCHMARK_WORDS))], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def apply_stages(spark, docs, data_dir, store):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = store(stage(spark, docs, data_dir))
    return results


def test_each_stage_applies_and_preserves_clean_documents(spark, tables, store):
    clean_texts = [
        corpus.text_of(corpus.generate_words(100, seed)) for seed in range(8)
    ]
    texts = dict(enumerate(clean_texts[:5])) | {
        10: None,
        11: "12 34",
        12: clean_texts[0].upper(),
        13: clean_texts[1] + " more",
        14: corpus.text_of([clean_texts[5]], BENCHMARK_WORDS),
        15: clean_texts[6] + " someone@example.org",
    }
    rows = [
        (n, text, "en", "ab"[n % 2], text and len(text)) for n, text in texts.items()
    ]
    rows += [rows[2], (None, clean_texts[7], None, None, None)]
    docs = corpus.add_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "kept",
        "spans",
        "size",
    )
    *stage_outputs, mixture = apply_stages(spark, docs, tables, store).values()

    expected_ids = Counter(row[0] for row in rows)
    for output, dropped_ids in zip(
        stage_outputs, [[10, 11], [2, 12, 13], [14], []], strict=True
    ):
        expected_ids -= Counter(dropped_ids)
        assert Counter(row.doc_id for row in output.collect()) == expected_ids
        assert output.columns == docs.columns
        assert {(row.score, row.kept, row.spans) for row in output.collect()} == {
            ("mine",) * 3
        }
    redacted = corpus.collect_by_doc_id(stage_outputs[-1])
    assert [redacted[n].text for n in range(5)] == clean_texts[:5]
    assert (redacted[15].text, redacted[15].n_chars) == (
        clean_texts[6] + " [EMAIL]",
        len(clean_texts[6]) + 8,
    )

    word_counts = Counter()
    for row in mixture.collect():
        word_counts[row.source] += len(row.text.split())
    # The null source is allocated half of the 701 words, but is capped at three epochs of 100 words.
    assert word_counts == pytest.approx(
        {"a": 401 / 3, "b": 802 / 3, None: 300}, abs=0.5
    )
    corpus.assert_conflicting_columns_preserved(mixture)


def test_all_stages_handle_empty_input(spark, tables, store):
    results = apply_stages(
        spark, create_small_dataframe(spark, [], DOCUMENTS_SCHEMA), tables, store
    )
    assert [result.count() for result in results.values()] == [0] * 5


def test_pipeline_removes_duplicates_emails_and_credentials(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    untruncated_texts = [
        row.text for row in rows if row.epoch == 0 and row.taken == row["size"]
    ]
    assert len(set(untruncated_texts)) == len(untruncated_texts) > 100
    assert max(row.epoch for row in rows) in (1, 2)
    assert not any("@mail" in row.text for row in rows)
    assert not any(re.search('token = "[0-9a-f]', row.text) for row in rows)

"""Tests for repeated passage removal, checked against a brute-force sliding window search."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.passages import remove_repeated_passages
from shelfcast.llm.passages.suffixes import WindowLengths, sparse_suffixes
from tests.llm import corpus


def brute_force_repeated_words(texts, window_size):
    """Return word positions by doc ID for all repeated windows and for later occurrences only."""
    occurrences_by_window = defaultdict(list)
    for doc_id in sorted(texts):
        words = corpus.split_on_whitespace(texts[doc_id])
        for start in range(len(words) - window_size + 1):
            occurrences_by_window[" ".join(words[start : start + window_size])].append(
                (doc_id, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for matches in occurrences_by_window.values():
        for positions_by_doc, occurrences in (
            (repeated, matches * (len(matches) > 1)),
            (removed, matches[1:]),
        ):
            for doc_id, start in occurrences:
                positions_by_doc[doc_id].update(range(start, start + window_size))
    return repeated, removed


def get_covered_positions(spans):
    return {pos for span in spans for pos in range(span.start, span.end)}


def without(text, removed_positions):
    return [
        word
        for pos, word in enumerate(corpus.split_on_whitespace(text))
        if pos not in removed_positions
    ]


@pytest.mark.parametrize(("length", "head"), [(12, 2), (12, 7), (9, 9)])
def test_matches_brute_force_on_two_word_vocabulary_with_many_false_candidates(
    spark, tiny_batches, length, head
):
    rng = random.Random(head)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(25)]
    texts += [texts[3], "c " * 40]
    result = corpus.collect_by_doc_id(
        remove_repeated_passages(corpus.make_documents(spark, texts), length, head)
    )
    repeated, removed = brute_force_repeated_words(dict(enumerate(texts)), length)
    for doc_id, text in enumerate(texts):
        row = result[doc_id]
        assert (
            get_covered_positions(row.repeated),
            get_covered_positions(row.removed),
        ) == (repeated[doc_id], removed[doc_id])
        assert row.text.split() == without(text, removed[doc_id])


def test_passage_shared_by_all_documents_is_kept_only_in_first(spark, many_tasks):
    passage = corpus.generate_words(50, seed=1)
    short_passage = corpus.generate_words(49, seed=2)
    texts = [
        corpus.text_of([f"a{n}"], passage, [f"b{n}"], short_passage, [f"c{n}"])
        for n in range(600)
    ]
    rows = corpus.collect_by_doc_id(
        remove_repeated_passages(corpus.make_documents(spark, texts))
    )
    assert {tuple(map(tuple, row.repeated)) for row in rows.values()} == {((1, 51),)}
    assert [doc_id for doc_id, row in rows.items() if row.n_removed_words != 50] == [0]
    assert rows[7].text == corpus.text_of(["a7", "b7"], short_passage, ["c7"])


def test_removes_repeated_passage_at_end_of_very_long_text(spark):
    words = corpus.generate_words(250_000, seed=3)
    docs = corpus.make_documents(spark, [corpus.text_of(words, ["x"], words[:70])])
    assert [tuple(span) for span in remove_repeated_passages(docs).first().removed] == [
        (250_001, 250_071)
    ]
    num_suffixes = docs.select(
        F.size(sparse_suffixes(F.col("text"), WindowLengths(50, 20)))
    ).first()[0]
    assert num_suffixes < len(words) / 14


def test_handles_edge_case_rows(spark, tiny_batches):
    single_doc_text, shared_text = (
        corpus.text_of(corpus.generate_words(60, seed)) for seed in (1, 2)
    )
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (20, single_doc_text),
        (20, single_doc_text),
        (None, shared_text),
        (21, f" x\n{shared_text}"),
    ]
    docs = corpus.add_conflicting_columns(
        corpus.make_documents_with_ids(spark, rows), "removed", "n_chars"
    )
    result = remove_repeated_passages(docs)
    expected = [*rows[:-1], (21, " x\n")]
    assert sorted(
        map(repr, map(tuple, result.select("doc_id", "text").collect()))
    ) == sorted(map(repr, expected))
    assert corpus.collect_by_doc_id(result)[21].n_chars == 3
    corpus.assert_conflicting_columns_preserved(result)
    assert remove_repeated_passages(corpus.make_documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, medium_dir):
    texts = dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    repeated, removed = brute_force_repeated_words(texts, 50)
    rows = queries.repeated_passages(spark, medium_dir).collect()
    assert len(rows) == len(texts) and len(removed) > 50
    for row in rows:
        assert row.n_repeated_words == len(repeated[row.doc_id])
        assert corpus.split_on_whitespace(row.text) == without(
            texts[row.doc_id], removed[row.doc_id]
        )

"""Tests for the positional index and benchmark decontamination."""

import random

import pytest

from shelfcast.llm import queries
from shelfcast.llm.decontamination import (
    drop_contaminated,
    find_phrases,
    index_postings,
    measure_contamination,
)
from shelfcast.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.llm import corpus

BENCHMARK_WORDS = corpus.generate_words(15, seed=1)


def make_benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def brute_force_overlap(text, items, window_size):
    words = corpus.plain_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        terms = corpus.plain_words(item_text)
        size = min(window_size, len(terms))
        windows = [
            terms[pos : pos + size] for pos in range(len(terms) - size + 1) if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in windows:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids)


def test_overlap_matches_brute_force_on_small_vocabulary(spark, many_tasks):
    rng = random.Random(0)

    def generate_text(length_bound):
        return " ".join(
            rng.choices(["a", "B,", "é", "É", "1-a"], k=rng.randrange(length_bound))
        )

    items = [(n, generate_text(9)) for n in range(12)] + [
        (12, "b"),
        (13, "a unknown a a"),
    ]
    texts = [generate_text(40) for _ in range(60)]
    result = measure_contamination(
        corpus.make_documents(spark, texts), make_benchmark(spark, items), window=4
    )
    for row in result.collect():
        expected = brute_force_overlap(texts[row.doc_id], items, 4)
        assert (row.n_words, row.n_hit, row["items"]) == expected
        assert sum(span.end - span.start for span in row.spans) == row.n_hit


def test_materialized_index_supports_exact_and_proximity_search(spark, store):
    texts = ["x rare b c d", "rare b y c d", "rare c b d", "rare b y y y c d", "b c d"]
    postings = store(index_postings(corpus.make_documents(spark, texts)))
    phrases = create_small_dataframe(
        spark, [(7, ["rare", "b", "c", "d"])], "phrase long, terms array<string>"
    )
    columns = ["doc.id", "start", "drift"]
    assert_same_rows(
        find_phrases(postings, phrases, store).select(*columns), [(0, 1, 0)]
    )
    proximity_matches = find_phrases(postings, phrases, store, slop=2).select(*columns)
    assert_same_rows(proximity_matches, [(0, 1, 0), (1, 0, 1), (2, 0, 1)])


@pytest.mark.parametrize("slop", [0, 3, 70])
def test_proximity_search_across_blocks_matches_brute_force(spark, store, slop):
    rng = random.Random(slop)
    phrase = ["c", "b", "rare"]
    texts = [rng.choices([*phrase, "x"], [8, 4, 2, 9], k=200) for _ in range(80)]

    def compute_drift(words, start):
        return max(
            min(
                abs(pos - start - offset)
                for pos, word in enumerate(words)
                if word == term
            )
            for offset, term in enumerate(phrase)
        )

    candidates = [
        (doc_id, pos - 2, compute_drift(words, pos - 2))
        for doc_id, words in enumerate(texts)
        for pos, word in enumerate(words)
        if word == "rare"
    ]
    postings = store(
        index_postings(corpus.make_documents(spark, list(map(corpus.text_of, texts))))
    )
    phrases = create_small_dataframe(
        spark, [(0, phrase)], "phrase long, terms array<string>"
    )
    matches = find_phrases(postings, phrases, store, slop).select(
        "doc.id", "start", "drift"
    )
    assert_same_rows(
        matches, [candidate for candidate in candidates if candidate[2] <= slop]
    )


def test_contamination_threshold_near_matches_and_very_long_text(spark):
    texts = [
        corpus.text_of(["x"] * n, BENCHMARK_WORDS[:13]) for n in (247, 248, 300_000)
    ]
    texts += [
        corpus.text_of(BENCHMARK_WORDS[:12]),
        corpus.text_of(BENCHMARK_WORDS[:7], ["x"], BENCHMARK_WORDS[7:]),
    ]
    benchmark = make_benchmark(spark, [(5, corpus.text_of(BENCHMARK_WORDS))])
    rows = (
        measure_contamination(corpus.make_documents(spark, texts), benchmark)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_hit, row.contaminated, row.near_items) for row in rows] == [
        (13, True, []),
        (13, False, []),
        (13, False, []),
        (0, False, []),
        (0, False, [5]),
    ]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    leaked_text = corpus.text_of(BENCHMARK_WORDS)
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (9, leaked_text),
        (9, leaked_text),
        (9, "clean"),
        (None, "nameless item"),
    ]
    benchmark = make_benchmark(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (2, None),
            (3, "?!"),
            (None, "Nameless, item"),
        ],
    )
    docs = corpus.add_conflicting_columns(
        corpus.make_documents_with_ids(spark, rows), "contaminated", "_contaminated"
    )
    result = measure_contamination(docs, benchmark)
    assert result.count() == len(rows)
    contaminated_docs = result.filter("contaminated").select("doc_id", "n_hit", "items")
    assert_same_rows(contaminated_docs, [(9, 15, [1]), (9, 15, [1]), (None, 2, [])])
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(rows) - 3
    corpus.assert_conflicting_columns_preserved(clean_docs)


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            corpus.make_documents(spark, ["a"]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            corpus.make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.benchmark_overlap(spark, medium_dir)
    corpus.assert_matches_reference_sql(result, medium_dir, "benchmark_overlap")
    assert result.filter("contaminated").count() > 0


def test_heavily_duplicated_row_does_not_cause_join_explosion(spark):
    item_text, clean_text = (
        corpus.text_of(corpus.generate_words(20, seed)) for seed in (41, 42)
    )
    benchmark = make_benchmark(spark, [(0, item_text)])
    duplicates = spark.range(50_000).selectExpr(
        "CAST(NULL AS long) AS doc_id", f"'{item_text}' AS text"
    )
    docs = duplicates.union(corpus.make_documents_with_ids(spark, [(1, clean_text)]))
    counts = (
        measure_contamination(docs, benchmark).groupBy("n_hit", "contaminated").count()
    )
    assert sorted(counts.collect()) == [(0, False, 1), (20, True, 50_000)]
    assert drop_contaminated(docs, benchmark).collect() == [(1, clean_text)]

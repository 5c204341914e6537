"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.common.expressions import word_count
from shelfcast.llm.mixing import (
    cyclic_weights,
    allocate_source_tokens,
    build_mixed_corpus,
)
from shelfcast.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.llm import corpus

SIZES_SCHEMA = "doc_id long, source string, size long"


def weights(spark, **weight_by_source):
    return create_small_dataframe(
        spark, weight_by_source.items(), "source string, weight double"
    )


def sum_sampled_by_source(rows):
    sampled_tokens = Counter()
    for row in rows:
        sampled_tokens[row.source] += row.taken
    return dict(sampled_tokens)


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped = [source for source in sorted_sources if source not in capped]
        tokens_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            source_weights[s] for s in uncapped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in uncapped
            if tokens_per_weight * source_weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: tokens_per_weight * source_weights[source]
                for source in uncapped
            }
        capped |= newly_capped


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, many_tasks):
    docs = create_small_dataframe(
        spark, [(s,) for s in ["é", None, "b", "B", "a", "b"]], "source string"
    )
    expected = [("B", 1), ("a", 2), ("b", 3), ("é", 1), (None, 2)]
    assert_same_rows(cyclic_weights(docs, (1, 2, 3)), expected)


def test_redistributes_shortfall_until_no_source_exceeds_its_cap(spark, many_tasks):
    rows = [(0, "a", 10), (1, "b", 120), *((n, "c", 10) for n in range(2, 89))]
    allocations = allocate_source_tokens(
        create_small_dataframe(spark, rows, SIZES_SCHEMA), weights(spark, a=1, b=1, c=1)
    ).collect()
    assert {row.source: row.target for row in allocations} == {
        "a": 30,
        "b": 360,
        "c": 610,
    }
    assert sum_sampled_by_source(allocations) == {"a": 30, "b": 360, "c": 610}


def test_samples_full_epochs_then_one_random_partial_epoch(spark, many_tasks):
    docs = create_small_dataframe(
        spark, [(n, "hot", 7) for n in range(1000)], SIZES_SCHEMA
    )
    allocations = allocate_source_tokens(
        docs, weights(spark, hot=1), total=10_503
    ).collect()
    assert Counter(row.taken for row in allocations) == {14: 500, 10: 1, 7: 499}
    assert 200 < sum(row.taken == 14 for row in allocations if row.doc_id < 500) < 300


def test_allocation_depends_on_seed_but_not_partitioning(spark, configure):
    docs = create_small_dataframe(
        spark, [(n, "ab"[n % 2], n % 9) for n in range(300)], SIZES_SCHEMA
    )
    source_weights = weights(spark, a=1, b=2)
    baseline = sorted(allocate_source_tokens(docs, source_weights).collect())
    assert baseline != sorted(
        allocate_source_tokens(docs, source_weights, seed=1).collect()
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    assert baseline == sorted(
        allocate_source_tokens(docs.repartition(5), source_weights).collect()
    )


def test_handles_nulls_duplicates_and_unweighted_sources(spark):
    rows = [
        (1, "a", 4),
        (1, "a", 4),
        (None, "a", 4),
        (2, "a", None),
        (3, None, 5),
        (4, "b", 0),
    ]
    docs = corpus.add_conflicting_columns(
        create_small_dataframe(spark, rows, SIZES_SCHEMA), "taken", "target"
    )
    allocations = allocate_source_tokens(docs, weights(spark, a=1, b=5))
    assert sum_sampled_by_source(allocations.collect()) == {"a": 17, None: 0, "b": 0}
    assert allocations.count() == len(rows)
    corpus.assert_conflicting_columns_preserved(allocations)


def test_empty_input_returns_no_allocations(spark):
    docs = create_small_dataframe(spark, [], SIZES_SCHEMA)
    assert allocate_source_tokens(docs, cyclic_weights(docs, (1, 2))).count() == 0


def test_mixed_corpus_repeats_texts_and_truncates_last_copy(spark):
    words = corpus.generate_words(60_000, seed=1)
    docs = corpus.make_documents(spark, ["\n " + "\t ".join(words), None]).withColumns(
        {"source": F.lit("a"), "size": word_count(F.col("text")), "n_chars": F.lit(0)}
    )
    rows = build_mixed_corpus(
        allocate_source_tokens(docs, weights(spark, a=1), total=170_000)
    ).collect()
    words_by_epoch = {row.epoch: row.text.split() for row in rows}
    assert words_by_epoch == {0: words, 1: words, 2: words[:50_000]}
    assert all(
        (row.n_chars, row.taken) == (len(row.text), len(row.text.split()))
        for row in rows
    )


def test_query_meets_all_source_targets(spark, medium_dir):
    result = queries.source_mix(spark, medium_dir)
    corpus.assert_no_python_udfs(result)
    rows = corpus.collect_by_doc_id(result)
    sizes = Counter()
    for doc in queries.read_table(spark, medium_dir, "documents").collect():
        assert rows[doc.doc_id]["size"] == len(corpus.split_on_whitespace(doc.text))
        sizes[doc.source] += rows[doc.doc_id]["size"]
    targets = compute_redistributed_targets(sizes)
    assert sum_sampled_by_source(rows.values()) == pytest.approx(targets, abs=0.5)
    for row in rows.values():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row["size"]

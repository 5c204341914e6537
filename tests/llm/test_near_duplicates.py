"""Tests for SuperMinHash, candidate pair generation and near-duplicate grouping."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.common.arrays import mix64, counts_to_offsets
from shelfcast.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    group_near_duplicates,
)
from shelfcast.llm.near_duplicates.candidates import (
    verify_candidate_pairs,
    pivot_pairs,
    prefix_filter_pairs,
)
from shelfcast.llm.near_duplicates.components import connected_components
from shelfcast.llm.near_duplicates.signatures import (
    FRACTION_BITS,
    shingle_set,
    compute_sketch,
    superminhash,
)
from shelfcast.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.llm import corpus

STRICT_SIMILARITY = Similarity(shingle_words=3, threshold=0.85)


def get_shingles(text, length):
    words = corpus.split_on_whitespace(text, lower=True)
    return {
        tuple(words[pos : pos + length])
        for pos in range(max(len(words) - length + 1, 1))
    } - {()}


def brute_force_similar_pairs(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    threshold = Fraction(str(similarity.threshold))
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    }


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    previous_labels = None
    while labels != previous_labels:
        previous_labels = labels.copy()
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_near_duplicates(count, seed):
    """Generate texts by lightly editing earlier ones, so many pairs fall near the threshold."""
    rng = random.Random(seed)
    variants = [corpus.generate_words(90, seed)]
    while len(variants) < count:
        words = rng.choice(variants).copy()
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = rng.choices("xyz", k=rng.randrange(2))
        variants.append(words)
    rng.shuffle(variants)
    return [corpus.text_of(words) for words in variants]


def compute_reference_signature(elements, size):
    signature = [size << FRACTION_BITS] * size
    for element in elements:
        state = np.array([element])
        slots = list(range(size))
        for rank in range(size):
            state = mix64(state)
            random_bits, fraction = divmod(int(state[0]) >> 1, 1 << FRACTION_BITS)
            swap_index = rank + random_bits % (size - rank)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], (rank << FRACTION_BITS) + fraction
            )
    return signature


def test_early_termination_does_not_change_signatures():
    offsets = counts_to_offsets(np.array([1, 0, 5, 200]))
    elements = mix64(np.arange(offsets[-1]))
    expected = [
        compute_reference_signature(subset, 16)
        for subset in np.split(elements, offsets[1:-1])
    ]
    assert superminhash(elements, offsets, 16).tolist() == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    elements = mix64(np.arange(2000 * 60)).reshape(2000, 60)
    left_signatures, right_signatures = (
        superminhash(subset.ravel(), np.arange(2001) * 45, 128)
        for subset in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("similarity", [STRICT_SIMILARITY, Similarity()])
def test_groups_near_threshold_match_brute_force(spark, many_tasks, similarity):
    texts = generate_near_duplicates(150, seed=1) + generate_near_duplicates(20, seed=2)
    expected = label_connected_components(
        len(texts), brute_force_similar_pairs(texts, similarity)
    )
    groups = group_near_duplicates(
        corpus.make_documents(spark, texts), similarity
    ).orderBy("doc_id")
    assert [row.component_id for row in groups.collect()] == expected
    assert len(set(expected)) > 5


def test_prefix_filter_alone_finds_all_similar_pairs_and_ignores_boilerplate(
    spark, store
):
    boilerplate = corpus.generate_words(60, seed=5)
    texts = generate_near_duplicates(80, seed=3)
    texts += [
        corpus.text_of(boilerplate, corpus.generate_words(30, 100 + n))
        for n in range(100)
    ]
    docs = corpus.make_documents(spark, texts)
    shingle_sets = store(
        docs.select("doc_id", shingle_set(F.col("text"), STRICT_SIMILARITY)).toDF(
            "node", "shingles"
        )
    )
    candidates = store(
        prefix_filter_pairs(
            shingle_sets.selectExpr("node", "node AS component"),
            shingle_sets,
            STRICT_SIMILARITY,
            store,
        )
    )
    edges = {
        tuple(sorted(row))
        for row in verify_candidate_pairs(
            candidates, shingle_sets, STRICT_SIMILARITY
        ).collect()
    }
    assert edges == brute_force_similar_pairs(texts, STRICT_SIMILARITY)
    assert candidates.filter("greatest(node, partner) >= 80").count() == 0


def test_large_group_needs_few_comparisons_per_document(spark, store):
    words = corpus.generate_words(200, seed=4)
    docs = corpus.make_documents(
        spark, [corpus.text_of(words, [f"own{n}"]) for n in range(1500)]
    )
    nodes = docs.select(
        "doc_id", compute_sketch(F.col("text"), STRICT_SIMILARITY).buckets
    ).toDF("node", "buckets")
    assert (
        pivot_pairs(store(nodes), store).select("node", "pivot").distinct().count()
        < 3000
    )
    assert [
        row.doc_id for row in drop_near_duplicates(docs, STRICT_SIMILARITY).collect()
    ] == [0]


def test_similarity_threshold_is_inclusive(spark):
    words = corpus.generate_words(22, seed=6)
    other_words = corpus.generate_words(22, seed=7)
    texts = [
        corpus.text_of(part)
        for part in (words, words[:19], other_words, other_words[:18])
    ]
    groups = group_near_duplicates(
        corpus.make_documents(spark, texts), STRICT_SIMILARITY
    )
    assert_same_rows(
        groups.select("n_shingles", "component_id"),
        [(20, 0), (17, 0), (20, 2), (16, 3)],
    )


def test_finds_connected_components_across_partitions(spark, store):
    chain = random.Random(0).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((299, n) for n in range(150, 299)),
        (300, 300),
    ]
    components = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), store, 60
    )
    expected = enumerate(label_connected_components(301, edges))
    assert_same_rows(
        components, [(node, root) for node, root in expected if node != root]
    )


def test_handles_edge_case_rows(spark):
    long_doc = corpus.generate_words(250_000, seed=8)
    rows = [
        (0, None),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "One TWO"),
        (3, "One TWO"),
        (4, "one\ntwo"),
    ]
    rows += [(4, "other"), (None, "one two"), (5, "É"), (6, "é")]
    rows += [
        (7, corpus.text_of(long_doc)),
        (8, corpus.text_of(long_doc[1000:])),
        (9, corpus.text_of(long_doc[:9000])),
    ]
    docs = corpus.add_conflicting_columns(
        corpus.make_documents_with_ids(spark, rows), "kept", "_kept", "_rank"
    )
    groups = group_near_duplicates(docs)
    assert groups.count() == len(rows)
    assert_same_rows(
        groups.filter("NOT kept").select("doc_id", "component_id"), [(4, 3), (8, 7)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert_same_rows(
        deduplicated.select("doc_id"), [(n,) for n in (None, 0, 1, 2, 3, 4, 5, 6, 7, 9)]
    )
    assert deduplicated.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(deduplicated)
    assert drop_near_duplicates(corpus.make_documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.near_duplicate_groups(spark, medium_dir)
    corpus.assert_matches_reference_sql(result, medium_dir, "near_duplicate_groups")

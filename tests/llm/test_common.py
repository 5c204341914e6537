"""Tests for tokenization, hashing, the key Bloom filter and bounded sampling."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm.common import expressions
from shelfcast.llm.common.arrays import sequence_hashes, window_hashes
from shelfcast.llm.common.batches import (
    NORMALIZED_WORD_BYTES,
    NON_WHITESPACE_BYTES,
    TextBatch,
    iter_text_slices,
)
from shelfcast.llm.common.frames import (
    BLOOM_FILTER_WORDS_CONF_KEY,
    KeyBloomFilter,
    join_document_attributes,
    bounded_sample,
    document_key,
)
from tests.llm import corpus

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé😀 \n\t.\x00", max_size=40), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_text_batch_tokenizes_and_hashes_words_without_collisions(texts):
    batch = TextBatch(pa.array(texts, pa.string()), lower=True)
    tokenizers = {
        NON_WHITESPACE_BYTES: lambda text: corpus.split_on_whitespace(text, True),
        NORMALIZED_WORD_BYTES: corpus.plain_words,
    }
    for byte_table, tokenize in tokenizers.items():
        words = batch.words(byte_table)
        tokens = [
            batch.raw[start:end].decode()
            for start, end in zip(words.start, words.end, strict=True)
        ]
        assert tokens == [word for text in texts for word in tokenize(text)]
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        hashes = batch.hashes(words.start, words.end).tolist()
        assert (
            len(set(hashes))
            == len(set(tokens))
            == len(set(zip(hashes, tokens, strict=True)))
        )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_slicing_never_splits_a_text(texts):
    slices = iter_text_slices(pa.array(texts, pa.string()), size=16)
    assert [text for text_slice in slices for text in text_slice.to_pylist()] == texts


def test_sequence_hashes_match_window_hashes():
    values = np.arange(1, 20, dtype=np.uint64)
    hashes = sequence_hashes(values, np.arange(15), np.full(15, 5))
    assert hashes.tolist() == window_hashes(values, 5)[:15].tolist()


def test_column_expressions_match_reference_tokenizers(spark):
    text = F.col("text")
    result = corpus.make_documents(spark, corpus.EDGE_CASE_TEXTS).select(
        text, expressions.word_count(text), expressions.normalized_words(text)
    )
    for value, count, words in result.collect():
        assert (count, words) == (
            len(corpus.split_on_whitespace(value)),
            corpus.plain_words(value),
        )


@pytest.mark.parametrize(("words", "most_passing"), [(1, 20_000), (1 << 20, 1010)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_passing):
    session = spark.newSession()
    session.conf.set(BLOOM_FILTER_WORDS_CONF_KEY, words)
    df = session.range(20_000)
    bloom_filter = KeyBloomFilter(session.range(1000), "id")
    passing_ids = {row.id for row in bloom_filter.passing(df).collect()}
    assert passing_ids >= set(range(1000)) and len(passing_ids) <= most_passing
    assert {row.id for row in bloom_filter.failing(df).collect()} == set(
        range(20_000)
    ) - passing_ids


def test_attribute_join_handles_duplicate_rows_and_null_ids(spark):
    docs = corpus.make_documents_with_ids(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (2, None)]
    )
    attributes = (
        docs.filter("text = 'a'")
        .distinct()
        .select(document_key(), F.lit(7).alias("fact"))
    )
    result = join_document_attributes(
        corpus.add_conflicting_columns(docs, "fact"), attributes
    )
    assert sorted((row.text or "", row.fact or 0) for row in result.collect()) == [
        ("", 0),
        *[("a", 7)] * 3,
        ("b", 0),
    ]
    corpus.assert_conflicting_columns_preserved(result)


def test_bounded_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    first, second = (
        {
            row.id
            for row in bounded_sample(
                spark.range(0, 5000, 1, num_partitions), 40, "id"
            ).collect()
        }
        for num_partitions in (1, 7)
    )
    assert len(first) == 40 and first == second

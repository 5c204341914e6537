"""Compute per-language code lengths, in bits, for a full text plus a trailing newline."""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common.arrays import find_sorted_indices, group_sums
from shelfcast.llm.common.batches import TextBatch, lists, records, make_text_udf
from shelfcast.llm.language.ppm import ContextTree, byte_ngrams
from shelfcast.llm.language.training import LanguageModel, build_context_trees
from shelfcast.sources.sinks import Materializer

# Contexts sharing a suffix of this many bytes form a branch. Backoff leaves a branch only for the
# trunk: the shorter contexts shared by all branches, whose number is bounded by the alphabet size.
_BRANCH_ORDER = 2
_ROWS_PER_TASK = 250_000
# Fixed-point sums are order-independent, so ties between languages are reproducible across runs.
_UNITS_PER_BIT = 2.0**28
_PARTIAL_CODE_LENGTHS_SCHEMA = (
    "struct<bits: array<double>, rare: array<struct<gram: long, n: long>>>"
)


def code_lengths(text: Column, model: LanguageModel) -> Column:
    """Return the text's code length per language. The model's trees must hold all its counts."""
    if model.counts is not None:
        raise ValueError(
            "The trees hold only a part of this model; use code_length_table"
        )
    batch_fn = partial(_code_lengths, model.trees, model.order)
    return make_text_udf(batch_fn, "array<double>", lower=True)(text)


def code_length_table(
    texts: DataFrame, model: LanguageModel, store: Materializer
) -> DataFrame:
    """Compute the code lengths (``bits``) for each ``key`` using the model's ``counts`` table.

    Each ``key`` must identify a single ``text``. N-grams whose context is in the in-memory trees
    are scored map-side, so only the remaining n-grams are shuffled.
    """
    batch_fn = partial(_frequent_ngram_code_lengths, model.trees, model.order)
    partial_lengths = make_text_udf(batch_fn, _PARTIAL_CODE_LENGTHS_SCHEMA, lower=True)(
        "text"
    ).alias("coded")
    partial_df = store(
        texts.select("key", partial_lengths)
        .select("key", "coded.*")
        .dropDuplicates(["key"])
    )
    rare_df = _look_up(partial_df.select("key", F.inline("rare")), model)
    scaled_bits = (
        F.rint(F.col("bits")[i] * _UNITS_PER_BIT) for i in range(len(model.trees))
    )
    bits = F.array(
        *(F.sum(value.cast("long")) / _UNITS_PER_BIT for value in scaled_bits)
    )
    return (
        partial_df.select("key", "bits")
        .union(rare_df)
        .groupBy("key")
        .agg(bits.alias("bits"))
    )


def _look_up(rare_ngrams: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``bits`` for ``n`` occurrences of each key's ``gram``, using its branch's counts."""
    in_trunk = F.col("order") < _BRANCH_ORDER
    trunk = model.counts.filter(in_trunk).toArrow()
    combined_df = model.counts.filter(~in_trunk).unionByName(
        rare_ngrams, allowMissingColumns=True
    )
    branch_key = F.shiftright("gram", 8).bitwiseAND(256**_BRANCH_ORDER - 1)
    return (
        combined_df.repartition(combined_df.count() // _ROWS_PER_TASK + 1, branch_key)
        .sortWithinPartitions(F.isnull("lang"))
        .mapInArrow(
            partial(_rare_ngram_code_lengths, trunk, list(model.trees), model.order),
            combined_df.select(
                "key", F.lit(None).cast("array<double>").alias("bits")
            ).schema,
        )
    )


def _code_lengths(
    trees: Mapping[str, ContextTree], order: int, batch: TextBatch
) -> pa.Array:
    ngrams, inverse = _distinct_ngrams(batch, order)
    bits_by_language = (tree.code_lengths(ngrams)[inverse] for tree in trees.values())
    return _transpose_to_rows(
        [group_sums(bits, batch.bounds, np.float64) for bits in bits_by_language]
    )


def _frequent_ngram_code_lengths(
    trees: Mapping[str, ContextTree], order: int, batch: TextBatch
) -> pa.Array:
    """Score each text's n-grams that have an in-memory context, and count the rest as ``rare``.

    If any tree contains a context, languages whose trees lack it never saw it in training.
    """
    ngrams, inverse = _distinct_ngrams(batch, order)
    in_memory = np.any(
        [
            find_sorted_indices(tree.levels[-1].contexts, ngrams >> 8) >= 0
            for tree in trees.values()
        ],
        0,
    )
    bits_by_language = (
        (tree.code_lengths(ngrams) * in_memory)[inverse] for tree in trees.values()
    )
    sums = _transpose_to_rows(
        [group_sums(bits, batch.bounds, np.float64) for bits in bits_by_language]
    )
    rare_positions = np.flatnonzero(~in_memory[inverse])
    text_indices = np.searchsorted(batch.bounds, rare_positions, side="right") - 1
    pair_keys, counts = np.unique(
        text_indices * len(ngrams) + inverse[rare_positions], return_counts=True
    )
    offsets = np.searchsorted(pair_keys // len(ngrams), np.arange(len(batch) + 1))
    return records(
        bits=sums,
        rare=lists(records(gram=ngrams[pair_keys % len(ngrams)], n=counts), offsets),
    )


def _rare_ngram_code_lengths(
    trunk: pa.Table, languages: list[str], order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build context trees from a partition's counts, then score its n-grams batch by batch.

    All count rows must precede the rows to score, which have a null ``lang``.
    """
    count_tables, trees = [trunk], None
    for batch in batches:
        count_rows = batch.filter(batch["lang"].is_valid()).select(trunk.column_names)
        if len(count_rows):
            count_tables.append(pa.table(count_rows).cast(trunk.schema))
        query_rows = batch.filter(batch["lang"].is_null())
        if len(query_rows):
            trees = trees or build_context_trees(
                pa.concat_tables(count_tables), languages, order
            )
            ngrams, counts = query_rows["gram"].to_numpy(), query_rows["n"].to_numpy()
            bits = _transpose_to_rows(
                [tree.code_lengths(ngrams) * counts for tree in trees.values()]
            )
            yield pa.record_batch([query_rows["key"], bits], ["key", "bits"])


def _distinct_ngrams(batch: TextBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct n-grams and inverse indices, so each n-gram is scored only once."""
    encoded = pa.array(byte_ngrams(batch, order)).dictionary_encode()
    ngrams, sorted_indices = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return ngrams, sorted_indices[encoded.indices.to_numpy()]


def _transpose_to_rows(bits_by_language: list[np.ndarray]) -> pa.Array:
    bits = np.array(bits_by_language).T
    return lists(bits.ravel(), np.arange(len(bits) + 1) * len(bits_by_language))

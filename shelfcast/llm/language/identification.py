"""Predict a text's language from its per-language code lengths."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common.expressions import let
from shelfcast.llm.common.frames import (
    KeyBloomFilter,
    flatten_struct,
    unique_column_name,
    with_struct_fields,
)
from shelfcast.llm.language.coding import code_length_table, code_lengths
from shelfcast.llm.language.training import LanguageModel
from shelfcast.sources.sinks import scratch_tables, write_intermediate_table

UNDETERMINED = "und"
MIN_SCORE = 0.5
MAX_BITS_PER_BYTE = 8.0


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Predict each row's language, adding ``lang_pred``, ``score``, ``bits_per_byte`` and ``accepted``.

    The score is the predicted language's posterior probability under a uniform prior over the
    trained languages; ties are broken alphabetically. A text is accepted if its score is at least
    ``min_score`` and its code length in that language is at most ``max_bits_per_byte``. Scripts
    not seen in training exceed this limit.

    Rows are classified independently, using only their text. Text that is null or has no letters
    is labelled ``und`` with score 0 and rejected. If the model has no languages, every row is
    ``und``, and those containing a letter are accepted because there is no basis to reject them.
    """
    if model.counts is None:
        temp_col = unique_column_name(docs, "bits")
        scored_df = (
            docs.withColumn(temp_col, code_lengths(F.col("text"), model))
            if model.trees
            else docs
        )
        prediction = _verdict(
            F.col(temp_col), _text_features(), model, min_score, max_bits_per_byte
        )
        return with_struct_fields(scored_df, prediction).drop(temp_col)
    join_key = unique_column_name(docs, "key")
    temp_col = unique_column_name(docs, "verdict")
    with _predict_languages(docs, model, min_score, max_bits_per_byte) as predictions:
        lookup_df = write_intermediate_table(predictions, "languages").toDF(
            join_key, temp_col
        )
    return flatten_struct(
        docs.withColumn(join_key, _text_digest())
        .join(lookup_df, join_key, "left")
        .drop(join_key),
        temp_col,
    )


def drop_unknown_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Return the rows accepted by ``identify_language`` unchanged, shuffling few or none of them."""
    if model.counts is None:
        packed_df = docs.select(F.struct("*").alias("row"), "text")
        classified_df = identify_language(
            packed_df, model, min_score, max_bits_per_byte
        )
        return classified_df.filter("accepted").select("row.*")
    with _predict_languages(docs, model, min_score, max_bits_per_byte) as predictions:
        rejected = write_intermediate_table(
            predictions.filter("NOT verdict.accepted").select("digest"), "unknown"
        )
    join_key = unique_column_name(docs, "key")
    bloom_filter = KeyBloomFilter(rejected, "digest")
    keyed_df = docs.withColumn(join_key, _text_digest())
    false_positives = bloom_filter.passing(keyed_df, join_key).join(
        rejected.toDF(join_key), join_key, "left_anti"
    )
    return (
        bloom_filter.failing(keyed_df, join_key)
        .drop(join_key)
        .union(false_positives.drop(join_key))
    )


@contextmanager
def _predict_languages(
    docs: DataFrame, model: LanguageModel, min_score: float, max_bits_per_byte: float
) -> Iterator[DataFrame]:
    """Yield a DataFrame with the ``digest`` and prediction (``verdict``) of each distinct text.

    The DataFrame reads from scratch tables, so it is valid only inside the ``with`` block.
    """
    texts = docs.select(
        _text_features().withField("digest", _text_digest()).alias("key"), "text"
    )
    prediction = _verdict(
        F.col("bits"), F.col("key"), model, min_score, max_bits_per_byte
    )
    with scratch_tables(docs.sparkSession, "code-lengths") as store:
        yield code_length_table(texts, model, store).select(
            "key.digest", prediction.alias("verdict")
        )


def _text_digest() -> Column:
    """Return a 128-bit hash of the text, treating null as empty."""
    return F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))


def _text_features() -> Column:
    """Return a struct of the text's size in bytes and whether it contains a letter."""
    text = F.coalesce("text", F.lit(""))
    return F.struct(
        F.octet_length(text).alias("size"), text.rlike(r"\p{L}").alias("has_letter")
    )


def _verdict(
    bits: Column,
    features: Column,
    model: LanguageModel,
    min_score: float,
    max_bits_per_byte: float,
) -> Column:
    has_letter = features["has_letter"]

    def build_prediction(
        language: Column, score: Column, bits_per_byte: Column, accepted: Column
    ) -> Column:
        return F.struct(
            language.alias("lang_pred"),
            score.alias("score"),
            bits_per_byte.alias("bits_per_byte"),
            accepted.alias("accepted"),
        )

    def select_best_language(min_bits: Column) -> Column:
        best_index = (F.array_position(bits, min_bits) - 1).cast("int")
        score = 1 / F.aggregate(
            bits, F.lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
        )
        bits_per_byte = min_bits / (features["size"] + 1)
        accepted = (score >= min_score) & (bits_per_byte <= max_bits_per_byte)
        return build_prediction(
            F.lit(list(model.trees))[best_index], score, bits_per_byte, accepted
        )

    unknown = build_prediction(
        F.lit(UNDETERMINED), F.lit(0.0), F.lit(None).cast("double"), has_letter
    )
    if not model.trees:
        return unknown
    return F.when(has_letter, let(F.array_min(bits), select_best_language)).otherwise(
        unknown
    )

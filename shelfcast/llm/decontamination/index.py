"""Positional inverted index stored as a table, with phrase search via posting list joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.common.expressions import normalized_words
from shelfcast.llm.common.frames import KeyBloomFilter, document_key
from shelfcast.sources.sinks import Materializer

# Sentinel term for the end of a text. Words are never empty, so it cannot collide with one.
END_OF_TEXT = ""

# Word positions per block, one for each bit of a bigint.
_BLOCK_WORDS = 64


def index_postings(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Build a ``term``, ``doc``, ``position`` posting for every word and each ``END_OF_TEXT``.

    Positions are zero-based. Materialize the result before searching it. If the query terms are
    known, pass them as ``vocabulary`` to filter out nearly all other postings. Posting lists are
    never collected, so frequent terms need no skew handling.
    """
    terms = F.concat(normalized_words(F.col("text")), F.array(F.lit(END_OF_TEXT)))
    keyed_docs = docs.select(document_key(), "text")
    postings = keyed_docs.select("doc", F.posexplode(terms).alias("position", "term"))
    if vocabulary is None:
        return postings
    sentinel_df = docs.sparkSession.range(0, 1, 1, 1).select(F.lit(END_OF_TEXT))
    return KeyBloomFilter(vocabulary.select("term").union(sentinel_df), "term").passing(
        postings
    )


def find_phrases(
    postings: DataFrame, phrases: DataFrame, materialize: Materializer, slop: int = 0
) -> DataFrame:
    """Find all matches of ``phrases`` in the materialized postings.

    ``phrases`` holds unique ``phrase`` ids and their ``terms``. Each match has ``phrase``,
    ``length``, ``doc`` and ``start``, the start position implied by the phrase's rarest term. Every
    other term must occur within ``slop`` words of its expected position. ``drift`` is the largest
    of those distances, so exact matches have a drift of 0.

    The posting lists of the two rarest terms are intersected first. The other terms are only
    checked at the remaining candidate positions.
    """
    ranked_terms = materialize(_rank_terms_by_frequency(postings, phrases, materialize))
    match_keys = ["phrase", "length", "doc", "start"]
    candidates = materialize(
        _find_candidate_starts(postings, ranked_terms.filter("rarity <= 2"), slop)
    )
    expected_terms = candidates.join(
        ranked_terms.select("phrase", "offset", "term"), "phrase"
    ).withColumn("expected", F.col("start") + F.col("offset"))
    return (
        _proximity_join(
            expected_terms,
            KeyBloomFilter(candidates, "doc").passing(postings),
            ["doc", "term"],
            slop,
        )
        .groupBy(*match_keys, "offset")
        .agg(F.min("drift").alias("drift"))
        .groupBy(*match_keys)
        .agg(F.count("*").alias("found"), F.max("drift").alias("drift"))
        .filter(F.col("found") == F.col("length"))
        .drop("found")
    )


def _find_candidate_starts(
    postings: DataFrame, rarest_terms: DataFrame, slop: int
) -> DataFrame:
    """Return the distinct ``start`` positions consistent with each phrase's two rarest terms.

    Both posting lists are encoded as bitmaps of start positions per document block. The bitmaps
    are merged before the shuffle, so postings from duplicate rows are never joined to each other.
    """
    start = F.col("position") - F.col("offset")
    block_start = F.col("block") * _BLOCK_WORDS
    term_slop = F.when(F.col("rarity") == 1, 0).otherwise(slop)
    min_start = start - term_slop
    max_start = start + term_slop
    bitmask = _range_bitmask(min_start - block_start, max_start - block_start)
    rarest_bitmap, second_rarest_bitmap = (
        F.bit_or(F.when(F.col("rarity") == rank, bitmask)) for rank in (1, 2)
    )
    return (
        KeyBloomFilter(rarest_terms, "term")
        .passing(postings)
        .join(rarest_terms, "term")
        .withColumn("block", _explode_block_range(min_start, max_start))
        .groupBy("phrase", "length", "doc", "block")
        .agg(rarest_bitmap.bitwiseAND(second_rarest_bitmap).alias("starts"))
        .filter("starts != 0")
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_WORDS - 1))))
        .filter(F.getbit("starts", "bit") == 1)
        .select(
            "phrase",
            "length",
            "doc",
            (block_start + F.col("bit")).cast("int").alias("start"),
        )
    )


def _explode_block_range(first: Column, last: Column) -> Column:
    """Explode to one row per block that overlaps the position range ``[first, last]``."""
    return F.explode(
        F.sequence(F.floor(first / _BLOCK_WORDS), F.floor(last / _BLOCK_WORDS))
    )


def _range_bitmask(first: Column, last: Column) -> Column:
    """Return a bitmask with bits ``first`` through ``last`` set, clipped to the block."""
    all_ones = F.lit(-1).cast("long")
    left_shift, right_shift = (
        F.greatest(n, F.lit(0)).cast("int") for n in (first, _BLOCK_WORDS - 1 - last)
    )
    start_mask = F.call_function("shiftleft", all_ones, left_shift)
    return start_mask.bitwiseAND(
        F.call_function("shiftrightunsigned", all_ones, right_shift)
    )


def _proximity_join(
    expected_terms: DataFrame, postings: DataFrame, join_keys: Sequence[str], slop: int
) -> DataFrame:
    """Range join ``expected`` to the ``position`` values within ``slop``, binned by block."""
    expected = F.col("expected")
    binned_postings = postings.withColumn(
        "block", F.floor(F.col("position") / _BLOCK_WORDS)
    )
    return (
        expected_terms.withColumn(
            "block", _explode_block_range(expected - slop, expected + slop)
        )
        .join(binned_postings, [*join_keys, "block"])
        .withColumn("drift", F.abs(F.col("position") - expected))
        .filter(F.col("drift") <= slop)
    )


def _rank_terms_by_frequency(
    postings: DataFrame, phrases: DataFrame, materialize: Materializer
) -> DataFrame:
    """Rank each phrase's terms by corpus frequency, rarest first.

    Phrases with a term that is not in the index are dropped. The term of a single-word phrase is
    duplicated so that every phrase has a second-rarest term.
    """
    frequencies = materialize(
        postings.groupBy("term").agg(F.count("*").alias("frequency"))
    )
    phrase_window = Window.partitionBy("phrase")
    repeat_count = F.when(F.col("length") == 1, 2).otherwise(1)
    return (
        phrases.select(
            "phrase",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        .join(frequencies, "term")
        .withColumn("indexed", F.count("*").over(phrase_window))
        .filter(F.col("indexed") == F.col("length"))
        .withColumn("term", F.explode(F.array_repeat("term", repeat_count)))
        .withColumn(
            "rarity", F.row_number().over(phrase_window.orderBy("frequency", "offset"))
        )
        .select("phrase", "length", "offset", "term", "rarity")
    )

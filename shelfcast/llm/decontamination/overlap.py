"""Measure each document's overlap with a benchmark, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common.expressions import let, normalized_words
from shelfcast.llm.common.frames import join_document_attributes, unique_column_name
from shelfcast.llm.common.intervals import merge_intervals
from shelfcast.llm.decontamination.index import (
    END_OF_TEXT,
    find_phrases,
    index_postings,
)
from shelfcast.sources.sinks import (
    Materializer,
    scratch_tables,
    write_intermediate_table,
)

WINDOW_WORDS = 13
MIN_PERCENT = 5


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    slop: int = 2,
) -> DataFrame:
    """Return benchmark contamination metrics for each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Documents are searched for every
    n-gram of ``window`` words in each item, or for the whole item if it is shorter.

    The result has ``doc``, ``doc_id`` and ``n_words``, plus:

    - ``n_hit``: the number of words covered by exact matches.
    - ``spans``: the word ranges covered by exact matches.
    - ``items``: the sorted IDs of items with an exact match.
    - ``near_items``: items that match only with words displaced by up to ``slop`` positions.
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_percent`` of ``n_words``.

    Null text is treated as empty in both inputs. Duplicate documents get the same result, IDs may
    be null, and duplicate items count once. Items with a null ID produce hits but are not listed.
    """
    with scratch_tables(docs.sparkSession, "benchmark-index") as store:
        metrics = _measure_overlap(docs, benchmark, window, min_percent, slop, store)
        return write_intermediate_table(metrics, "contamination")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags, preserving the input columns."""
    flag_col = unique_column_name(docs, "contaminated")
    with scratch_tables(docs.sparkSession, "benchmark-index") as store:
        metrics = _measure_overlap(
            docs, benchmark, window, min_percent, slop=0, store=store
        )
        contaminated = metrics.filter("contaminated").select("doc").distinct()
        flags = write_intermediate_table(
            contaminated.withColumn(flag_col, F.lit(True)), "contaminated"
        )
    return (
        join_document_attributes(docs, flags).filter(F.isnull(flag_col)).drop(flag_col)
    )


def _measure_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    slop: int,
    store: Materializer,
) -> DataFrame:
    """Return the overlap metrics as a lazy DataFrame so Spark can prune unused columns."""
    ngrams = store(_extract_benchmark_ngrams(benchmark, window))
    phrases = store(
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
    phrase_items = ngrams.join(phrases, "terms").drop("terms")
    postings = store(
        index_postings(docs, phrases.select(F.explode("terms").alias("term")))
    )
    matches = store(find_phrases(postings, phrases, store, slop))
    is_exact = F.col("drift") == 0

    exact_spans = matches.filter(is_exact).withColumn(
        "end", F.col("start") + F.col("length")
    )
    hits = (
        merge_intervals(exact_spans, "doc")
        .groupBy("doc")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
    matched_items = (
        matches.groupBy("doc", "phrase")
        .agg(F.min("drift").alias("drift"))
        .join(phrase_items, "phrase")
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
                "items"
            ),
            F.sort_array(F.collect_set("item_id")).alias("matched"),
        )
    )
    word_count = F.col("position").cast("long")
    hit_count = F.zeroifnull("n_hit")
    return (
        postings.filter(F.col("term") == END_OF_TEXT)
        .join(hits, "doc", "left")
        .join(matched_items, "doc", "left")
        .select(
            "doc",
            F.col("doc.id").alias("doc_id"),
            word_count.alias("n_words"),
            hit_count.alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("items", F.array()).alias("items"),
            F.coalesce(F.array_except("matched", "items"), F.array()).alias(
                "near_items"
            ),
            ((hit_count > 0) & (100 * hit_count >= min_percent * word_count)).alias(
                "contaminated"
            ),
        )
    )


def _extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - ngram_size + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(words, start, ngram_size))

    terms = F.explode(let(normalized_words(F.col("text")), build_ngrams)).alias("terms")
    return benchmark.select("item_id", terms).filter(F.size("terms") > 0).distinct()

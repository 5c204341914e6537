"""Train per-language models by counting byte n-grams over a full labelled corpus."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.common.batches import TextBatch, iter_text_slices
from shelfcast.llm.language.ppm import MAX_ORDER, ContextTree, byte_ngrams, ngram_mask
from shelfcast.sources.sinks import write_intermediate_table

_STEPS_PER_DOUBLING = 16


@dataclass(frozen=True)
class LanguageModel:
    """Per-language context trees, with contexts of up to ``order`` bytes.

    A context is either in the trees with all its counts for every language, or omitted entirely.
    If any are omitted, ``counts`` is the complete materialized count table, with columns ``lang``,
    ``order``, ``gram`` and ``n``.
    """

    trees: Mapping[str, ContextTree]
    order: int
    counts: DataFrame | None = None


def fit_language_model(
    docs: DataFrame, order: int = 4, max_grams: int = 1_000_000
) -> LanguageModel:
    """Fit a model on the full, ASCII-lowercased ``text`` of every row with a ``lang`` label.

    All n-grams are counted and retained. The trees are sent to every task and hold at most
    ``max_grams`` n-grams in total, taken from the most frequent contexts. The rest are looked up
    in a table, so the limit affects performance but not code lengths. Rows with a null language
    or text are ignored, and duplicate rows are counted each time.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}")
    partial_counts = (
        docs.select(F.col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(partial(_count_ngrams, order), "lang string, gram long, n long")
    )
    suffixes = F.array(
        *(F.col("gram").bitwiseAND(ngram_mask(k)) for k in range(order + 1))
    )
    context_total = F.sum("n").over(
        Window.partitionBy("order", F.shiftright("gram", 8))
    )
    counts = write_intermediate_table(
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", "n", F.posexplode(suffixes).alias("order", "gram"))
        .groupBy("lang", "order", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rarity", F.ceil(-F.log2(context_total) * _STEPS_PER_DOUBLING)),
        "language-counts",
    )
    histogram = sorted(
        counts.groupBy("rarity").agg(F.count("*"), F.collect_set("lang")).collect()
    )
    languages = sorted(
        {lang for _, _, bucket_languages in histogram for lang in bucket_languages}
    )
    # Split on rarity so an in-memory context keeps its suffixes, which are at least as frequent.
    running_totals = accumulate(ngram_count for _, ngram_count, _ in histogram)
    overflow_rarities = [
        bucket.rarity
        for bucket, total in zip(histogram, running_totals, strict=True)
        if total > max_grams
    ]
    frequent_counts = (
        counts.filter(F.col("rarity") < overflow_rarities[0])
        if overflow_rarities
        else counts
    )
    trees = build_context_trees(
        frequent_counts.drop("rarity").toArrow(), languages, order
    )
    return LanguageModel(
        trees, order, counts.drop("rarity") if overflow_rarities else None
    )


def build_context_trees(
    counts: pa.Table, languages: Iterable[str], order: int
) -> dict[str, ContextTree]:
    """Build a tree per language. ``counts`` must be complete for each context and its suffixes."""
    sorted_counts = counts.sort_by("gram")

    def get_level_counts(
        language: str, level_order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = sorted_counts.filter(
            (pc.field("lang") == language) & (pc.field("order") == level_order)
        )
        return rows["gram"].to_numpy(), rows["n"].to_numpy()

    return {
        lang: ContextTree([get_level_counts(lang, k) for k in range(order + 1)])
        for lang in languages
    }


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, texts = batch.columns
        for language in languages.unique():
            for text_slice in iter_text_slices(
                texts.filter(pc.equal(languages, language))
            ):
                ngrams = pa.array(byte_ngrams(TextBatch(text_slice, lower=True), order))
                distinct_ngrams, counts = ngrams.value_counts().flatten()
                columns = [
                    pa.repeat(language, len(distinct_ngrams)),
                    distinct_ngrams,
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "gram", "n"])

"""Mix sources according to target weights, using only built-in Spark functions.

Each document gets a pseudorandom hash key. Each source is sampled in key order until the running
total of document sizes reaches its token budget. Small sources are repeated over multiple epochs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.common.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    uniform_hash,
)
from shelfcast.llm.common.frames import flatten_struct, unique_column_name, with_text
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.sources.sinks import scratch_tables, write_intermediate_table

_RANGES_PER_PARTITION = 4


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order, nulls last."""
    order_by = [F.asc_nulls_last("source")]
    ranked_sources = add_row_numbers(
        docs.select("source").distinct(), [], order_by, "place"
    )
    weight = F.array(*map(F.lit, cycle))[
        ((F.col("place") - 1) % len(cycle)).cast("int")
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def allocate_source_tokens(
    docs: DataFrame,
    weights: DataFrame,
    total: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Allocate a token budget across weighted sources and their documents.

    ``docs`` must have ``doc_id``, ``source`` and ``size`` (token count). The result adds
    ``source_size``, ``target`` (the source's budget) and ``taken`` (tokens sampled from the row).

    The ``total`` budget defaults to the corpus size and is split by each ``source``'s ``weight``
    in ``weights``. Sources are capped at ``max_epochs`` epochs, with any shortfall redistributed
    to the others. A source's ``taken`` sums exactly to its rounded target, so one of its documents
    may be truncated.

    Null is treated as a separate source. Sources without a positive weight contribute nothing,
    and duplicate weight entries are summed. Null or negative sizes count as 0. Duplicate rows and
    rows with a null ID are treated like any other; ties on the hash key are broken by size.
    """
    spark = docs.sparkSession
    num_ranges = _RANGES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    sort_key = uniform_hash(F.lit(seed), "doc_id", size)
    # Keys are uniformly distributed, so equal-width ranges partition sources evenly without sampling.
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        _source_key(),
        F.floor(sort_key * num_ranges).alias("range"),
        sort_key.alias("key"),
        "doc_id",
        size.alias("size"),
    )
    with scratch_tables(spark, "mix") as store:
        range_sizes = store(
            keyed_df.groupBy("source", "range").agg(F.sum("size").alias("size"))
        )
        source_weights = weights.groupBy(_source_key()).agg(
            F.sum("weight").alias("weight")
        )
        sources = store(
            range_sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights, "source", "left")
            .withColumn(
                "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
            )
        )
        range_offsets = write_intermediate_table(
            range_sizes.withColumn(
                "range_start", _exclusive_running_size(["source"], ["range"])
            )
            .drop("size")
            .join(_with_targets(sources, total, max_epochs), "source"),
            "mix-ranges",
        )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    doc_offset = F.col("range_start") + _exclusive_running_size(
        ["source", "range"], ["key", "size", "doc_id"]
    )
    partial_epoch_tokens = F.least(
        F.greatest(budget % epoch_size - doc_offset, F.lit(0)), "size"
    )
    allocated_tokens = (
        F.call_function("div", budget, epoch_size) * F.col("size")
        + partial_epoch_tokens
    )
    temp_col = unique_column_name(docs, "mix")
    allocation = F.struct(
        "source_size", "target", allocated_tokens.alias("taken")
    ).alias(temp_col)
    return flatten_struct(
        keyed_df.join(range_offsets, ["source", "range"]).select("row.*", allocation),
        temp_col,
    )


def build_mixed_corpus(allocations: DataFrame) -> DataFrame:
    """Expand ``allocate_source_tokens`` output into one training row per document and ``epoch``.

    Sizes must be word counts. Partially sampled documents are truncated after the last allocated
    word, ``taken`` becomes the row's word count, and documents with no allocation are dropped.
    """
    num_epochs = F.expr("(taken + size - 1) div size").cast("int")
    exploded_df = (
        allocations.filter(F.col("taken") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_epochs - 1)))
        .withColumn(
            "taken", F.least("size", F.col("taken") - F.col("epoch") * F.col("size"))
        )
    )
    prefix_pattern = F.format_string(
        f"^(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{%d}}+", "taken"
    )
    truncated_text = F.when(
        F.col("taken") < F.col("size"), F.regexp_substr("text", prefix_pattern)
    )
    return with_text(exploded_df, truncated_text.otherwise(F.col("text")))


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("source")


def _exclusive_running_size(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("size").over(preceding_rows), F.lit(0))


def _with_targets(sources: DataFrame, total: int | None, max_epochs: int) -> DataFrame:
    """Compute token targets, iteratively redistributing capped sources' shortfall by weight."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    quota, prev_capped_count = F.lit(0.0), -1
    while True:
        is_capped = capacity < quota
        capped_count, capped_tokens, uncapped_weight, corpus_size = sources.agg(
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, capacity))),
            F.sum(F.when(~is_capped, weight)),
            F.sum("source_size"),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.select(
                "source", "source_size", F.least(capacity, quota).alias("target")
            )
        budget = corpus_size if total is None else total
        quota = (budget - capped_tokens) * weight / uncapped_weight
        prev_capped_count = capped_count

"""Exact set containment join between text blocks and templates (based on Xiao et al., 2008).

Blocks come in several sizes and overlap by 50%. Each template is compared with blocks at least
twice its length, so every occurrence fits within a single block, even if it spans lines.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.licenses.tokens import token_set, word_hashes
from shelfcast.sources.tables import create_small_dataframe

_TEMPLATE_SCHEMA = (
    "template int, label string, stride long, needed int, ranks array<int>"
)
# Allow for extra words that a license notice adds to its template.
_STRETCH_FACTOR = 1.25


def find_template_matches(
    tokenized_docs: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Find all blocks containing at least a ``threshold`` fraction of a template's distinct tokens.

    ``tokenized_docs`` is a materialized table with ``doc`` and ``tokens`` columns. Each match has
    ``doc``, ``label``, ``containment``, and the block's ``start`` and exclusive ``end`` word
    offsets. All collected or broadcast data is bounded by the size of the templates.
    """
    spark = tokenized_docs.sparkSession
    min_containment = Fraction(threshold).limit_denominator(10_000)
    token_sets = [token_set(text) for _, text in templates]
    occurrences = tokenized_docs.select("doc", F.inline("tokens"))
    token_counts = dict(occurrences.groupBy("token").count().collect())
    sorted_tokens = sorted(
        set().union(*token_sets), key=lambda token: (token_counts.get(token, 0), token)
    )
    rank_by_token = {token: rank for rank, token in enumerate(sorted_tokens)}

    template_rows = []
    token_rows = set()
    prefix_rows = set()
    for index, ((label, text), tokens) in enumerate(
        zip(templates, token_sets, strict=True)
    ):
        stride = 2 ** math.ceil(math.log2(_STRETCH_FACTOR * len(word_hashes(text))))
        min_overlap, ranks = math.ceil(min_containment * len(tokens)), sorted(
            rank_by_token[token] for token in tokens
        )
        template_rows.append((index, label, stride, min_overlap, ranks))
        token_rows |= {(token, rank_by_token[token], stride) for token in tokens}
        prefix_rows |= {
            (sorted_tokens[rank],) for rank in ranks[: len(ranks) - min_overlap + 1]
        }

    # Prefix filter: a block with none of a template's rarest tokens cannot reach the threshold.
    prefix = F.slice("ranks", 1, F.size("ranks") - F.col("needed") + 1)
    prefixes = create_small_dataframe(spark, template_rows, _TEMPLATE_SCHEMA).select(
        "*", F.posexplode(prefix).alias("template_place", "rank")
    )
    prefix_tokens = F.broadcast(
        create_small_dataframe(spark, prefix_rows, "token long")
    )
    candidate_docs = (
        occurrences.join(prefix_tokens, "token", "left_semi").select("doc").distinct()
    )
    blocks = _build_token_blocks(
        tokenized_docs.join(candidate_docs, "doc", "left_semi"),
        create_small_dataframe(spark, token_rows, "token long, rank int, stride long"),
    )
    overlap = F.size(F.array_intersect("held", "ranks"))
    return (
        blocks.select("*", F.posexplode("held").alias("block_place", "rank"))
        .join(F.broadcast(prefixes), ["stride", "rank"])
        # Length filter, then positional filter: enough tokens must follow the shared one.
        .filter(F.size("held") >= F.col("needed"))
        .filter(F.size("held") - F.col("block_place") >= F.col("needed"))
        # Verify each pair only once, at its first shared token.
        .filter(~F.arrays_overlap(F.slice("ranks", 1, "template_place"), "held"))
        .filter(overlap >= F.col("needed"))
        .select(
            "doc",
            "start",
            (F.col("start") + 2 * F.col("stride")).alias("end"),
            "label",
            (overlap / F.size("ranks")).alias("containment"),
        )
    )


def _build_token_blocks(
    tokenized_docs: DataFrame, token_lookup: DataFrame
) -> DataFrame:
    """Group tokens into blocks two strides long, with their sorted distinct ranks in ``held``."""
    block_start = F.col("position") - F.col("position") % F.col("stride")
    return (
        tokenized_docs.select("doc", F.inline("tokens"))
        .join(F.broadcast(token_lookup), "token")
        .withColumn(
            "start", F.explode(F.array(block_start, block_start - F.col("stride")))
        )
        .filter("start >= 0")
        .groupBy("doc", "stride", "start")
        .agg(F.sort_array(F.collect_set("rank")).alias("held"))
    )

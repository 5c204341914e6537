"""Propagate confidence from seed identifiers through the graph of patterns and instances.

As in Snowball (Agichtein and Gravano, 2000), a pattern's confidence comes from the instances it
matches, and an instance's confidence comes from its highest-scoring pattern.
"""

from decimal import Decimal
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.pii.mentions import DISCOVERED, hash_identifier
from shelfcast.sources.sinks import Materializer

# Decimal sums are order-independent, so results are deterministic for patterns at the threshold.
_CONFIDENCE_TYPE = "decimal(5, 4)"
# Limits false positives: in a large corpus, every common date or number matches some trusted
# pattern by chance.
_MIN_SUPPORT_RATIO = 0.5


def bootstrap_pii_mentions(
    mentions: DataFrame,
    known: DataFrame | None,
    materialize: Materializer,
    min_confidence: float,
    max_iterations: int | None,
) -> DataFrame:
    """Filter the materialized ``mentions`` to those classified as PII, and add ``confidence``.

    A context is *supported* if it is labelled or has a trusted pattern. An instance is *trusted* in
    every context if it is well-formed, appears in the ``value`` column of ``known``, or is
    supported in at least half of its distinct contexts.

    A pattern's confidence is the mean over its distinct instances, smoothed with one
    zero-confidence pseudo-instance, so it needs several instances to become trusted. Instances
    found by trusted patterns contribute to pattern scores in the next iteration. Iteration stops
    when the confidences converge, or after ``max_iterations`` if set.
    """
    seeds = mentions.filter(F.col("kind") != DISCOVERED).select("instance")
    if known is not None:
        seeds = seeds.union(
            known.select(hash_identifier(F.col("value").cast("string")))
        )
    pattern = F.explode_outer("patterns").alias("pattern")
    # Materialize both sides of each join so that Spark can split skewed join keys.
    occurrences = materialize(
        mentions.select("instance", "context", "labelled", pattern).distinct()
    )
    edges = materialize(occurrences.select("instance", "pattern").dropna().distinct())

    contexts = _score_contexts(
        occurrences.withColumn("confidence", F.lit(None).cast(_CONFIDENCE_TYPE))
    )
    trusted_instances = materialize(_score_instances(contexts, seeds))
    instance_totals = _confidence_totals(trusted_instances)
    pattern_totals = (0, None)
    for _ in islice(count(), max_iterations):
        trusted_patterns = materialize(
            edges.join(trusted_instances, "instance", "left")
            .groupBy("pattern")
            .agg(
                (F.sum("confidence") / (F.count("*") + 1))
                .cast(_CONFIDENCE_TYPE)
                .alias("confidence")
            )
            .filter(F.col("confidence") >= min_confidence)
        )
        # Both sets and their confidences grow monotonically in discrete steps, so unchanged totals
        # imply convergence. Counts alone are not enough: a higher confidence can still push another
        # pattern over the threshold.
        previous_totals = pattern_totals
        pattern_totals = _confidence_totals(trusted_patterns)
        if pattern_totals == previous_totals:
            break
        contexts = _score_contexts(
            occurrences.join(trusted_patterns, "pattern", "left")
        )
        trusted_instances = materialize(_score_instances(contexts, seeds))
        previous_totals = instance_totals
        instance_totals = _confidence_totals(trusted_instances)
        if instance_totals == previous_totals:
            break

    supported_contexts = materialize(
        contexts.select("context", F.col("confidence").alias("in_context")).dropna()
    )
    return (
        mentions.join(supported_contexts, "context", "left")
        .join(trusted_instances, "instance", "left")
        .withColumn("confidence", F.greatest("confidence", "in_context"))
        .filter(F.isnotnull("confidence"))
        .select("doc", "kind", "start", "end", "confidence")
    )


def _confidence_totals(scores: DataFrame) -> tuple[int, Decimal | None]:
    return tuple(scores.agg(F.count("*"), F.sum("confidence")).first())


def _score_contexts(occurrences: DataFrame) -> DataFrame:
    """Score each context: 1 if labelled, else its highest pattern confidence, or null if none."""
    confidence = (
        F.when(F.col("labelled"), 1)
        .otherwise(F.col("confidence"))
        .cast(_CONFIDENCE_TYPE)
    )
    return occurrences.groupBy("instance", "context").agg(
        F.max(confidence).alias("confidence")
    )


def _score_instances(contexts: DataFrame, seeds: DataFrame) -> DataFrame:
    has_min_support = F.count("confidence") >= _MIN_SUPPORT_RATIO * F.count("*")
    confidence = F.when(F.bool_or("seed"), 1).when(has_min_support, F.max("confidence"))
    return (
        contexts.unionByName(
            seeds.withColumn("seed", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("instance")
        .agg(confidence.cast(_CONFIDENCE_TYPE).alias("confidence"))
        .dropna()
    )

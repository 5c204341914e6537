"""Allow or block pages by URL.

Curated rules take precedence. Unmatched URLs are classified by logistic regression on hashed
character n-grams of the host and path. The model is fitted with MLlib and applied as a native
column expression, so scoring needs no shuffle or Python UDF.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common.expressions import ascii_lower, let
from shelfcast.llm.common.frames import bounded_sample, with_struct_fields
from shelfcast.sources.sinks import scratch_tables

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression for blocking URLs, with one weight per n-gram hash bucket."""

    weights: Sequence[float]
    intercept: float
    gram_sizes: Sequence[int]

    def block_probability(self) -> Column:
        """Predict the block probability from the ``host`` and ``path`` columns."""

        def compute_margin(weights: Column) -> Column:
            return F.aggregate(
                _hashed_ngrams(self.gram_sizes),
                F.lit(self.intercept),
                lambda acc, ngram: acc
                + weights[F.pmod(F.hash(ngram), F.size(weights))],
            )

        # One string that Spark constant-folds into an array is far cheaper than a literal per weight.
        weight_array = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast(
            "array<double>"
        )
        return 1 / (1 + F.exp(-let(weight_array, compute_margin)))


def parse_urls(pages: DataFrame) -> DataFrame:
    """Add the lower-cased ``host`` and the ``path`` of ``url``; both are empty without ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": host, "path": path})
    return parsed_df.withColumn("host", ascii_lower(F.col("host")))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Ties go to the rule listed first.
    """
    matched_rule = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in reversed(sorted(rules, key=lambda rule: -len(rule.name))):
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        outcome = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = F.when(
            host_matches & F.col("path").startswith(rule.path), outcome
        ).otherwise(matched_rule)
    return with_struct_fields(parse_urls(pages), matched_rule)


def fit_url_model(
    labelled_df: DataFrame,
    gram_sizes: Sequence[int] = (3, 4, 5),
    n_buckets: int = 1 << 14,
    regularisation: float = 0.001,
    max_examples: int = 20_000,
) -> UrlModel:
    """Fit a URL classifier on a DataFrame with ``url`` and ``verdict`` columns.

    At most ``max_examples`` distinct (host, path) pairs are sampled by hash. Verdicts other than
    allow or block are ignored, and a URL with both is treated as blocked. With only one class the
    model always predicts that class, and with no examples it allows everything.
    """
    examples = (
        parse_urls(labelled_df.filter(F.col("verdict").isin(ALLOW, BLOCK)))
        .groupBy("host", "path")
        .agg(F.max((F.col("verdict") == BLOCK).cast("double")).alias("label"))
    )
    with scratch_tables(labelled_df.sparkSession, "url-examples") as materialize:
        sample_df = materialize(bounded_sample(examples, max_examples, "host", "path"))
        n_blocked, n_allowed = sample_df.agg(
            *(F.count_if(F.col("label") == y) for y in (1, 0))
        ).first()
        if not n_blocked or not n_allowed:
            return UrlModel(
                [0.0], math.log((n_blocked + 1) / (n_allowed + 1)), gram_sizes
            )
        # For bigint terms, HashingTF assigns the same bucket as SQL's ``hash`` does at scoring time.
        features_df = HashingTF(
            numFeatures=n_buckets, inputCol="grams", outputCol="features"
        ).transform(
            sample_df.select("label", _hashed_ngrams(gram_sizes).alias("grams"))
        )
        model = LogisticRegression(
            regParam=regularisation, standardization=False, maxIter=50, tol=1e-4
        ).fit(features_df)
    return UrlModel(
        model.coefficients.toArray().round(6).tolist(), model.intercept, gram_sizes
    )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability``.

    A page with no matching rule is blocked if that probability exceeds ``threshold``. Each row,
    including duplicates, is classified independently on its full URL. A null URL has an empty host
    and path, which the model scores like any other.
    """
    scored_df = apply_rules(pages, rules).withColumn(
        "block_probability", model.block_probability()
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored_df.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _hashed_ngrams(sizes: Sequence[int]) -> Column:
    """Hash every character n-gram of ``host`` and ``path``, each padded with boundary markers."""

    def hash_ngrams(column: str, chars: Column, size: int) -> Column:
        start_chars = F.slice(chars, 1, F.greatest(F.size(chars) - size + 1, F.lit(0)))
        return F.transform(
            start_chars,
            lambda _, start: F.xxhash64(
                F.lit(column), *(chars[start + i] for i in range(size))
            ),
        )

    def hash_column_ngrams(column: str) -> Column:
        padded_chars = F.split(F.concat(F.lit("^"), F.col(column), F.lit("$")), "")
        return let(
            padded_chars,
            lambda chars: F.concat(*(hash_ngrams(column, chars, n) for n in sizes)),
        )

    return F.concat(hash_column_ngrams("host"), hash_column_ngrams("path"))

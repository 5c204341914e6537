"""Exact summary statistics for large groups, and helpers for unpivoting features to long format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import number
from shelfcast.operators.ranking import add_running_totals
from shelfcast.sources.tables import create_small_dataframe


def describe_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, ``min``, exact percentiles and ``max`` per group.

    Args:
        percentiles: Mapping of output column name to quantile. Each is interpolated linearly at
            position ``quantile * (n - 1)`` of the sorted values, so 0.5 is the usual median.
        weight: Optional frequency weight column, giving the number of observations per row.

    Null values are ignored. Spark's ``percentile`` holds all distinct values of a group in one
    task's memory; here they are ranked in slices, and only those at the required ranks are kept.
    """
    value_counts_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*group_cols, F.col(value_col).cast("double").alias("value"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("n"))
        .withColumn("mass", F.col("value") * F.col("n"))
    )
    ranked_df = add_running_totals(
        value_counts_df, group_cols, ["value"], ["n", "mass"]
    )

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("n_so_far") > index, F.col("value")))

    def percentile(quantile: float) -> Column:
        position = (F.col("n_total") - 1) * quantile
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    deviation = F.col("value") - F.col("mass_total") / F.col("n_total")
    variance = F.try_divide(F.sum(deviation * deviation * F.col("n")), F.sum("n") - 1)
    return ranked_df.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum("n")).alias("n"),
        (F.sum("mass") / F.sum("n")).alias("mean"),
        F.sqrt(variance).alias("std"),
        F.min("value").alias("min"),
        *(percentile(quantile).alias(name) for name, quantile in percentiles.items()),
        F.max("value").alias("max"),
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot to one row per input row and feature, with ``feature_no`` and ``value`` (null if missing).

    Aggregate the result immediately to avoid shuffling the long-format rows.
    """
    values = F.array(*map(number, features))
    return df.select(*keep, F.posexplode(values).alias("feature_no", "value"))


def add_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``feature_no`` index with the corresponding ``feature`` name."""
    feature_name = F.lit(list(features))[F.col("feature_no")]
    return df.withColumn("feature_no", feature_name).withColumnRenamed(
        "feature_no", "feature"
    )


def reindex_by_feature(
    feature_stats_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Like ``add_feature_names`` for one row per feature, adding a row of nulls for each missing one."""
    names_df = create_small_dataframe(
        feature_stats_df.sparkSession,
        enumerate(features),
        "feature_no int, feature string",
    )
    return names_df.join(feature_stats_df, "feature_no", "left").drop("feature_no")

"""Approximate distinct counts and quantiles using low-cost, mergeable HLL and KLL sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.predictions import absolute_error
from shelfcast.functions.stock import is_zero
from shelfcast.functions.values import normalized_department
from shelfcast.model.metrics import ERROR_PERCENTILES
from shelfcast.operators.statistics import reindex_by_feature, unpivot_features
from shelfcast.sources.schemas import RAW_FEATURES

# HyperLogLog with 2**14 registers: at most 16 KB, with a standard error of 0.8%.
HLL_PRECISION = 14
# KLL values per level: about 200 KB per sketch, with rank error within 0.04% at 99% confidence.
KLL_SIZE = 8192
_MERGE_BUCKETS = 64


def _build_sku_sketch(only: Column | None = None) -> Column:
    sku = F.col("itemsku")
    return F.hll_sketch_agg(sku if only is None else F.when(only, sku), HLL_PRECISION)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count independently of row order, partitioning and duplicates.

    The sketch is unioned with itself because an unmerged sketch uses an order-dependent estimator.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_sku_counts(panel: DataFrame) -> DataFrame:
    """Count rows and estimate distinct and out-of-stock SKUs, cubed by department and day."""
    base_sketches = panel.groupBy(
        normalized_department().alias("department"), "daydate"
    ).agg(
        F.count("*").alias("row_count"),
        _build_sku_sketch().alias("skus"),
        _build_sku_sketch(only=is_zero()).alias("skus_out"),
    )
    return base_sketches.cube("department", "daydate").agg(
        F.sum("row_count").alias("row_count"),
        _estimate_distinct_count(F.hll_union_agg("skus")).alias("skus"),
        _estimate_distinct_count(F.hll_union_agg("skus_out")).alias("skus_out"),
    )


def build_daily_stockout_summaries(panel: DataFrame) -> DataFrame:
    """Count zero-balance rows and build an HLL sketch of their SKUs per store and day."""
    return panel.groupBy("storeid", "daydate").agg(
        F.count_if(is_zero()).alias("zero_rows"),
        _build_sku_sketch(only=is_zero()).alias("sketch"),
    )


def estimate_trailing_stockouts(
    daily_summaries: DataFrame, window_days: int = 7
) -> DataFrame:
    """Sum zero-balance rows and estimate out-of-stock SKUs per store over a trailing window."""
    trailing_window = (
        Window.partitionBy("storeid")
        .orderBy(F.unix_date("daydate"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_summaries.select(
        "storeid",
        "daydate",
        F.sum("zero_rows").over(trailing_window).alias("zero_rows"),
        _estimate_distinct_count(F.hll_union_agg("sketch").over(trailing_window)).alias(
            "skus_out"
        ),
    )


def _estimate_percentiles(
    df: DataFrame, group_col: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return the exact count ``n`` and approximate quantiles ``cuts`` of ``value`` per group.

    Sketches are merged in two stages so that no single task receives a sketch from every task.
    """
    merge_bucket = (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane")
    merged_sketch = F.kll_merge_agg_double("sketch", KLL_SIZE)
    return (
        df.filter(F.isnotnull("value"))
        .select(group_col, merge_bucket, "value")
        .groupBy(group_col, "lane")
        .agg(F.kll_sketch_agg_double("value", KLL_SIZE).alias("sketch"))
        .groupBy(group_col)
        .agg(
            F.kll_sketch_get_n_double(merged_sketch).alias("n"),
            F.kll_sketch_get_quantile_double(
                merged_sketch, F.lit(list(probabilities))
            ).alias("cuts"),
        )
    )


def estimate_error_percentiles(eval_df: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of the absolute error for each run."""
    errors = eval_df.select("run_id", absolute_error().alias("value"))
    estimates = _estimate_percentiles(
        errors, "run_id", list(ERROR_PERCENTILES.values())
    )
    percentile_cols = (
        F.col("cuts")[index].alias(name) for index, name in enumerate(ERROR_PERCENTILES)
    )
    return estimates.select("run_id", "n", *percentile_cols)


def estimate_feature_deciles(
    panel: DataFrame, features: Sequence[str] = RAW_FEATURES
) -> DataFrame:
    """Estimate the nine deciles of each feature, returning null for features with no values."""
    probabilities = [decile / 10 for decile in range(1, 10)]
    estimates = _estimate_percentiles(
        unpivot_features(panel, features), "feature_no", probabilities
    )
    return (
        reindex_by_feature(estimates, features)
        .withColumn(
            "decile", F.explode(F.sequence(F.lit(1), F.lit(len(probabilities))))
        )
        .select(
            "feature",
            "decile",
            F.zeroifnull("n").alias("n"),
            F.element_at("cuts", F.col("decile")).alias("cut_value"),
        )
    )

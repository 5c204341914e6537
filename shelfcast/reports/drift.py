"""Feature drift detection against the training month, and retraining triggers."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DRIFT_THRESHOLD
from shelfcast.functions.values import normalized_department, number
from shelfcast.model.runs import newest_run
from shelfcast.operators.ranking import add_running_totals
from shelfcast.operators.statistics import add_feature_names, unpivot_features
from shelfcast.sources.schemas import RAW_FEATURES


def compute_feature_sums(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each feature's non-null count and sum into a ``sums`` array per group."""
    values = df.select(
        *by, *(number(name).alias(f"v{i}") for i, name in enumerate(features))
    )
    sum_exprs = (
        f"struct(count(v{i}) AS n, sum(v{i}) AS total)" for i in range(len(features))
    )
    return values.groupBy(*by).agg(
        F.expr(f"array({', '.join(sum_exprs)})").alias("sums")
    )


def compute_means_from_sums(
    sums: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Merge ``compute_feature_sums`` output into count ``n`` and ``mean`` per group and feature."""
    means = (
        sums.select(*by, F.posexplode("sums").alias("feature_no", "part"))
        .groupBy(*by, "feature_no")
        .agg(F.sum("part.n").alias("n"), F.sum("part.total").alias("total"))
        .select(*by, "feature_no", "n", F.try_divide("total", "n").alias("mean"))
    )
    return add_feature_names(means, features)


def compute_feature_means(
    df: DataFrame, features: Sequence[str] = RAW_FEATURES
) -> DataFrame:
    """Compute the non-null count ``n`` and the ``mean`` of each ``feature``."""
    return compute_means_from_sums(compute_feature_sums(df, features), features)


def has_drifted(
    base_mean_col: str, current_mean_col: str, threshold: float = DRIFT_THRESHOLD
) -> Column:
    """Flag a relative change in the mean above ``threshold``, or any change from a 0 baseline."""
    exceeds_threshold = F.abs(
        F.col(current_mean_col) - F.col(base_mean_col)
    ) > threshold * F.abs(base_mean_col)
    return F.coalesce(exceeds_threshold, F.lit(False))


def compute_mean_drift(
    base: DataFrame,
    current: DataFrame,
    features: Sequence[str] = RAW_FEATURES,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Return each feature's baseline and current means, relative change and drift flag."""
    base_means = compute_feature_means(base, features).toDF(
        "feature", "base_count", "base_mean"
    )
    current_means = compute_feature_means(current, features).toDF(
        "feature", "current_count", "current_mean"
    )
    relative_change = F.try_divide(
        F.abs(F.col("current_mean") - F.col("base_mean")), F.abs("base_mean")
    )
    drift_flag = F.coalesce(
        relative_change > threshold, has_drifted("base_mean", "current_mean", threshold)
    )
    return base_means.join(current_means, "feature").select(
        "feature",
        "base_count",
        "current_count",
        "base_mean",
        "current_mean",
        relative_change.alias("relative_change"),
        drift_flag.alias("drifted"),
    )


def compute_distribution_shift(
    base: DataFrame,
    current: DataFrame,
    features: Sequence[str] = RAW_FEATURES,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic per department and feature.

    The statistic is returned in ``max_gap``.
    """

    def unpivot_sample(df: DataFrame, is_base: bool) -> DataFrame:
        tagged = df.withColumns(
            {"department": normalized_department(), "is_base": F.lit(is_base)}
        )
        return unpivot_features(tagged, features, keep=["department", "is_base"])

    group_keys = ["department", "feature_no"]
    value_counts = (
        unpivot_sample(base, True)
        .unionByName(unpivot_sample(current, False))
        .filter(F.isnotnull("value"))
        .groupBy(*group_keys, "value")
        .agg(
            F.count_if("is_base").alias("base"),
            F.count_if(~F.col("is_base")).alias("current"),
        )
    )

    # Compare the empirical CDFs as integers over a common denominator, so rounding error cannot
    # flag a difference that is exactly equal to the threshold.
    def multiply_as_decimal(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(18, 0)") * F.col(right).cast("decimal(18, 0)")

    scaled_cdf_diff = F.abs(
        multiply_as_decimal("base_so_far", "current_total")
        - multiply_as_decimal("current_so_far", "base_total")
    )
    denominator = multiply_as_decimal("base_total", "current_total")
    exact_threshold = Fraction(str(threshold))
    ks_statistics = (
        add_running_totals(value_counts, group_keys, ["value"], ["base", "current"])
        .groupBy(*group_keys, "base_total", "current_total")
        .agg(F.max(scaled_cdf_diff).alias("gap"))
        .filter(denominator > 0)
        .select(
            *group_keys,
            F.col("base_total").alias("base_count"),
            F.col("current_total").alias("current_count"),
            (F.col("gap").cast("double") / denominator.cast("double")).alias("max_gap"),
            (
                F.col("gap") * exact_threshold.denominator
                > denominator * exact_threshold.numerator
            ).alias("shifted"),
        )
    )
    return add_feature_names(ks_statistics, features)


def evaluate_retraining_triggers(
    base: DataFrame, current: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return one row flagging whether the latest run is a month old or uses a drifted feature."""
    drifted_features = (
        compute_mean_drift(base, current)
        .filter("drifted")
        .agg(F.collect_list("feature"))
    )
    latest_date = (
        base.select("daydate").union(current.select("daydate")).agg(F.max("daydate"))
    )
    training_date = F.to_date("generated_on")
    drifted_model_features = F.array_intersect("drifted", "numeric_features")
    return (
        newest_run(runs)
        .withColumns(
            {"as_of": latest_date.scalar(), "drifted": drifted_features.scalar()}
        )
        .select(
            "run_id",
            "as_of",
            F.datediff("as_of", training_date).alias("age_days"),
            (F.col("as_of") >= F.add_months(training_date, 1)).alias("month_passed"),
            F.sort_array(drifted_model_features).alias("drifted_features"),
        )
        .withColumn("retrain", F.col("month_passed") | (F.size("drifted_features") > 0))
    )

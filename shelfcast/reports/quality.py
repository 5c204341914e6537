"""Data profiling and quality checks for a monthly export, run before modelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import SERIES_KEYS, SNAPSHOT_KEYS, PanelSettings
from shelfcast.functions.stock import balance, is_zero
from shelfcast.functions.values import stable_stddev
from shelfcast.operators.splits import is_holdout_row
from shelfcast.operators.statistics import (
    reindex_by_feature,
    add_feature_names,
    unpivot_features,
)
from shelfcast.sources.schemas import RAW_FEATURES


def get_date_bounds(panel: DataFrame) -> tuple[Column, Column]:
    """Return the minimum and maximum ``daydate`` from a single scalar subquery."""
    bounds = F.struct(F.min("daydate").alias("first"), F.max("daydate").alias("last"))
    date_range = panel.agg(bounds).scalar()
    return date_range["first"], date_range["last"]


def profile_panel(panel: DataFrame) -> DataFrame:
    """Return one row of exact counts: size, SKUs, stock-outs, invalid balances and duplicates."""
    series_stats = panel.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("rows"),
        F.count_distinct("daydate").alias("days"),
        F.min("daydate").alias("first_date"),
        F.max("daydate").alias("last_date"),
        F.count_if(is_zero()).alias("zeros"),
        F.count_if(balance() < 0).alias("negatives"),
        F.count_if(balance().isNull()).alias("missing"),
    )

    def sum_or_zero(col_name: str) -> Column:
        return F.zeroifnull(F.sum(col_name))

    return series_stats.agg(
        sum_or_zero("rows").alias("row_count"),
        F.lit(len(panel.columns)).alias("column_count"),
        F.count_distinct("itemsku").alias("sku_count"),
        F.count_distinct("storeid").alias("store_count"),
        F.count("*").alias("series_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        sum_or_zero("zeros").alias("zero_rows"),
        sum_or_zero("negatives").alias("negative_rows"),
        sum_or_zero("missing").alias("missing_rows"),
        F.count_if(F.col("zeros") == F.col("rows")).alias("always_zero_series"),
        F.count_if(F.col("zeros") == 0).alias("never_zero_series"),
        (sum_or_zero("rows") - sum_or_zero("days")).alias("surplus_rows"),
    )


def profile_features(
    panel: DataFrame, features: Sequence[str] = RAW_FEATURES
) -> DataFrame:
    """Compute counts, min, max, mean and standard deviation per store and feature."""
    store_stats = (
        unpivot_features(panel, features, keep=["storeid"])
        .groupBy("storeid", "feature_no")
        .agg(
            F.count("value").alias("present"),
            (F.count("*") - F.count("value")).alias("missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            stable_stddev(F.col("value")).alias("std_value"),
        )
    )
    return add_feature_names(store_stats, features)


def find_duplicate_snapshots(panel: DataFrame) -> DataFrame:
    """Find duplicate snapshot keys and flag conflicting balances or stock-out status."""
    non_null_count = F.count(balance())
    row_count = F.count("*")
    balances_differ = (non_null_count < row_count) | (
        F.min(balance()) != F.max(balance())
    )
    return (
        panel.groupBy(*SNAPSHOT_KEYS)
        .agg(
            row_count.alias("copies"),
            F.max("row_id").alias("last_row_id"),
            F.min(balance()).alias("min_boh"),
            F.max(balance()).alias("max_boh"),
            ((non_null_count > 0) & balances_differ).alias("conflicting"),
            (F.bool_or(is_zero()) & ~F.bool_and(is_zero())).alias("zero_disputed"),
        )
        .filter(F.col("copies") > 1)
    )


def compute_series_coverage(panel: DataFrame) -> DataFrame:
    """Count present and missing days per series, and flag series covering the full date range."""
    table_start, table_end = get_date_bounds(panel)
    first_date = F.array_min("days")
    last_date = F.array_max("days")
    days_present = F.size("days")
    date_diffs = F.zip_with(
        F.slice("days", 2, days_present),
        "days",
        lambda end, start: F.datediff(end, start),
    )
    # The array size is bounded by the date range, regardless of the number of duplicate rows.
    days = F.sort_array(F.collect_set("daydate"))
    return (
        panel.groupBy(*SERIES_KEYS)
        .agg(days.alias("days"))
        .select(
            *SERIES_KEYS,
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            days_present.alias("days_present"),
            (F.datediff(last_date, first_date) + 1 - days_present).alias(
                "days_missing"
            ),
            F.coalesce(F.array_max(date_diffs) - 1, F.lit(0)).alias("longest_gap"),
            (days_present == F.datediff(table_end, table_start) + 1).alias("complete"),
        )
    )


def audit_split(
    labelled_df: DataFrame, settings: PanelSettings = PanelSettings()
) -> DataFrame:
    """Count training, holdout and dropped rows per store, with dropped rows grouped by reason."""
    has_label = F.isnotnull("days_to_oos")
    split_category = (
        F.when(is_holdout_row(settings) & has_label, "holdout_labelled")
        .when(is_holdout_row(settings), "holdout_unlabelled")
        .when(F.col("always_zero") & settings.exclude_always_zero, "always_zero")
        .when(F.isnull("oos_date"), "never_out")
        .when(~has_label, "after_stockout")
        .otherwise("train")
    )
    return labelled_df.groupBy("storeid", split_category.alias("fate")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("itemsku").alias("sku_count"),
        F.avg("days_to_oos").alias("mean_label"),
    )


def correlate_with_label(
    train_df: DataFrame, features: Sequence[str] = RAW_FEATURES
) -> DataFrame:
    """Compute each feature's Pearson correlation with the label, ignoring null feature values."""
    corr_cols = ("value", "days_to_oos")
    # Spark's built-in ``corr`` raises an error on a constant column, even inside a conditional.
    value_stddev, label_stddev = (
        stable_stddev(F.col(col_name)) for col_name in corr_cols
    )
    correlation = F.try_divide(F.covar_samp(*corr_cols), value_stddev * label_stddev)
    feature_stats = (
        unpivot_features(train_df, features, keep=["days_to_oos"])
        .filter(F.isnotnull("value"))
        .groupBy("feature_no")
        .agg(F.count("*").alias("n"), correlation.alias("correlation"))
    )
    return reindex_by_feature(feature_stats, features).fillna({"n": 0})

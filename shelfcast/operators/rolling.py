"""Rolling mean and standard deviation of the balance, as ``boh_mean_N`` and ``boh_std_N``.

Missing balances count towards the frame size but are ignored by the aggregates. The mean is null
if a frame has no values, and the sample standard deviation is 0 if it has fewer than two.
"""

import math
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.config import ROLLING_WINDOWS, SERIES_KEYS
from shelfcast.functions.stock import balance
from shelfcast.operators.ranking import SLICE_COL, add_range_slices, top_n_per_group

ROW_ORDER = ("daydate", "row_id")

# A series with fewer rows than this is never worth splitting.
LONG_SERIES_ROWS = 20_000
_LOAD_BUCKETS = 16_384
_SLICES_PER_TASK = 16

# Increase the partition count when the session's shuffle partitions would each exceed this many rows.
ROWS_PER_TASK = 500_000


def rolling_feature_names(windows: Sequence[int] = ROLLING_WINDOWS) -> list[str]:
    """Return the rolling feature names in the order they are added."""
    return [
        f"boh_{statistic}_{size}" for size in windows for statistic in ("mean", "std")
    ]


def _build_rolling_columns(
    make_window: Callable[[int], WindowSpec], windows: Sequence[int]
) -> dict[str, Column]:
    value = balance()
    columns = {}
    for size in windows:
        columns[f"boh_mean_{size}"] = F.avg(value).over(make_window(size))
        stddev = F.stddev_samp(value).over(make_window(size))
        columns[f"boh_std_{size}"] = F.coalesce(stddev, F.lit(0.0))
    return columns


def add_rolling_features(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    windows: Sequence[int],
) -> DataFrame:
    """Add rolling features over the last N rows of each group. Each group runs in a single task."""
    group_window = Window.partitionBy(*group_cols).orderBy(*order)
    return rows.withColumns(
        _build_rolling_columns(lambda n: group_window.rowsBetween(1 - n, 0), windows)
    )


def add_snapshot_rolling_features(
    snapshots: DataFrame,
    windows: Sequence[int] = ROLLING_WINDOWS,
    series: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add rolling features to deduplicated snapshots, whose short series need no skew handling."""
    return add_rolling_features(snapshots, series, ["daydate"], windows)


def rolling_features_for_days(
    snapshots: DataFrame,
    days: Sequence[date],
    windows: Sequence[int],
    series: Sequence[str],
) -> DataFrame:
    """Return the snapshots for ``days`` with rolling features, using one shuffle and one sort.

    Earlier snapshots are aggregated only if they fall within the first day's lookback window.
    """
    series_window = Window.partitionBy(*series).orderBy("daydate")
    in_lookback = F.isnull("_last_use") | (
        F.col("_last_use") >= min(days, default=None)
    )
    required_df = (
        snapshots.filter(F.col("daydate") <= max(days, default=None))
        .withColumn(
            "_last_use", F.lead("daydate", max(windows) - 1).over(series_window)
        )
        .filter(in_lookback)
        .drop("_last_use")
    )
    return add_snapshot_rolling_features(required_df, windows, series).filter(
        F.col("daydate").isin(list(days))
    )


def add_calendar_rolling_features(
    snapshots: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS
) -> DataFrame:
    """Like ``add_snapshot_rolling_features``, but over N calendar days, so gaps don't widen frames.

    ``days_used_N`` counts the non-missing balances in the largest frame.
    """
    day_window = Window.partitionBy(*SERIES_KEYS).orderBy("_day_no")
    max_window_size = max(windows)
    columns = _build_rolling_columns(
        lambda n: day_window.rangeBetween(1 - n, 0), windows
    )
    days_used = F.count(balance()).over(day_window.rangeBetween(1 - max_window_size, 0))
    columns[f"days_used_{max_window_size}"] = days_used.cast("int")
    indexed_df = snapshots.withColumn("_day_no", F.unix_date("daydate"))
    return indexed_df.withColumns(columns).drop("_day_no")


class SkewedSeries(NamedTuple):
    """A predicate covering all skewed series, with the counts of matching and non-matching rows."""

    covers: Column
    row_count: int
    other_rows: int


def find_skewed_series(panel: DataFrame, series: Sequence[str]) -> SkewedSeries | None:
    """Detect series that are too large for one task. Return None if there are none.

    Rows are counted per hash bucket of the series key, which reads only the key columns and
    bounds the result size. A bucket is skewed if it exceeds both twice the mean bucket size and
    ``LONG_SERIES_ROWS``.
    """
    bucket = F.pmod(F.xxhash64(*series), F.lit(_LOAD_BUCKETS))
    bucket_counts = dict(panel.groupBy(bucket).count().collect())
    threshold = max(LONG_SERIES_ROWS, 2 * sum(bucket_counts.values()) / _LOAD_BUCKETS)
    skewed_buckets = {
        bucket_id: count
        for bucket_id, count in bucket_counts.items()
        if count > threshold
    }
    if not skewed_buckets:
        return None
    skewed_row_count = sum(skewed_buckets.values())
    return SkewedSeries(
        bucket.isin(*skewed_buckets),
        skewed_row_count,
        sum(bucket_counts.values()) - skewed_row_count,
    )


def repartition_by_series(
    rows: DataFrame, series: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by series key if the session has too few shuffle partitions for ``row_count``.

    Windows partitioned by series reuse this shuffle.
    """
    num_partitions = math.ceil(row_count / ROWS_PER_TASK)
    return (
        rows.repartition(num_partitions, *series)
        if num_partitions > _get_shuffle_partitions(rows)
        else rows
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def add_series_rolling_features(
    rows: DataFrame,
    series: Sequence[str],
    windows: Sequence[int],
    skew: SkewedSeries | None,
) -> DataFrame:
    """Add rolling features over the last N rows of each series, splitting skewed series."""
    if skew is None:
        return add_rolling_features(rows, series, ROW_ORDER, windows)
    unskewed_df = repartition_by_series(
        rows.filter(~skew.covers), series, skew.other_rows
    )
    unskewed_features_df = add_rolling_features(unskewed_df, series, ROW_ORDER, windows)
    skewed_features_df = _add_sliced_rolling_features(
        rows.filter(skew.covers), series, windows, skew.row_count
    )
    return unskewed_features_df.unionByName(skewed_features_df)


def _add_sliced_rolling_features(
    rows: DataFrame, series: Sequence[str], windows: Sequence[int], row_count: int
) -> DataFrame:
    """Compute rolling features per range slice, padding each slice with the preceding N - 1 rows.

    These overlap rows are taken from the last N - 1 rows of each slice and dropped from the result.
    """
    num_partitions = max(
        _get_shuffle_partitions(rows), math.ceil(row_count / ROWS_PER_TASK)
    )
    sliced_df = add_range_slices(
        rows, [*series, *ROW_ORDER], row_count, _SLICES_PER_TASK * num_partitions
    )
    slice_keys = [*series, SLICE_COL]

    lookback = max(max(windows) - 1, 1)
    balances_df = sliced_df.select(*slice_keys, *ROW_ORDER, "dailyboh")
    tails_df = top_n_per_group(
        balances_df,
        slice_keys,
        [F.desc(name) for name in ROW_ORDER],
        lookback,
        "_from_end",
    )
    series_window = Window.partitionBy(*series).orderBy(*ROW_ORDER)
    prior_rows = F.collect_list(F.struct(*ROW_ORDER, "dailyboh")).over(
        series_window.rowsBetween(-lookback, -1)
    )
    overlap_df = (
        tails_df.select(
            *slice_keys,
            prior_rows.alias("before"),
            F.lag(SLICE_COL).over(series_window).alias("previous"),
        )
        .filter(F.col("previous") != F.col(SLICE_COL))
        .select(*slice_keys, F.inline("before"), F.lit(True).alias("_borrowed"))
    )
    # Repartition explicitly: a series compresses so well that AQE would otherwise coalesce its slices.
    padded_df = sliced_df.unionByName(overlap_df, allowMissingColumns=True).repartition(
        num_partitions, *slice_keys
    )
    features_df = add_rolling_features(padded_df, slice_keys, ROW_ORDER, windows)
    return features_df.filter(F.isnull("_borrowed")).drop("_borrowed", SLICE_COL)


def add_rolling_balance(
    panel: DataFrame,
    series: Sequence[str] = SERIES_KEYS,
    windows: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Add rolling features over the last N rows of each series, ordered by ``daydate``, ``row_id``.

    Frames count rows, not days: gaps aren't filled, and rows with duplicate dates count separately.
    """
    return add_series_rolling_features(
        panel, series, windows, find_skewed_series(panel, series)
    )


def latest_rolling_features(
    panel: DataFrame,
    windows: Sequence[int] = ROLLING_WINDOWS,
    series: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return each series' latest row with rolling features, pruning unneeded rows before the shuffle."""
    newest_first = [F.desc(name) for name in ROW_ORDER]
    recent_df = top_n_per_group(panel, series, newest_first, max(windows), "_age")
    return (
        add_rolling_features(recent_df, series, ROW_ORDER, windows)
        .filter("_age = 1")
        .drop("_age")
    )

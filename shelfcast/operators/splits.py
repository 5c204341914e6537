"""Add labels and features to a panel and split it into training and hold-out sets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import PanelSettings
from shelfcast.functions.dates import days_until
from shelfcast.functions.stock import first_zero_date, is_zero
from shelfcast.functions.values import quoted
from shelfcast.operators import rolling
from shelfcast.operators.calendar import flag_holidays
from shelfcast.operators.labels import attach_labels, series_status
from shelfcast.sources.sinks import write_intermediate_table
from shelfcast.sources.tables import nan_to_null

TRAIN, HOLDOUT = "train", "holdout"


def prepare_panel(
    panel: DataFrame, settings: PanelSettings = PanelSettings()
) -> DataFrame:
    """Add the holiday flag, labels and rolling features to every row.

    This usually takes one shuffle and one sort. If a series is too large for one task, such as a
    SKU pooled across all stores, labels are added with a join and the skewed series is split.
    """
    skew = rolling.find_skewed_series(panel, settings.series)
    if skew is None:
        partitioned_df = rolling.repartition_by_series(
            panel, settings.series, panel.count()
        )
        return _prepare_short_series(partitioned_df, settings, rolling.ROW_ORDER)
    return rolling.add_series_rolling_features(
        _label_panel(panel, settings), settings.series, settings.windows, skew
    )


def prepare_labelled_rows(
    panel: DataFrame, settings: PanelSettings = PanelSettings()
) -> DataFrame:
    """Like ``prepare_panel``, but return only labelled rows.

    Labelled rows come first in their series and features only look back, so unlabelled rows (the
    vast majority) can be dropped before the features are computed.
    """
    skew = rolling.find_skewed_series(panel, settings.series)
    labelled_df = evaluable_rows(_label_panel(panel, settings))
    return rolling.add_series_rolling_features(
        labelled_df, settings.series, settings.windows, skew
    )


def prepare_snapshots(
    snapshots: DataFrame,
    settings: PanelSettings = PanelSettings(),
    monthly: bool = False,
) -> DataFrame:
    """Like ``prepare_panel``, but for a table with one row per series and day.

    If ``monthly`` is true, the first stock-out and always-zero flag are computed per calendar month.
    """
    if not monthly:
        return _prepare_short_series(snapshots, settings, ("daydate",))
    partitioned_df = snapshots.repartition(*settings.series)
    return _prepare_short_series(
        partitioned_df, settings, ("daydate",), F.trunc("daydate", "month")
    )


def _label_panel(panel: DataFrame, settings: PanelSettings) -> DataFrame:
    stockouts_df = series_status(panel, settings.series).filter(F.isnotnull("oos_date"))
    flagged_df = flag_holidays(nan_to_null(panel), settings.holidays)
    return attach_labels(
        flagged_df, write_intermediate_table(stockouts_df, "stockouts"), settings.series
    )


def _prepare_short_series(
    df: DataFrame, settings: PanelSettings, order: tuple[str, ...], *period_cols: Column
) -> DataFrame:
    series_window = (
        Window.partitionBy(*settings.series, *period_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    oos_date = first_zero_date().over(series_window)
    labelled_df = flag_holidays(nan_to_null(df), settings.holidays).withColumns(
        {"oos_date": oos_date, "always_zero": F.bool_and(is_zero()).over(series_window)}
    )
    features_df = rolling.add_rolling_features(
        labelled_df, settings.series, order, settings.windows
    )
    return features_df.select(
        *map(quoted, labelled_df.columns),
        days_until(F.col("oos_date")).alias("days_to_oos"),
        *rolling.rolling_feature_names(settings.windows),
    )


def is_training_row(settings: PanelSettings = PanelSettings()) -> Column:
    """Return a predicate for labelled rows that belong to the training set.

    Series with no stock-out have no label, so a model trains only on series that had one and is
    biased towards short horizons.
    """
    is_eligible = (F.col("daydate") <= settings.cutoff) & (
        F.col("daydate") <= F.col("oos_date")
    )
    return (
        is_eligible & ~F.col("always_zero")
        if settings.exclude_always_zero
        else is_eligible
    )


def is_holdout_row(settings: PanelSettings = PanelSettings()) -> Column:
    """Return a predicate for rows after the cut-off. The hold-out set includes unlabelled rows."""
    return F.col("daydate") > settings.cutoff


def training_rows(
    labelled_df: DataFrame, settings: PanelSettings = PanelSettings()
) -> DataFrame:
    """Filter to the training set."""
    return labelled_df.filter(is_training_row(settings))


def evaluable_rows(labelled_df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null label to evaluate predictions against."""
    return labelled_df.filter(F.isnotnull("days_to_oos"))


def assign_splits(
    labelled_df: DataFrame, settings: PanelSettings = PanelSettings()
) -> DataFrame:
    """Add a ``split`` column ('train' or 'holdout') and drop rows that belong to neither set."""
    is_holdout = is_holdout_row(settings)
    return (
        labelled_df.filter(is_holdout | is_training_row(settings))
        .withColumn("split", F.when(is_holdout, HOLDOUT).otherwise(TRAIN))
        .drop("always_zero")
    )

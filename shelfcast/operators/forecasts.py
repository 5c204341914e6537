"""Query the forecast log, handling duplicate rows, rescored snapshots and missing predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import SERIES_KEYS, SNAPSHOT_KEYS
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.labels import zero_stock_rows
from shelfcast.operators.ranking import latest_per_group

_ISSUE_ORDER = ("issued_at", "forecast_id")


def drop_missing_predictions(forecast_log: DataFrame) -> DataFrame:
    """Drop the forecasts whose ``pred`` is null or NaN."""
    return forecast_log.filter(F.isnotnull("pred") & ~F.isnan("pred"))


def deduplicate_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return one row per forecast. Rows with the same ``forecast_id`` are duplicates."""
    return forecast_log.select(
        "forecast_id", "run_id", *SNAPSHOT_KEYS, "pred"
    ).distinct()


def latest_per_snapshot(
    forecast_log: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest forecast per snapshot, optionally also grouping by the ``within`` columns."""
    return latest_per_group(
        drop_missing_predictions(forecast_log), [*within, *SNAPSHOT_KEYS], _ISSUE_ORDER
    )


def latest_per_series(forecast_log: DataFrame) -> DataFrame:
    """Return the latest forecast for the most recent forecast date of each series."""
    return latest_per_group(
        drop_missing_predictions(forecast_log), SERIES_KEYS, ["daydate", *_ISSUE_ORDER]
    )


def with_outcomes(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Keep forecasts dated on or before their series' first stock-out, and add ``days_to_oos``."""
    first_stockouts_df = (
        zero_stock_rows(panel)
        .groupBy(*SERIES_KEYS)
        .agg(F.min("daydate").alias("oos_date"))
    )
    return (
        join_lookup(forecasts, first_stockouts_df, SERIES_KEYS, "inner")
        .filter(F.col("daydate") <= F.col("oos_date"))
        .withColumn("days_to_oos", F.datediff("oos_date", "daydate"))
    )


def evaluable_forecasts(forecast_log: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the distinct forecasts that have both a prediction and an outcome."""
    return with_outcomes(
        deduplicate_forecasts(drop_missing_predictions(forecast_log)), panel
    )

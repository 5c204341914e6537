"""Scheduled jobs that refresh report tables. Each is idempotent and returns its table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import week_start
from shelfcast.operators.forecasts import evaluable_forecasts
from shelfcast.operators.labels import series_status
from shelfcast.operators.snapshots import latest_snapshots
from shelfcast.reports import accuracy, availability, drift, replenishment, sketches
from shelfcast.sources import manifests
from shelfcast.sources.sinks import replace_days
from shelfcast.sources.versioned import AppendTable, UpsertTable


def _filter_by_days(panel: DataFrame, days: Sequence[date] | None) -> DataFrame:
    return panel if days is None else panel.filter(F.col("daydate").isin(list(days)))


def publish_manifests(panel: DataFrame, folder: str) -> DataFrame:
    """Write each store's list of always-zero SKUs to the folder."""
    manifests.write_manifests(manifests.build_manifests(series_status(panel)), folder)
    return manifests.read_manifests(
        panel.sparkSession, manifests.get_manifests_path(folder)
    )


def publish_availability(
    panel: DataFrame, path: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite per-store availability for the given days (default: all), preserving other days."""
    snapshots = latest_snapshots(_filter_by_days(panel, days))
    availability_rates = availability.compute_availability(
        snapshots, ["storeid", "daydate"]
    )
    return replace_days(availability_rates, path, days=days or ())


def publish_stockout_summaries(
    panel: DataFrame, path: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite per-store stock-out sketches for the given days (default: all), preserving others."""
    summaries = sketches.build_daily_stockout_summaries(_filter_by_days(panel, days))
    return replace_days(summaries, path, days=days or ())


def publish_alerts(
    forecast_log: DataFrame, overrides: DataFrame, path: str
) -> DataFrame:
    """Write the current alerts, overwriting their ``as_of`` partition."""
    as_of_days = [
        row[0] for row in forecast_log.agg(F.max("daydate")).dropna().collect()
    ]
    return replace_days(
        replenishment.build_alerts(forecast_log, overrides),
        path,
        day="as_of",
        days=as_of_days,
    )


def publish_risk_history(forecast_log: DataFrame, path: str) -> DataFrame:
    """Write the risk dates in effect on each day, partitioned by ``as_of``."""
    return replace_days(
        replenishment.build_risk_history(forecast_log), path, day="as_of"
    )


def publish_weekly_errors(
    forecast_log: DataFrame, panel: DataFrame, path: str
) -> DataFrame:
    """Upsert each run's weekly error, so that late-arriving outcomes update earlier weeks.

    A stored week that the log covers but that has no evaluable forecasts left is soft-deleted: it
    stays in the table with 0 forecasts and is excluded from the result.
    """
    keys = ["run_id", "week_start"]
    table = UpsertTable(forecast_log.sparkSession, path, keys)
    errors = accuracy.weekly_errors(evaluable_forecasts(forecast_log, panel))
    if table.exists():
        existing_weeks = table.read(
            matching=forecast_log.select("run_id", week_start().alias("week_start"))
        )
        errors = (
            existing_weeks.select(*keys)
            .join(errors, keys, "full")
            .fillna({"forecasts": 0})
        )
    table.upsert_changed(errors)
    return table.read().filter(F.col("forecasts") > 0)


def publish_retraining_advice(
    baseline: DataFrame, current: DataFrame, runs: DataFrame, path: str
) -> DataFrame:
    """Record whether to retrain, once per run and ``as_of`` day."""
    table = AppendTable(baseline.sparkSession, path, ["run_id", "as_of"])
    table.append_new(drift.evaluate_retraining_triggers(baseline, current, runs))
    return table.read()

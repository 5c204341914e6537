"""Forecasts, risk dates, work lists and alerts for replenishment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.config import MONTH_END, SNAPSHOT_KEYS
from shelfcast.functions.dates import week_start
from shelfcast.operators.forecasts import deduplicate_forecasts
from shelfcast.operators.joins import flag_matching_keys, join_lookup
from shelfcast.operators.labels import attach_labels, series_status
from shelfcast.operators.labels import series_status
from shelfcast.operators.overrides import postprocess
from shelfcast.operators.snapshots import snapshots_to_score
from shelfcast.plans import publish
from shelfcast.plans.cycle import run_cycle
from shelfcast.plans.forecast import forecast_days, update_risk_dates
from shelfcast.queries.prerequisites import train_and_save_small_model
from shelfcast.reports import replenishment
from shelfcast.sources.manifests import (
    explode_manifests,
    get_overrides_path,
    save_always_zero,
)
from shelfcast.sources.sinks import write_intermediate_table
from shelfcast.sources.storage import materialize, generate_temp_path
from shelfcast.sources.tables import Tables


def _save_model_and_overrides(tables: Tables) -> tuple[str, str]:
    """Save a trained model and the month's always-zero manifests, and return both paths."""
    manifest_dir = generate_temp_path(tables.spark, "lists")
    model_path, _ = run_concurrently(
        tables.spark,
        [
            lambda: train_and_save_small_model(tables),
            lambda: save_always_zero(
                materialize(series_status(tables.inventory)), manifest_dir
            ),
        ],
    )
    return model_path, get_overrides_path(manifest_dir)


def _list_scoring_dates(tables: Tables) -> list[date]:
    dates = tables.inventory.select("daydate").union(tables.feed.select("daydate"))
    return sorted(
        row[0]
        for row in dates.filter(F.col("daydate") > MONTH_END).distinct().collect()
    )


def batch_forecast_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, score each date after the training month and write one CSV folder per date."""
    tables = Tables(spark, data_dir)
    dates = _list_scoring_dates(tables)
    snapshots = snapshots_to_score(tables.inventory, tables.feed, dates)
    forecasts = forecast_days(
        snapshots,
        *_save_model_and_overrides(tables),
        dates,
        generate_temp_path(spark, "forecasts"),
    )
    return forecasts.select(
        *SNAPSHOT_KEYS, "boh_mean_7", "overridden", "pred_days_to_oos"
    )


def forecast_alert_monitor_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the later dates in two batches and return forecasts with alert flags and weekly MAE."""
    tables = Tables(spark, data_dir)
    output_dir = generate_temp_path(spark, "cycle")
    dates = _list_scoring_dates(tables)
    artifact_paths = _save_model_and_overrides(tables)
    snapshots = write_intermediate_table(
        snapshots_to_score(tables.inventory, tables.feed, dates), "snapshots"
    )
    earlier_dates = dates[: len(dates) // 2]
    later_dates = dates[len(dates) // 2 :]
    run_cycle(
        snapshots.filter(~F.col("daydate").isin(later_dates)),
        *artifact_paths,
        1,
        earlier_dates,
        output_dir,
    )
    forecast_log, alerts, weekly_errors = run_cycle(
        snapshots, *artifact_paths, 1, later_dates, output_dir
    )

    labelled = attach_labels(forecast_log, series_status(snapshots)).withColumn(
        "week_start", week_start()
    )
    with_alert_flag = flag_matching_keys(labelled, alerts, ["forecast_id"], "alert")
    return join_lookup(
        with_alert_flag, weekly_errors, ["run_id", "week_start"]
    ).selectExpr(
        *SNAPSHOT_KEYS,
        "forecast_id",
        "pred",
        "overridden",
        "alert",
        "days_to_oos AS actual",
        "week_start",
        "mae AS week_mae",
    )


def daily_risk_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict each series' stock-out date from its latest row."""
    tables = Tables(spark, data_dir)
    return update_risk_dates(
        tables.inventory,
        *_save_model_and_overrides(tables),
        generate_temp_path(spark, "risk-dates"),
    )


def postprocess_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round logged forecasts to non-negative whole days and override manifest series with 0."""
    tables = Tables(spark, data_dir)
    predictions = postprocess(
        deduplicate_forecasts(tables.forecasts), explode_manifests(tables.manifests)
    )
    return predictions.select(
        "forecast_id", *SNAPSHOT_KEYS, "overridden", "pred_days_to_oos"
    )


def risk_date_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the effective risk date per series and day, and how much it changed."""
    path = generate_temp_path(spark, "risk-history")
    return publish.publish_risk_history(Tables(spark, data_dir).forecasts, path)


def replenishment_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most urgent series per day across all stores."""
    return replenishment.get_most_urgent_series(Tables(spark, data_dir).forecasts)


def store_replenishment_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each store's full work list, ranked by risk date, with shelf positions."""
    tables = Tables(spark, data_dir)
    return replenishment.build_store_work_lists(tables.forecasts, tables.inventory)


def stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an alert for every series with a predicted stock-out within three days."""
    tables = Tables(spark, data_dir)
    manifest_series = explode_manifests(tables.manifests)
    return publish.publish_alerts(
        tables.forecasts, manifest_series, generate_temp_path(spark, "alerts")
    )

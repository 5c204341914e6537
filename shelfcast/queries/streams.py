"""Streaming jobs that replay the stored tables and stop once all input is processed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import SNAPSHOT_KEYS
from shelfcast.model.boosting import StockoutModel
from shelfcast.plans.forecast import Forecaster
from shelfcast.queries.prerequisites import train_and_save_small_model
from shelfcast.sources import schemas
from shelfcast.sources.manifests import explode_manifests
from shelfcast.sources.storage import generate_temp_path
from shelfcast.sources.tables import Tables
from shelfcast.streaming import alerts, monitors, scoring, stock
from shelfcast.streaming.live import StreamTarget
from shelfcast.streaming.sources import replay_table


def _replay_feed(tables: Tables, value_columns: Sequence[str] = ()) -> DataFrame:
    schema = schemas.select_fields(
        schemas.FEED, ["message_id", "sent_at", *SNAPSHOT_KEYS, *value_columns]
    )
    return replay_table(tables.spark, tables.path("inventory_feed"), schema)


def _replay_forecasts(tables: Tables) -> DataFrame:
    return replay_table(tables.spark, tables.path("forecast_log"), schemas.FORECASTS)


def _create_stream_target(spark: SparkSession) -> StreamTarget:
    return StreamTarget(generate_temp_path(spark, "stream"))


def stream_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest balance for each series."""
    feed = _replay_feed(Tables(spark, data_dir), schemas.FEED.names)
    return stock.track_latest_stock(feed, _create_stream_target(spark)).wait()


def stream_stockout_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each series' first stock-out date and always-zero flag."""
    feed = _replay_feed(Tables(spark, data_dir), ["dailyboh"])
    return stock.track_stockout_status(feed, _create_stream_target(spark)).wait()


def stream_shelf_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the in-stock rate per store, department and day."""
    feed = _replay_feed(Tables(spark, data_dir), ["dailyboh", "department"])
    return stock.track_availability(feed, _create_stream_target(spark)).wait()


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rolling balance features for dates after the export period."""
    tables = Tables(spark, data_dir)
    feed = _replay_feed(tables, ["dailyboh"])
    return stock.track_rolling_features(
        feed, tables.inventory, _create_stream_target(spark)
    ).wait()


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor daily feature means for drift from the training month."""
    tables = Tables(spark, data_dir)
    feed = _replay_feed(tables, schemas.RAW_FEATURES)
    return monitors.track_drift(
        feed, tables.inventory, _create_stream_target(spark)
    ).wait()


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track counts of late, duplicate and invalid messages per send date and store."""
    return monitors.track_lateness(
        _replay_feed(Tables(spark, data_dir)), _create_stream_target(spark)
    ).wait()


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per sequence of consecutive at-risk days."""
    return alerts.track_alerts(
        _replay_forecasts(Tables(spark, data_dir)), _create_stream_target(spark)
    ).wait()


def stream_alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether each alert is confirmed by a stock-out or is a false positive so far."""
    tables = Tables(spark, data_dir)
    feed = _replay_feed(tables, ["dailyboh"])
    return alerts.track_alert_outcomes(
        _replay_forecasts(tables), feed, _create_stream_target(spark)
    ).wait()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, then score each request once as it arrives."""
    tables = Tables(spark, data_dir)
    model = StockoutModel.load(spark, train_and_save_small_model(tables))
    forecaster = Forecaster(model, explode_manifests(tables.manifests))
    requests = replay_table(
        spark, tables.path("score_requests"), schemas.SCORE_REQUESTS
    )
    responses = scoring.serve_requests(
        requests, forecaster, _create_stream_target(spark)
    ).wait()
    return responses.select(*scoring.RESPONSE_COLUMNS)

"""Queries that monitor deployed models for accuracy and data drift."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import MONTH_END
from shelfcast.model.metrics import sku_error_distribution
from shelfcast.operators.forecasts import evaluable_forecasts
from shelfcast.operators.labels import add_labels
from shelfcast.operators.snapshots import winning_messages
from shelfcast.plans import publish
from shelfcast.reports import accuracy, drift, sketches
from shelfcast.sources.manifests import explode_manifests
from shelfcast.sources.storage import generate_temp_path
from shelfcast.sources.tables import Tables


def _get_evaluable_forecasts(tables: Tables) -> DataFrame:
    return evaluable_forecasts(tables.forecasts, tables.inventory)


def _get_new_snapshots(tables: Tables) -> DataFrame:
    return winning_messages(tables.feed, after=MONTH_END)


def holdout_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's mean and median hold-out error with its run record and a baseline."""
    tables = Tables(spark, data_dir)
    return accuracy.compute_holdout_errors(
        _get_evaluable_forecasts(tables), tables.runs
    )


def per_sku_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's MAE per SKU to identify poorly predicted items."""
    return accuracy.compute_errors_by_sku(
        _get_evaluable_forecasts(Tables(spark, data_dir))
    )


def sku_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's error distribution across SKUs."""
    return sku_error_distribution(
        _get_evaluable_forecasts(Tables(spark, data_dir)), by=["run_id"]
    )


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error and bias by actual days to stock-out."""
    return accuracy.compute_errors_by_horizon(
        _get_evaluable_forecasts(Tables(spark, data_dir))
    )


def forecast_outcome_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interval of actual days to stock-out for each run and predicted number of days."""
    return accuracy.compute_outcome_intervals(
        _get_evaluable_forecasts(Tables(spark, data_dir))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each run's error."""
    return sketches.estimate_error_percentiles(
        _get_evaluable_forecasts(Tables(spark, data_dir))
    )


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runs pairwise on the snapshots that both scored."""
    tables = Tables(spark, data_dir)
    return accuracy.compare_runs(tables.forecasts, tables.inventory)


def override_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how rounding and each choice of override list affect a run's error."""
    tables = Tables(spark, data_dir)
    overrides = explode_manifests(tables.manifests)
    return accuracy.compute_override_impact(
        tables.forecasts, tables.inventory, overrides
    )


def alert_false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's false positives and missed stock-outs at horizons of 1, 3 and 7 days."""
    tables = Tables(spark, data_dir)
    return accuracy.compute_alert_metrics(tables.forecasts, tables.inventory)


def naive_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of three naive baselines that a model should outperform."""
    return accuracy.compute_baseline_errors(
        add_labels(Tables(spark, data_dir).inventory)
    )


def monitor_weekly_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run's weekly MAE to the monitoring table."""
    tables = Tables(spark, data_dir)
    path = generate_temp_path(spark, "weekly-errors")
    return publish.publish_weekly_errors(tables.forecasts, tables.inventory, path)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's mean between the new snapshots and the training month."""
    tables = Tables(spark, data_dir)
    return drift.compute_mean_drift(tables.inventory, _get_new_snapshots(tables))


def feature_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution shift per department, even where its mean is stable."""
    tables = Tables(spark, data_dir)
    return drift.compute_distribution_shift(
        tables.inventory, _get_new_snapshots(tables)
    )


def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record whether the latest run is due for retraining, based on model age or drift."""
    tables = Tables(spark, data_dir)
    path = generate_temp_path(spark, "retrain-decisions")
    return publish.publish_retraining_advice(
        tables.inventory, _get_new_snapshots(tables), tables.runs, path
    )

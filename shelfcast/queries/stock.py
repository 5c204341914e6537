"""Data quality, availability and stock-out queries over the monthly export."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.labels import add_labels
from shelfcast.operators.snapshots import latest_snapshots
from shelfcast.operators.splits import training_rows
from shelfcast.plans import publish
from shelfcast.reports import availability, movements, quality, sketches, stockouts
from shelfcast.sources.sinks import write_table
from shelfcast.sources.storage import generate_temp_path
from shelfcast.sources.tables import Tables


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the export's size, SKUs, stock-outs and data quality issues in one row."""
    return quality.profile_panel(Tables(spark, data_dir).inventory)


def reconcile_stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile day-over-day balances and identify labels based on unexplained stock-outs."""
    return movements.reconcile_balances(
        latest_snapshots(Tables(spark, data_dir).inventory)
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw feature per store to detect empty, constant or anomalous columns."""
    return quality.profile_features(Tables(spark, data_dir).inventory)


def repeated_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate snapshots and report whether their values conflict."""
    return quality.find_duplicate_snapshots(Tables(spark, data_dir).inventory)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date gaps per series, since the rolling features assume consecutive days."""
    return quality.compute_series_coverage(Tables(spark, data_dir).inventory)


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's training, hold-out and dropped rows, with drop reasons."""
    return quality.audit_split(add_labels(Tables(spark, data_dir).inventory))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each raw feature with the label to detect uninformative features or leakage."""
    train = training_rows(add_labels(Tables(spark, data_dir).inventory))
    return quality.correlate_with_label(train)


def calendar_stockout_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock-out rates and mean sales by department, weekday and holiday flag."""
    return availability.compute_calendar_stockout_rates(
        latest_snapshots(Tables(spark, data_dir).inventory)
    )


def shelf_availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the in-stock rate per store and day for the dashboard."""
    path = generate_temp_path(spark, "availability")
    return publish.publish_availability(Tables(spark, data_dir).inventory, path)


def shelf_availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly availability from aisle to chain level for drill-down reporting."""
    return availability.compute_weekly_rollup(
        latest_snapshots(Tables(spark, data_dir).inventory)
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock-out episode with its duration and end."""
    return stockouts.find_stockout_episodes(
        latest_snapshots(Tables(spark, data_dir).inventory)
    )


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit sales that each series lost while out of stock."""
    return stockouts.estimate_lost_sales(
        latest_snapshots(Tables(spark, data_dir).inventory)
    )


def stockout_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's survival curve for time to first stock-out."""
    return stockouts.estimate_survival_curve(Tables(spark, data_dir).inventory)


def consumption_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales variability per series. The model is intended for series with stable sales."""
    return stockouts.compute_sales_variability(
        latest_snapshots(Tables(spark, data_dir).inventory)
    )


def approx_sku_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate SKUs carried and out of stock in any store, by department and day, with totals."""
    return sketches.estimate_sku_counts(Tables(spark, data_dir).inventory)


def approx_trailing_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily sketches and use them to estimate trailing-week out-of-stock SKUs per store."""
    path = generate_temp_path(spark, "stockout-sketches")
    daily_sketches = publish.publish_stockout_summaries(
        Tables(spark, data_dir).inventory, path
    )
    return sketches.estimate_trailing_stockouts(daily_sketches)


def approx_feature_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save approximate deciles of every raw feature as a baseline for later drift checks."""
    deciles = sketches.estimate_feature_deciles(Tables(spark, data_dir).inventory)
    return write_table(deciles, generate_temp_path(spark, "deciles"))

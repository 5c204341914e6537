"""Queries that load raw exports and the feed into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import SNAPSHOT_KEYS
from shelfcast.plans.exports import read_sorted_panel, write_sorted_panel
from shelfcast.plans.ingest import ExportStore
from shelfcast.plans.merge import FeatureStore, InventoryStore, split_into_batches
from shelfcast.reports import exports
from shelfcast.sources.storage import generate_temp_path
from shelfcast.sources.tables import Tables

FEED_BATCH_COUNT = 3


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw CSV lines into a typed table and a quarantine, and return each line's status."""
    store = ExportStore(spark, generate_temp_path(spark, "exports"))
    store.load(Tables(spark, data_dir).export_lines)
    return store.line_statuses()


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's type and whether it qualifies as a model feature."""
    return exports.infer_column_types(Tables(spark, data_dir).export_lines)


def export_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each export file has the columns that the latest model needs for scoring."""
    tables = Tables(spark, data_dir)
    return exports.check_model_columns(tables.export_lines, tables.runs)


def merge_feed_into_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the export, merge the feed into it in batches, and return the merged table."""
    tables = Tables(spark, data_dir)
    store = InventoryStore(spark, generate_temp_path(spark, "inventory"))
    store.initialise(tables.inventory)
    for batch in split_into_batches(tables.feed, FEED_BATCH_COUNT):
        store.apply(batch)
    return store.table.read().select(
        *SNAPSHOT_KEYS, "source_id", "dailyboh", "salesquantity", "action"
    )


def refresh_features_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, apply the feed in batches, and return it with old and new labels."""
    tables = Tables(spark, data_dir)
    store = FeatureStore(spark, generate_temp_path(spark, "features"))
    store.initialise(tables.inventory)
    for batch in split_into_batches(tables.feed, FEED_BATCH_COUNT):
        store.apply(batch)
    return store.table.read().select(
        *SNAPSHOT_KEYS, "is_new", "old_days_to_oos", "days_to_oos", "boh_mean_7"
    )


def sorted_panel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export globally sorted by SKU and day, and return each row's sort position."""
    path = generate_temp_path(spark, "sorted")
    write_sorted_panel(Tables(spark, data_dir).inventory, path)
    return read_sorted_panel(spark, path).select(
        "row_id", "sort_position", *SNAPSHOT_KEYS
    )

"""Labels, features, splits and override lists."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import (
    BACKTEST_CUTOFFS,
    SERIES_KEYS,
    SNAPSHOT_KEYS,
    TRAINING_CUTOFF,
    PanelSettings,
)
from shelfcast.functions.stock import balance
from shelfcast.model.encoding import CategoryEncodings, fit_target_encodings
from shelfcast.operators import calendar, history, labels, overrides, rolling, splits
from shelfcast.operators.folds import sku_folds
from shelfcast.operators.joins import exclude_matching_keys
from shelfcast.operators.sku_codes import build_sku_dictionary
from shelfcast.operators.snapshots import latest_snapshots
from shelfcast.plans.exports import write_feature_matrix
from shelfcast.plans.preprocess import PreparedMonth, preprocess_export
from shelfcast.plans.publish import publish_manifests
from shelfcast.queries.prerequisites import EXPORT_LAYOUT, export_as_csv
from shelfcast.sources.manifests import explode_manifests
from shelfcast.sources.sinks import write_intermediate_table, write_table
from shelfcast.sources.storage import generate_temp_path
from shelfcast.sources.tables import Tables


def _preprocess(
    spark: SparkSession, data_dir: str, settings: PanelSettings
) -> DataFrame:
    prepared_month = PreparedMonth(spark, generate_temp_path(spark, "month"))
    with export_as_csv(Tables(spark, data_dir)) as export_path:
        preprocess_export(
            spark, export_path, prepared_month.folder, settings, EXPORT_LAYOUT
        )
    return prepared_month.read_both().select(
        "row_id",
        "split",
        *SNAPSHOT_KEYS,
        "dailyboh",
        "is_holiday",
        "oos_date",
        "days_to_oos",
        *rolling.rolling_feature_names(),
    )


def preprocess_inventory_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the monthly export into labelled training and hold-out rows per store and SKU."""
    return _preprocess(spark, data_dir, PanelSettings())


def preprocess_by_sku_alone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess with SKU as the only series key and always-zero SKUs included, for comparison."""
    settings = PanelSettings(series=("itemsku",), exclude_always_zero=False)
    return _preprocess(spark, data_dir, settings)


def first_stockout_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' first stock-out and always-zero flag for the month and at the cut-off."""
    return labels.series_status_with_cutoff(
        Tables(spark, data_dir).inventory, TRAINING_CUTOFF
    )


def label_first_and_next_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row with the days to its series' first and next stock-outs."""
    return labels.add_first_and_next_labels(Tables(spark, data_dir).inventory).select(
        "row_id", *SNAPSHOT_KEYS, "days_to_oos", "next_oos_date", "days_to_next_oos"
    )


def leak_free_backtest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time training rows and labels for each backtest cut-off."""
    panel = Tables(spark, data_dir).inventory
    return labels.attach_cutoffs(panel, panel, BACKTEST_CUTOFFS).select(
        "cutoff", "row_id", *SNAPSHOT_KEYS, "oos_date", "days_to_oos"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's holiday flag and day of week, deriving the latter where it is missing."""
    return (
        Tables(spark, data_dir)
        .inventory.transform(calendar.fill_day_of_week)
        .transform(calendar.flag_holidays)
        .select("row_id", "daydate", "dayofweek", "was_derived", "is_holiday")
    )


def rolling_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' rolling balance mean and standard deviation over 3 and 7 rows."""
    features = rolling.add_rolling_balance(
        Tables(spark, data_dir).inventory.select("row_id", *SNAPSHOT_KEYS, "dailyboh")
    )
    return features.drop("dailyboh")


def rolling_balance_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling balance mean and standard deviation over 3 and 7 calendar days."""
    features = rolling.add_calendar_rolling_features(
        latest_snapshots(Tables(spark, data_dir).inventory)
    )
    return features.select(
        *SNAPSHOT_KEYS, *rolling.rolling_feature_names(), "days_used_7"
    )


def derive_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each snapshot's sales history and stock flags using only sales and balances."""
    snapshots = latest_snapshots(Tables(spark, data_dir).inventory)
    return history.add_history_features(snapshots).select(
        *SNAPSHOT_KEYS, *history.HISTORY_FEATURES
    )


def training_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training features and target as a matrix, preserving missing values."""
    train = splits.training_rows(
        splits.prepare_labelled_rows(Tables(spark, data_dir).inventory)
    )
    return write_feature_matrix(train, generate_temp_path(spark, "matrix"))


def sku_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the SKU code dictionary. SKUs without training rows are not assigned a code."""
    sku_dictionary = build_sku_dictionary(
        labels.add_labels(Tables(spark, data_dir).inventory)
    )
    return write_table(sku_dictionary, generate_temp_path(spark, "sku-codes"))


def category_label_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save smoothed target encodings for SKU and store, and apply them to both splits."""
    labelled = splits.assign_splits(
        labels.add_labels(Tables(spark, data_dir).inventory)
    )
    df = write_intermediate_table(
        labelled.select("row_id", "split", *SERIES_KEYS, "days_to_oos"), "labelled"
    )
    train, holdout = (
        df.filter(df.split == split) for split in (splits.TRAIN, splits.HOLDOUT)
    )
    encodings_dir = generate_temp_path(spark, "encodings")
    fit_target_encodings(train, ["itemsku", "storeid"]).save(encodings_dir)
    encodings = CategoryEncodings.load(spark, encodings_dir)
    encoded = encodings.encode_training(train, SERIES_KEYS).unionByName(
        encodings.encode(holdout)
    )
    return encoded.selectExpr(
        "row_id",
        "split",
        "itemsku_rows AS sku_rows",
        "itemsku_encoding AS sku_encoding",
        "storeid_rows AS store_rows",
        "storeid_encoding AS store_encoding",
    )


def assign_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the SKUs with training rows to five folds of similar size."""
    return sku_folds(
        splits.training_rows(labels.add_labels(Tables(spark, data_dir).inventory))
    )


def always_zero_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each store's manifest of the SKUs that were out of stock all month."""
    return publish_manifests(
        Tables(spark, data_dir).inventory, generate_temp_path(spark, "lists")
    )


def manifest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare this month's always-zero SKUs with each store's latest manifest."""
    tables = Tables(spark, data_dir)
    status = labels.series_status(tables.inventory)
    return overrides.compare_with_manifests(status, tables.manifests)


def exclude_listed_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out the series that a manifest marks as permanently out of stock."""
    tables = Tables(spark, data_dir)
    filtered = exclude_matching_keys(
        tables.inventory, explode_manifests(tables.manifests), SERIES_KEYS
    )
    return filtered.select("row_id", *SNAPSHOT_KEYS, balance().alias("dailyboh"))


def stocked_out_override_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broadest override set: series used in training or out of stock in the hold-out."""
    return overrides.stocked_out_series(Tables(spark, data_dir).inventory)

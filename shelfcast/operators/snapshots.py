"""Deduplicate exports and feeds, which contain duplicates and corrections, to one row per snapshot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import SERIES_KEYS, SNAPSHOT_KEYS
from shelfcast.functions.values import quoted
from shelfcast.operators.joins import split_by_bloom_filter
from shelfcast.operators.ranking import latest_per_group

# The latest version of a snapshot is the one that sorts highest on these columns. Export rows have
# a null ``sent_at``, so feed messages take precedence.
VERSION_ORDER = ("sent_at", "source_id")


def latest_snapshots(
    panel: DataFrame, series: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Deduplicate snapshots, keeping the last exported row of each."""
    return latest_per_group(panel, [*series, "daydate"], ["row_id"])


def latest_snapshots_low_shuffle(panel: DataFrame) -> DataFrame:
    """Like ``latest_snapshots``, but shuffle only the keys of snapshots that have no duplicates."""
    duplicate_keys_df = panel.groupBy(*SNAPSHOT_KEYS).count().filter("count > 1")
    possible_duplicates_df, unique_df = split_by_bloom_filter(
        panel, duplicate_keys_df, SNAPSHOT_KEYS
    )
    return unique_df.unionByName(latest_snapshots(possible_duplicates_df))


def latest_row_per_series(panel: DataFrame) -> DataFrame:
    """Return the most recent row of each series."""
    return latest_per_group(panel, SERIES_KEYS, ["daydate", "row_id"])


def has_snapshot_key() -> Column:
    """Return a predicate for valid feed messages: those with a non-null store, SKU and date."""
    return F.isnotnull("storeid") & F.isnotnull("itemsku") & F.isnotnull("daydate")


def winning_messages(feed: DataFrame, after: date | None = None) -> DataFrame:
    """Return the latest valid message per snapshot, optionally only for dates later than ``after``."""
    valid_df = feed.filter(has_snapshot_key())
    if after:
        valid_df = valid_df.filter(F.col("daydate") > after)
    return latest_per_group(valid_df, SNAPSHOT_KEYS, ["sent_at", "message_id"])


def export_versions(panel: DataFrame) -> DataFrame:
    """Return export rows with the ``VERSION_ORDER`` columns."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return panel.withColumnRenamed("row_id", "source_id").withColumn(
        "sent_at", null_timestamp
    )


def feed_versions(feed: DataFrame) -> DataFrame:
    """Return valid feed messages with the ``VERSION_ORDER`` columns."""
    return feed.filter(has_snapshot_key()).withColumnRenamed("message_id", "source_id")


def latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each snapshot according to ``VERSION_ORDER``."""
    return latest_per_group(versions_df, SNAPSHOT_KEYS, VERSION_ORDER)


def merged_snapshots(panel: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge both tables, keeping each snapshot's latest feed message or else its last export row."""
    return latest_versions(export_versions(panel).unionByName(feed_versions(feed)))


def snapshots_to_score(
    panel: DataFrame, feed: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Like ``merged_snapshots``, but null out every data column except the balance outside ``days``.

    Scoring needs only the balance from those rows, and nulls add almost no shuffle cost.
    """
    versions_df = export_versions(panel).unionByName(feed_versions(feed))
    is_scoring_day = F.col("daydate").isin(list(days))
    detail_cols = versions_df.drop(*SNAPSHOT_KEYS, *VERSION_ORDER, "dailyboh").columns
    pruned_df = versions_df.withColumns(
        {name: F.when(is_scoring_day, F.col(quoted(name))) for name in detail_cols}
    )
    return latest_versions(pruned_df)

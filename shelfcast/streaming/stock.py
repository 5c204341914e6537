"""Streaming jobs that maintain stock tables from the inventory feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import MONTH_END, ROLLING_WINDOWS, SERIES_KEYS, SNAPSHOT_KEYS
from shelfcast.functions.stock import balance, first_zero_date, is_zero
from shelfcast.functions.values import normalized_department
from shelfcast.operators.rolling import (
    add_snapshot_rolling_features,
    rolling_feature_names,
)
from shelfcast.operators.snapshots import (
    export_versions,
    feed_versions,
    has_snapshot_key,
    latest_versions,
    winning_messages,
)
from shelfcast.plans.merge import quarantine_invalid_messages
from shelfcast.reports.availability import compute_availability
from shelfcast.sources.versioned import AppendTable, UpsertTable
from shelfcast.streaming.live import IncrementalAggregator, LiveTable, StreamTarget

_MESSAGE_COLUMNS = ("message_id", "sent_at", *SNAPSHOT_KEYS, "dailyboh")


def track_latest_stock(feed_df: DataFrame, target: StreamTarget) -> LiveTable:
    """Track the latest balance of each series. Invalid messages are written to ``quarantine``.

    The state store holds one message per series, and each micro-batch is partially aggregated to
    that grain before the shuffle.
    """
    spark = feed_df.sparkSession
    result_table = UpsertTable(spark, f"{target.folder}/result", SERIES_KEYS)
    quarantine_table = AppendTable(spark, f"{target.folder}/quarantine", ["message_id"])
    latest_message = F.max(
        F.struct("daydate", "sent_at", "message_id", balance().alias("dailyboh"))
    )
    stock_df = (
        feed_df.filter(has_snapshot_key())
        .groupBy(*SERIES_KEYS)
        .agg(latest_message.alias("newest"))
        .select(*SERIES_KEYS, "newest.daydate", "newest.message_id", "newest.dailyboh")
    )
    queries = [
        target.start(
            "result", stock_df, lambda batch_df, _: result_table.upsert(batch_df)
        ),
        target.start(
            "quarantine",
            feed_df,
            lambda batch_df, _: quarantine_invalid_messages(batch_df, quarantine_table),
        ),
    ]
    return LiveTable(result_table, queries)


def track_stockout_status(feed_df: DataFrame, target: StreamTarget) -> LiveTable:
    """Track each series' first stock-out and always-zero flag. Corrections can retract either."""

    def compute_status(messages_df: DataFrame) -> DataFrame:
        snapshots_df = winning_messages(messages_df)
        return snapshots_df.groupBy(*SERIES_KEYS).agg(
            F.count("*").cast("int").alias("days_seen"),
            F.count_if(is_zero()).cast("int").alias("zero_days"),
            first_zero_date().alias("oos_date"),
            F.bool_and(is_zero()).alias("always_zero"),
        )

    return IncrementalAggregator(
        feed_df.select(*_MESSAGE_COLUMNS),
        target,
        SERIES_KEYS,
        winning_messages,
        compute_status,
    ).start()


def track_availability(feed_df: DataFrame, target: StreamTarget) -> LiveTable:
    """Track the share of SKUs in stock per store, department and day.

    A correction can move a SKU to another department, so all rows for a store and day are
    replaced together.
    """

    def aggregate_by_department(messages_df: DataFrame) -> DataFrame:
        department_keys = [
            "storeid",
            normalized_department().alias("department"),
            "daydate",
        ]
        return compute_availability(
            winning_messages(messages_df), department_keys
        ).drop("out_of_stock")

    stream_df = feed_df.select(*_MESSAGE_COLUMNS, "department")
    group_keys = ["storeid", "daydate"]
    return IncrementalAggregator(
        stream_df,
        target,
        group_keys,
        winning_messages,
        aggregate_by_department,
        "daydate",
    ).start()


def track_rolling_features(
    feed_df: DataFrame,
    history_df: DataFrame,
    target: StreamTarget,
    cutoff_date: date = MONTH_END,
    window_sizes: Sequence[int] = ROLLING_WINDOWS,
) -> LiveTable:
    """Maintain rolling balance features for snapshots after ``cutoff_date``.

    Window frames extend back into ``history_df``, an inventory export. A late or corrected
    snapshot also updates subsequent rows, even if its date is covered by the export.
    """
    spark = feed_df.sparkSession
    facts_table = AppendTable(
        spark, f"{target.folder}/facts", SERIES_KEYS, cluster_by=SERIES_KEYS
    )
    result_table = UpsertTable(spark, f"{target.folder}/result", SNAPSHOT_KEYS)

    def recompute_features(appended_df: DataFrame) -> None:
        affected_series_df = appended_df.groupBy(*SERIES_KEYS).agg(
            F.min("daydate").alias("since")
        )
        # Each batch stores a snapshot at most once, so a whole series fits in one partition.
        facts_df = facts_table.read(matching=appended_df.select(*SERIES_KEYS))
        versions_df = facts_df.join(affected_series_df, list(SERIES_KEYS)).repartition(
            *SERIES_KEYS
        )
        result_table.upsert(
            add_snapshot_rolling_features(latest_versions(versions_df), window_sizes)
            .filter(
                (F.col("daydate") > cutoff_date) & (F.col("daydate") >= F.col("since"))
            )
            .select(*SNAPSHOT_KEYS, *rolling_feature_names(window_sizes))
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        recompute_features(facts_table.append(latest_versions(feed_versions(batch_df))))

    if not result_table.exists():
        export_df = export_versions(
            history_df.select("row_id", *SNAPSHOT_KEYS, "dailyboh")
        )
        recompute_features(
            facts_table.append(latest_versions(export_df)).filter(
                F.col("daydate") > cutoff_date
            )
        )
    return LiveTable(
        result_table,
        [target.start("result", feed_df.select(*_MESSAGE_COLUMNS), process_batch)],
    )

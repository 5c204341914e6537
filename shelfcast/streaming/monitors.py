"""Streaming data quality monitors for the inventory feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import MONTH_END, SNAPSHOT_KEYS
from shelfcast.operators.snapshots import has_snapshot_key, winning_messages
from shelfcast.reports.drift import (
    compute_feature_means,
    compute_feature_sums,
    has_drifted,
    compute_means_from_sums,
)
from shelfcast.sources.schemas import RAW_FEATURES
from shelfcast.sources.storage import materialize
from shelfcast.sources.versioned import UpsertTable
from shelfcast.streaming.live import IncrementalAggregator, LiveTable, StreamTarget

# A day's snapshots are due the next day.
LATENESS_THRESHOLD_DAYS = 1


def track_drift(
    feed_df: DataFrame,
    baseline_df: DataFrame,
    target: StreamTarget,
    cutoff_date: date = MONTH_END,
    features: Sequence[str] = RAW_FEATURES,
) -> LiveTable:
    """Track each feature's daily mean after ``cutoff_date`` and flag drift from ``baseline_df``.

    Means are derived from partial sums per store and day, so a late message only requires
    recomputing that day for one store rather than for all stores.
    """
    baseline_means_df = materialize(
        compute_feature_means(baseline_df, features).select(
            "feature", F.col("mean").alias("base_mean")
        )
    )
    columns = dict.fromkeys(["message_id", "sent_at", *SNAPSHOT_KEYS, *features])
    stream_df = feed_df.filter(F.col("daydate") > cutoff_date).select(*columns)
    group_keys = ["storeid", "daydate"]

    def compute_partial_sums(messages_df: DataFrame) -> DataFrame:
        return compute_feature_sums(
            winning_messages(messages_df), features, by=group_keys
        )

    aggregator = IncrementalAggregator(
        stream_df,
        target,
        group_keys,
        winning_messages,
        compute_partial_sums,
        "daydate",
        name="sums",
    )
    result_table = UpsertTable(
        feed_df.sparkSession, f"{target.folder}/result", ["daydate"]
    )

    def upsert_drift_metrics(batch_df: DataFrame, batch_id: int) -> None:
        affected_sums_df = aggregator.table.read(
            matching=aggregator.absorb(batch_df, batch_id).select("daydate")
        )
        result_table.upsert(
            compute_means_from_sums(affected_sums_df, features, by=["daydate"])
            # Small enough to broadcast: one row per feature.
            .join(F.broadcast(baseline_means_df), "feature")
            .select(
                "daydate", "feature", "n", F.col("mean").alias("day_mean"), "base_mean"
            )
            .withColumn("drifted", has_drifted("base_mean", "day_mean"))
        )

    return LiveTable(
        result_table, [target.start("result", stream_df, upsert_drift_metrics)]
    )


def track_lateness(feed_df: DataFrame, target: StreamTarget) -> LiveTable:
    """Track counts of late, redelivered and invalid messages per send date and store."""
    group_keys = ["sent_on", "storeid"]
    delay_days = F.when(has_snapshot_key(), F.datediff("sent_on", "daydate"))
    stream_df = feed_df.withColumn("sent_on", F.to_date("sent_at")).withColumn(
        "delay", delay_days
    )

    def count_deliveries(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*group_keys, "message_id", "delay").agg(
            F.count("*").alias("copies")
        )

    def compute_delivery_metrics(facts_df: DataFrame) -> DataFrame:
        # A message has only one fact per batch that delivered it, so deduplication and
        # aggregation can share one shuffle.
        messages_df = (
            facts_df.repartition("message_id")
            .distinct()
            .groupBy(*group_keys, "message_id", "delay")
            .agg(F.sum("copies").alias("copies"))
        )
        return messages_df.groupBy(*group_keys).agg(
            F.count("*").alias("messages"),
            F.sum(F.col("copies") - 1).alias("redelivered"),
            F.count_if(F.isnull("delay")).alias("unusable"),
            F.count_if(F.col("delay") > LATENESS_THRESHOLD_DAYS).alias("late"),
            F.max("delay").alias("max_delay_days"),
        )

    return IncrementalAggregator(
        stream_df,
        target,
        group_keys,
        count_deliveries,
        compute_delivery_metrics,
        "sent_on",
    ).start()

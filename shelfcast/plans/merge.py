"""Incremental merges of new days and corrections from the feed into stored tables.

Every stored snapshot records its source message or export row, and is only replaced by a newer
version. Merges are therefore idempotent and independent of batch order, and an interrupted job
recovers by reapplying its last batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.config import SERIES_KEYS, SNAPSHOT_KEYS, PanelSettings
from shelfcast.operators import snapshots
from shelfcast.operators.joins import split_by_bloom_filter
from shelfcast.operators.snapshots import VERSION_ORDER
from shelfcast.operators.splits import prepare_snapshots
from shelfcast.sources.daily import DailyTable
from shelfcast.sources.sinks import scratch_tables
from shelfcast.sources.tables import nan_to_null
from shelfcast.sources.versioned import AppendTable, UpsertTable

_BALANCE_COLUMNS = (*SNAPSHOT_KEYS, *VERSION_ORDER, "dailyboh")


def split_into_batches(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog of messages into ``num_batches`` equal ``sent_at`` intervals."""
    min_sent_at, max_sent_at = feed.agg(F.min("sent_at"), F.max("sent_at")).first()
    if min_sent_at is None:
        return []
    start_times = [
        str(min_sent_at + (max_sent_at - min_sent_at) * index / num_batches)
        for index in range(num_batches)
    ]
    start_conditions = [
        F.col("sent_at") >= F.lit(start).cast("timestamp_ntz") for start in start_times
    ]
    end_conditions = [*start_conditions[1:], F.lit(False)]
    return [
        feed.filter(started & ~ended)
        for started, ended in zip(start_conditions, end_conditions, strict=True)
    ]


def quarantine_invalid_messages(messages: DataFrame, quarantine: AppendTable) -> None:
    """Quarantine messages with a missing store, SKU or date, skipping duplicates."""
    quarantine.append_new(messages.filter(~snapshots.has_snapshot_key()).distinct())


class InventoryStore:
    """The inventory ``table``, with one row per snapshot and partitioned by day.

    Besides all input columns, a row has its ``source_id`` and ``sent_at``, and an ``action``:
    'kept' from the export, 'updated' by the feed, or 'inserted' if it exists only in the feed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = DailyTable(spark, f"{folder}/inventory")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", ["message_id"])

    def initialise(self, panel: DataFrame) -> None:
        """Create the table from an export if it does not exist."""
        if not self.table.exists():
            initial_rows = snapshots.export_versions(
                snapshots.latest_snapshots_low_shuffle(panel)
            )
            self.table.replace_days(
                nan_to_null(initial_rows).withColumn("action", F.lit("kept"))
            )

    def apply(self, batch: DataFrame) -> None:
        """Merge a batch of messages atomically. The latest version replaces the entire row.

        Only day partitions with a changed snapshot are rewritten. Their unchanged rows are copied
        from file to file, unless those files are small enough to be compacted.
        """
        run_concurrently(
            batch.sparkSession,
            [
                lambda: self._merge(batch),
                lambda: quarantine_invalid_messages(batch, self.quarantine),
            ],
        )

    def _merge(self, batch: DataFrame) -> None:
        incoming = snapshots.feed_versions(batch)
        candidates, _ = split_by_bloom_filter(
            self.table.read_days(_collect_distinct_days(incoming)),
            incoming,
            SNAPSHOT_KEYS,
        )
        existing = candidates.select(
            *SNAPSHOT_KEYS,
            F.struct(*VERSION_ORDER).alias("_stored"),
            (F.col("action") != "inserted").alias("_exported"),
        )
        upserts = (
            snapshots.latest_versions(incoming)
            .join(existing, list(SNAPSHOT_KEYS), "left")
            .filter(F.isnull("_stored") | (F.struct(*VERSION_ORDER) > F.col("_stored")))
            .withColumn(
                "action", F.when(F.col("_exported"), "updated").otherwise("inserted")
            )
            .withColumn("_replaces", F.isnotnull("_stored"))
            .drop("_stored", "_exported")
        )
        with scratch_tables(batch.sparkSession, "delivery") as write_scratch:
            changes = write_scratch(nan_to_null(upserts))
            if days := _collect_distinct_days(changes):
                replaced_keys = changes.filter("_replaces").select(*SNAPSHOT_KEYS)
                self._rewrite(days, replaced_keys, changes.drop("_replaces"))

    def _rewrite(
        self, days: list[date], replaced_keys: DataFrame, changes: DataFrame
    ) -> None:
        existing = self.table.read_days(days)
        passthrough = None
        if not self.table.has_small_files(days):
            existing, passthrough = split_by_bloom_filter(
                existing, replaced_keys, SNAPSHOT_KEYS
            )
        unchanged = existing.join(
            replaced_keys, list(SNAPSHOT_KEYS), "left_anti"
        ).select(existing["*"])
        self.table.replace_days(
            unchanged.unionByName(changes, allowMissingColumns=True), passthrough
        )


def _collect_distinct_days(df: DataFrame) -> list[date]:
    return df.agg(F.collect_set("daydate")).first()[0]


class FeatureStore:
    """A ``table`` of labels, holiday flag and rolling features, with one row per snapshot.

    Each row also records whether it exists only in the feed (``is_new``) and its label before any
    batch was applied (``old_days_to_oos``).
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: PanelSettings = PanelSettings()
    ) -> None:
        self.table = UpsertTable(spark, path, SNAPSHOT_KEYS, cluster_by=SERIES_KEYS)
        self.settings = settings

    def initialise(self, panel: DataFrame) -> None:
        """Create the table from an export if it does not exist."""
        if not self.table.exists():
            initial_rows = snapshots.export_versions(snapshots.latest_snapshots(panel))
            prepared = prepare_snapshots(
                initial_rows.select(*_BALANCE_COLUMNS), self.settings
            )
            audit_cols = {
                "is_new": F.lit(False),
                "old_days_to_oos": F.col("days_to_oos"),
            }
            self.table.upsert(prepared.withColumns(audit_cols))

    def apply(self, batch: DataFrame) -> None:
        """Recompute the series affected by the batch and upsert the changed rows.

        A single correction can create, move or remove a stock-out, which relabels earlier days.
        """
        incoming = snapshots.latest_versions(
            snapshots.feed_versions(batch).select(*_BALANCE_COLUMNS)
        )
        affected_keys = batch.select(*SERIES_KEYS)
        existing, _ = split_by_bloom_filter(
            self.table.history(near=affected_keys), affected_keys, SERIES_KEYS
        )
        row_values = F.struct(*existing.drop(*SNAPSHOT_KEYS, "_version").columns)

        # Both inputs have a bounded number of rows per snapshot, so it is safe to partition by
        # series, and all the windows reuse that single shuffle.
        versions = existing.unionByName(incoming, allowMissingColumns=True).repartition(
            *SERIES_KEYS
        )
        latest_first = Window.partitionBy(*SNAPSHOT_KEYS).orderBy(
            *map(F.desc, [*VERSION_ORDER, "_version"])
        )
        snapshot_window = latest_first.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_affected = F.bool_or(F.isnull("_version")).over(
            Window.partitionBy(*SERIES_KEYS)
        )
        ranked = versions.select(
            *_BALANCE_COLUMNS,
            F.coalesce(F.max("is_new").over(snapshot_window), F.lit(True)).alias(
                "is_new"
            ),
            F.max("old_days_to_oos").over(snapshot_window).alias("old_days_to_oos"),
            F.row_number().over(latest_first).alias("_rank"),
            row_values.alias("_before"),
            "_version",
        )
        latest = ranked.withColumn("_touched", is_affected).filter(
            "_touched AND _rank = 1"
        )
        recomputed = prepare_snapshots(
            latest.drop("_touched", "_version"), self.settings
        )
        self.table.upsert(
            recomputed.filter(row_values != F.col("_before")).drop("_rank", "_before")
        )

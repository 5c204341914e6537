"""Shared streaming utilities: query management and incremental aggregation with corrections."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources.versioned import AppendTable, UpsertTable


@dataclass(frozen=True)
class StreamTarget:
    """The location of a streaming job's tables and checkpoints, and its trigger interval.

    A job restarted with the same ``folder`` resumes from its checkpoints. Without an ``interval``,
    such as "5 minutes", it processes all available data and stops.
    """

    folder: str
    interval: str | None = None

    def start(
        self,
        name: str,
        rows: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Start an update-mode query that passes each micro-batch and its ID to ``write_batch``.

        Spark replays an uncommitted batch after a restart, so ``write_batch`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )


@dataclass(frozen=True)
class LiveTable:
    """A result table and the streaming queries that update it."""

    table: UpsertTable | AppendTable
    queries: Sequence[StreamingQuery]

    def wait(self) -> DataFrame:
        """Wait for the queries to terminate and return the table. If one fails, all are stopped."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop the queries."""
        for query in self.queries:
            query.stop()


class IncrementalAggregator:
    """Incrementally aggregates a stream with duplicates and corrections into ``table``.

    Spark cannot retract a row from a streaming aggregation, and without a watermark its state
    would grow unbounded. Instead, each micro-batch is persisted as facts and only the affected
    groups are recomputed.

    Args:
        scope: The grouping columns. All output rows for a group are replaced together.
        digest: Reduces a micro-batch to facts, which are stored with their ``batch_id``.
        summarise: Aggregates all facts of the affected groups into output rows. A replayed batch
            can store its facts twice, so duplicates must not change the result.
        day: A date column in ``scope`` to partition the facts by, so that a batch reads only the
            affected partitions. If omitted, the facts are clustered by ``scope``.
        name: The output table's subdirectory under ``target.folder``.
    """

    def __init__(
        self,
        rows: DataFrame,
        target: StreamTarget,
        scope: Sequence[str],
        digest: Callable[[DataFrame], DataFrame],
        summarise: Callable[[DataFrame], DataFrame],
        day: str | None = None,
        name: str = "result",
    ) -> None:
        self.rows, self.target = rows, target
        self.digest, self.summarise = digest, summarise
        cluster_columns = () if day else scope
        self.facts = AppendTable(
            rows.sparkSession, f"{target.folder}/facts", scope, day, cluster_columns
        )
        self.table = UpsertTable(rows.sparkSession, f"{target.folder}/{name}", scope)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Apply one micro-batch to the table and return the upserted rows."""
        appended_df = self.facts.append(
            self.digest(batch_df).withColumn("batch_id", F.lit(batch_id))
        )
        affected_facts_df = self.facts.read(
            matching=appended_df.select(*self.table.keys)
        )
        return self.table.upsert(self.summarise(affected_facts_df))

    def start(self) -> LiveTable:
        """Start the streaming query that updates the table."""
        return LiveTable(
            self.table, [self.target.start("result", self.rows, self.absorb)]
        )

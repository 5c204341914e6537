"""Ingestion of raw CSV exports into a typed table, with a quarantine for malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.operators.export_lines import (
    CHECKED_COLUMNS,
    LINE,
    column_names,
    parse_lines,
)
from shelfcast.sources.storage import materialize
from shelfcast.sources.versioned import AppendTable


class ExportStore:
    """Storage for parsed ``records``, partitioned by day, and rejected lines in ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.records = AppendTable(
            spark, f"{folder}/records", LINE, partition_by="daydate"
        )
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", LINE)

    def load(self, lines: DataFrame) -> None:
        """Load complete files. Lines already stored are skipped, so loads are idempotent."""
        parsed = materialize(parse_lines(lines, column_names(lines)))
        is_valid = F.col("status") == "ok"
        accepted = parsed.filter(is_valid).drop("status", "raw_text")
        rejected = parsed.filter(~is_valid).select(
            *LINE, "raw_text", F.col("status").alias("reason")
        )
        run_concurrently(
            lines.sparkSession,
            [
                lambda: self.records.append_new(accepted),
                lambda: self.quarantine.append_new(rejected),
            ],
        )

    def line_statuses(self) -> DataFrame:
        """Return the status of every loaded line, with the validated columns of accepted lines."""
        accepted = self.records.read().select(
            *LINE, F.lit("ok").alias("status"), *CHECKED_COLUMNS
        )
        rejected = self.quarantine.read().select(*LINE, F.col("reason").alias("status"))
        return accepted.unionByName(rejected, allowMissingColumns=True)

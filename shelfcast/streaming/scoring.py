"""Streaming inference for scoring requests."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import SERIES_KEYS
from shelfcast.functions.text import finite, json_numbers
from shelfcast.plans.forecast import Forecaster
from shelfcast.sources.sinks import write_intermediate_table
from shelfcast.sources.storage import materialize
from shelfcast.sources.versioned import AppendTable
from shelfcast.streaming.live import LiveTable, StreamTarget

RESPONSE_COLUMNS = (
    "request_id",
    *SERIES_KEYS,
    "status",
    "overridden",
    "pred_days_to_oos",
)


def score_requests(requests_df: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Add ``status``, ``overridden`` and ``pred_days_to_oos`` to each request.

    Features are the request's store, SKU and the numeric fields of its JSON ``payload``. A request
    without a store, a SKU or a well-formed JSON object is 'rejected' and gets no prediction.
    """
    feature_names = [
        name for name in forecaster.model.features.names if name not in SERIES_KEYS
    ]
    parsed_df = requests_df.withColumn(
        "_fields", json_numbers(F.col("payload"), feature_names)
    )
    features_df = parsed_df.withColumns(
        {name: finite(F.col("_fields")[name]) for name in feature_names}
    )
    is_valid = F.isnotnull("storeid") & F.isnotnull("itemsku") & F.isnotnull("_fields")
    return forecaster.predict(features_df).select(
        *requests_df.columns,
        F.when(is_valid, "scored").otherwise("rejected").alias("status"),
        F.when(is_valid, F.col("overridden")).alias("overridden"),
        F.when(is_valid, F.col("pred_days_to_oos")).alias("pred_days_to_oos"),
    )


def serve_requests(
    requests_df: DataFrame, forecaster: Forecaster, target: StreamTarget
) -> LiveTable:
    """Append one response per request. Rejected requests are also quarantined with their payload.

    Duplicates of a request share its ``sent_at``, so each micro-batch deduplicates only against
    stored rows from its earliest ``sent_at`` onward. This avoids unbounded streaming state.
    """
    spark = requests_df.sparkSession
    responses_table = AppendTable(spark, f"{target.folder}/result", ["request_id"])
    quarantine_table = AppendTable(spark, f"{target.folder}/quarantine", ["request_id"])
    # Snapshot the overrides so every batch sees the same data, even if the source changes mid-run.
    forecaster = replace(
        forecaster,
        overrides=write_intermediate_table(forecaster.overrides, "overrides"),
    )

    def write_responses(batch_df: DataFrame, _: int) -> None:
        responses_df = materialize(score_requests(batch_df.distinct(), forecaster))
        min_sent_at = responses_df.agg(F.min("sent_at").cast("string")).first()[0]
        sent_at_filter = F.col("sent_at") >= F.lit(min_sent_at).cast("timestamp_ntz")
        rejected_df = responses_df.filter(F.col("status") == "rejected").select(
            *requests_df.columns
        )
        quarantine_table.append_new(rejected_df, among=sent_at_filter)
        responses_table.append_new(
            responses_df.select(*RESPONSE_COLUMNS, "sent_at"), among=sent_at_filter
        )

    return LiveTable(
        responses_table, [target.start("result", requests_df, write_responses)]
    )

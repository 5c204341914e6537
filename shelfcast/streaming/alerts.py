"""Streaming jobs that generate alerts from forecasts and track their outcomes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import ALERT_HORIZON_DAYS, MONTH_END, SERIES_KEYS, SNAPSHOT_KEYS
from shelfcast.functions.predictions import rounded_prediction
from shelfcast.operators.labels import attach_zero_days, next_zero_day, zero_stock_rows
from shelfcast.operators.snapshots import has_snapshot_key
from shelfcast.sources.versioned import AppendTable, UpsertTable
from shelfcast.streaming.live import IncrementalAggregator, LiveTable, StreamTarget


def track_alerts(
    forecasts_df: DataFrame,
    target: StreamTarget,
    horizon_days: int = ALERT_HORIZON_DAYS,
) -> LiveTable:
    """Maintain one alert per series and run of consecutive days with a forecast within the horizon.

    A late forecast can merge two alerts, so all alerts for a series are replaced together.
    """
    at_risk_df = forecasts_df.filter(rounded_prediction() <= horizon_days).select(
        "forecast_id",
        *SNAPSHOT_KEYS,
        F.date_add("daydate", rounded_prediction()).alias("risk_date"),
    )
    return IncrementalAggregator(
        at_risk_df,
        target,
        SERIES_KEYS,
        lambda df: df.distinct(),
        _group_consecutive_days,
    ).start()


def _group_consecutive_days(facts: DataFrame) -> DataFrame:
    at_risk_df = facts.drop("batch_id").distinct()
    daily_df = at_risk_df.groupBy(*SNAPSHOT_KEYS).agg(
        F.count("*").alias("forecasts"), F.min("risk_date").alias("risk_date")
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy(*SERIES_KEYS).orderBy("daydate")
    )
    return (
        daily_df.withColumn("run", F.date_sub("daydate", row_number))
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            F.min("daydate").alias("first_date"),
            F.max("daydate").alias("last_date"),
            F.sum("forecasts").alias("forecasts"),
            F.min("risk_date").alias("risk_date"),
        )
        .drop("run")
    )


def track_alert_outcomes(
    forecasts_df: DataFrame,
    feed_df: DataFrame,
    target: StreamTarget,
    cutoff_date: date = MONTH_END,
    horizon_days: int = ALERT_HORIZON_DAYS,
) -> LiveTable:
    """Track the first stock-out within the horizon of each alerting forecast after ``cutoff_date``.

    Either side can arrive arbitrarily late, and an alert is listed as unconfirmed until matched.
    A stream-stream outer join would require a watermark, so both sides are persisted on arrival
    and each micro-batch re-evaluates the recent alerts of the affected series.
    """
    spark = forecasts_df.sparkSession
    alert_columns = ["forecast_id", "run_id", *SNAPSHOT_KEYS]
    alerts_df = forecasts_df.filter(rounded_prediction() <= horizon_days).select(
        *alert_columns
    )
    stockouts_df = zero_stock_rows(feed_df.filter(has_snapshot_key())).select(
        *SNAPSHOT_KEYS, "dailyboh"
    )
    events_df = alerts_df.unionByName(stockouts_df, allowMissingColumns=True).filter(
        F.col("daydate") > cutoff_date
    )

    facts_table = AppendTable(
        spark, f"{target.folder}/facts", SERIES_KEYS, cluster_by=SERIES_KEYS
    )
    result_table = UpsertTable(spark, f"{target.folder}/result", ["forecast_id"])

    def upsert_outcomes(batch_df: DataFrame, _: int) -> None:
        appended_df = facts_table.append(batch_df.distinct())
        start_date = appended_df.agg(
            F.date_sub(F.min("daydate"), horizon_days)
        ).first()[0]
        facts_df = facts_table.read(matching=appended_df.select(*SERIES_KEYS)).filter(
            F.col("daydate") >= start_date
        )
        within_horizon = F.datediff("zero_date", "daydate") <= horizon_days
        result_table.upsert(
            attach_zero_days(
                facts_df.filter(F.isnotnull("forecast_id")).distinct(), facts_df
            )
            .select(*alert_columns, next_zero_day().alias("zero_date"))
            .withColumn("zero_date", F.when(within_horizon, F.col("zero_date")))
            .withColumn("confirmed", F.isnotnull("zero_date"))
        )

    return LiveTable(result_table, [target.start("result", events_df, upsert_outcomes)])

"""Daily forecast cycle: log a model's forecasts, generate alerts and track forecast error."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.config import ALERT_HORIZON_DAYS, SERIES_KEYS, SNAPSHOT_KEYS
from shelfcast.operators.overrides import add_risk_date
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.plans.forecast import Forecaster
from shelfcast.plans.publish import publish_weekly_errors
from shelfcast.sources import schemas
from shelfcast.sources.sinks import replace_days

_FORECASTS_PER_DAY = 10**12


class CycleTables(NamedTuple):
    """Output tables of the cycle, each stored under its field name in the output folder."""

    forecast_log: DataFrame
    alerts: DataFrame
    weekly_errors: DataFrame


def run_cycle(
    snapshots: DataFrame,
    model_path: str,
    overrides_path: str,
    run_id: int,
    days: Sequence[date],
    output_folder: str,
    horizon: int = ALERT_HORIZON_DAYS,
) -> CycleTables:
    """Score the given days, write their forecasts and alerts, and update all weekly errors.

    ``snapshots`` must contain the full history, since it also provides the actual outcomes. The log
    has the columns that the planning and monitoring jobs read, plus the final prediction shown to
    planners.

    Each day's forecasts and alerts are overwritten in full, and a forecast's ID is derived from its
    date and its row number within that day. Rerunning the same days after a failure or a correction
    therefore creates no duplicates and removes stale rows.
    """
    spark = snapshots.sparkSession
    prediction_cols = ["overridden", "pred_days_to_oos"]
    scored = Forecaster.load(spark, model_path, overrides_path).predict_days(
        snapshots, days
    )
    numbered = add_row_numbers(
        scored.select(*SNAPSHOT_KEYS, "pred", *prediction_cols),
        ["daydate"],
        SERIES_KEYS,
        "place",
    )
    log_entries = numbered.withColumns(
        {
            "forecast_id": F.unix_date("daydate") * _FORECASTS_PER_DAY + F.col("place"),
            "issued_at": F.localtimestamp(),
            "run_id": F.lit(run_id).cast("bigint"),
        }
    ).select(*schemas.FORECASTS.names, *prediction_cols)
    forecast_log = replace_days(log_entries, f"{output_folder}/forecast_log", days=days)

    within_horizon = forecast_log.filter(
        F.col("daydate").isin(list(days)) & (F.col("pred_days_to_oos") <= horizon)
    )
    alerts = add_risk_date(within_horizon).select(
        "forecast_id", *SNAPSHOT_KEYS, *prediction_cols, "risk_date"
    )
    jobs = [
        lambda: replace_days(alerts, f"{output_folder}/alerts", days=days),
        lambda: publish_weekly_errors(
            forecast_log, snapshots, f"{output_folder}/weekly_errors"
        ),
    ]
    return CycleTables(forecast_log, *run_concurrently(spark, jobs))

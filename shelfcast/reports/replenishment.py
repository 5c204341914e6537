"""Risk dates, work lists and alerts for planners, derived from the forecast log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import ALERT_HORIZON_DAYS, SERIES_KEYS
from shelfcast.functions.predictions import rounded_prediction
from shelfcast.operators import forecasts
from shelfcast.operators.overrides import add_risk_date, postprocess
from shelfcast.operators.ranking import add_row_numbers, top_n_per_group
from shelfcast.operators.snapshots import latest_row_per_series

SHELF_POSITION_COLUMNS = ("aisle", "section", "positionnumber")


def _add_rounded_risk_date(forecast_log: DataFrame) -> DataFrame:
    return add_risk_date(
        forecast_log.withColumn("pred_days_to_oos", rounded_prediction())
    )


def get_most_urgent_series(forecast_log: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each day's ``top_n`` series with the earliest predicted stock-out across stores."""
    latest_df = forecasts.latest_per_snapshot(forecast_log)
    urgent_df = top_n_per_group(
        latest_df, ["daydate"], ["pred", *SERIES_KEYS], top_n, "priority"
    )
    return _add_rounded_risk_date(urgent_df).select(
        "daydate", "priority", *SERIES_KEYS, "pred_days_to_oos", "risk_date"
    )


def build_store_work_lists(forecast_log: DataFrame, panel: DataFrame) -> DataFrame:
    """Rank each store's forecast SKUs by risk date and add their latest shelf position."""
    risk_dates = _add_rounded_risk_date(
        forecasts.latest_per_series(forecast_log)
    ).select(*SERIES_KEYS, "risk_date")
    shelf_positions = latest_row_per_series(panel).select(
        *SERIES_KEYS, *SHELF_POSITION_COLUMNS
    )
    joined_df = risk_dates.join(shelf_positions, list(SERIES_KEYS), "left")
    ranked_df = add_row_numbers(
        joined_df, ["storeid"], ["risk_date", "itemsku"], "priority"
    )
    return ranked_df.select(
        *SERIES_KEYS, "priority", "risk_date", *SHELF_POSITION_COLUMNS
    )


def build_alerts(
    forecast_log: DataFrame, overrides: DataFrame, horizon: int = ALERT_HORIZON_DAYS
) -> DataFrame:
    """Return series predicted to be out of stock within ``horizon`` days of ``as_of``.

    ``as_of`` is the latest ``daydate`` in the forecast log.
    """
    return (
        add_risk_date(postprocess(forecasts.latest_per_series(forecast_log), overrides))
        .withColumn("as_of", forecast_log.agg(F.max("daydate")).scalar())
        .filter(F.col("risk_date") <= F.date_add("as_of", horizon))
        .select(
            *SERIES_KEYS,
            "daydate",
            "as_of",
            "overridden",
            "pred_days_to_oos",
            "risk_date",
        )
    )


def build_risk_history(forecast_log: DataFrame) -> DataFrame:
    """Return each series' effective risk date per forecast day, with its day-over-day change.

    Each forecast is forward-filled until the series' next forecast using an explode, so the row
    count grows only after the last shuffle.
    """
    forecast_days = (
        forecasts.drop_missing_predictions(forecast_log).select("daydate").distinct()
    )
    calendar = forecast_days.agg(F.sort_array(F.collect_list("daydate"))).scalar()

    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("daydate")
    validity_intervals = _add_rounded_risk_date(
        forecasts.latest_per_snapshot(forecast_log)
    ).select(
        *SERIES_KEYS,
        F.col("daydate").alias("forecast_date"),
        "risk_date",
        F.lead("daydate").over(series_window).alias("replaced_on"),
        F.datediff("risk_date", F.lag("risk_date").over(series_window)).alias("move"),
    )
    start = F.array_position("calendar", F.col("forecast_date"))
    end = F.coalesce(
        F.array_position("calendar", F.col("replaced_on")), F.size("calendar") + 1
    )
    moved_days = F.when(
        F.col("as_of") == F.col("forecast_date"), F.col("move")
    ).otherwise(0)
    return (
        validity_intervals.withColumn("calendar", calendar)
        .withColumn("as_of", F.explode(F.slice("calendar", start, end - start)))
        .select(
            "as_of",
            *SERIES_KEYS,
            "forecast_date",
            "risk_date",
            moved_days.alias("moved_days"),
        )
    )

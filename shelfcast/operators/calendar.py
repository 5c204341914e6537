"""Calendar features."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import HOLIDAYS
from shelfcast.functions.dates import holiday_flag


def flag_holidays(panel: DataFrame, holidays: Sequence[date] = HOLIDAYS) -> DataFrame:
    """Add ``is_holiday``: 1 on the given dates, otherwise 0."""
    return panel.withColumn("is_holiday", holiday_flag(holidays))


def ensure_day_of_week(panel: DataFrame) -> DataFrame:
    """Derive ``dayofweek`` if the column is missing. Nulls in an existing column are not filled."""
    return (
        panel
        if "dayofweek" in panel.columns
        else fill_day_of_week(panel).drop("was_derived")
    )


def fill_day_of_week(panel: DataFrame) -> DataFrame:
    """Fill missing ``dayofweek`` values (Monday is 0) and flag those rows in ``was_derived``."""
    reported_day = F.col("dayofweek") if "dayofweek" in panel.columns else F.lit(None)
    return panel.withColumns(
        {
            "dayofweek": F.coalesce(reported_day, F.weekday("daydate")).cast("bigint"),
            "was_derived": reported_day.isNull(),
        }
    )

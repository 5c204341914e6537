"""Date expressions based on the ``daydate`` column."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_until(target_date: Column) -> Column:
    """Return the calendar days from ``daydate`` to ``target_date``, or null if it has passed."""
    return F.when(target_date >= F.col("daydate"), F.datediff(target_date, "daydate"))


def holiday_flag(holidays: Sequence[date]) -> Column:
    """Return 1 if ``daydate`` is in ``holidays``, otherwise 0."""
    return F.when(F.col("daydate").isin(list(holidays)), 1).otherwise(0)


def week_start() -> Column:
    """Return the Monday on or before ``daydate``."""
    return F.date_sub("daydate", F.weekday("daydate"))

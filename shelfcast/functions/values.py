"""Helpers for missing values, standard deviation and name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(name: str) -> Column:
    """Cast the column to double and replace NaN with null.

    Both mean "missing" in the data, but Spark sorts NaN above every number and propagates it
    through sums.
    """
    return F.expr(f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)")


def stable_stddev(value: Column) -> Column:
    """Aggregate to the sample standard deviation: exactly 0 if constant, null for a single value.

    Merging partial variances introduces floating-point error, so constant groups are detected by
    comparing their min and max.
    """
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(value))


def normalized_department() -> Column:
    """Trim and lowercase ``department``, using 'unknown' for null or empty values."""
    name = F.lower(F.trim("department"))
    return F.when(name != "", name).otherwise("unknown")

"""Stock status expressions derived from the closing balance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import number


def balance() -> Column:
    """Return the closing balance, or null if it is missing."""
    return number("dailyboh")


def is_zero() -> Column:
    """Return whether the row is a stock-out. Null-safe: false for negative or missing balances."""
    return F.col("dailyboh").eqNullSafe(0)


def is_in_stock() -> Column:
    """Return whether the balance is positive, or null if it is missing."""
    return balance() > 0


def days_of_cover() -> Column:
    """Return the days of stock remaining at last week's average sales rate.

    The result is null if the balance or sales are missing, or if nothing was sold.
    """
    avg_sales = number("avg_sales_last7")
    return F.when(
        avg_sales > 0, F.when(balance() < 0, 0.0).otherwise(balance()) / avg_sales
    )


def first_zero_date() -> Column:
    """Aggregate to the earliest stock-out date, or null if there is none."""
    return F.min(F.when(is_zero(), F.col("daydate")))


def first_nonzero_date() -> Column:
    """Aggregate to the earliest date of a non-stock-out row, or null if there is none."""
    return F.min(F.when(~is_zero(), F.col("daydate")))

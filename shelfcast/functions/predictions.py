"""Column expressions for ``pred``, the raw prediction of days until stock-out."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import number


def rounded_prediction() -> Column:
    """Clip ``pred`` to a minimum of 0 and round half to even.

    Missing predictions stay null, because filling them with 0 would trigger false alerts.
    """
    pred = number("pred")
    return F.when(pred < 0, 0).otherwise(F.rint(pred).cast("int"))


def absolute_error(prediction: Column | None = None) -> Column:
    """Return the absolute error of a prediction (``pred`` by default) against ``days_to_oos``."""
    return F.abs(
        (F.col("pred") if prediction is None else prediction) - F.col("days_to_oos")
    )

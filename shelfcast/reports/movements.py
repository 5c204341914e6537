"""Reconciliation of daily inventory balances against deliveries and sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import SERIES_KEYS, SNAPSHOT_KEYS
from shelfcast.functions.stock import balance, is_zero
from shelfcast.functions.values import number

TOLERANCE = 0.001


def reconcile_balances(snapshots: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Compare each balance with the previous calendar day's balance plus deliveries minus sales.

    The ``gap`` from ``expected_boh`` determines each snapshot's ``status``: 'short', 'over',
    'balanced' or 'unknown'. If a series' first stock-out is short, sales do not explain it, so
    all snapshots up to and including that date are flagged as ``suspect_label``.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("daydate")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_consecutive_day = (
        F.datediff("daydate", F.lag("daydate").over(series_window)) == 1
    )
    expected_boh = (
        F.lag(balance()).over(series_window)
        + number("shippedquantity")
        - number("salesquantity")
    )
    gap = F.col("gap")
    status = (
        F.when(gap.isNull(), "unknown")
        .when(gap < -tolerance, "short")
        .when(gap > tolerance, "over")
        .otherwise("balanced")
    )
    first_stockout = F.min(F.when(is_zero(), F.struct("daydate", "status"))).over(
        unbounded_window
    )
    is_suspect = F.expr("first_out.status = 'short' AND daydate <= first_out.daydate")
    return (
        snapshots.withColumn("expected_boh", F.when(is_consecutive_day, expected_boh))
        .withColumn("gap", balance() - F.col("expected_boh"))
        .withColumn("status", status)
        .withColumn("first_out", first_stockout)
        .withColumn("suspect_label", F.coalesce(is_suspect, F.lit(False)))
        .select(*SNAPSHOT_KEYS, "expected_boh", "gap", "status", "suspect_label")
    )

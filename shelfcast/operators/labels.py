"""Compute stock-out dates per series and derive days-to-stock-out labels.

Only a balance of exactly 0 is a stock-out, and every row counts, including duplicate dates. Series
are aggregated first and joined back, so no series has to fit in a single task.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import SERIES_KEYS
from shelfcast.functions.dates import days_until
from shelfcast.functions.stock import first_nonzero_date, first_zero_date, is_zero
from shelfcast.operators.joins import join_lookup


def zero_stock_rows(panel: DataFrame) -> DataFrame:
    """Filter to stock-out rows. The predicate is pushed down to the Parquet scan."""
    # Parquet distinguishes -0.0 from 0.0, so an equality filter would skip row groups with only -0.0.
    return panel.filter(F.col("dailyboh").between(-0.0, 0.0))


def series_status(
    panel: DataFrame, series: Sequence[str] = SERIES_KEYS, as_of: date | None = None
) -> DataFrame:
    """Return each series' ``row_count``, first stock-out ``oos_date`` and ``always_zero`` flag.

    A single missing balance makes ``always_zero`` false. If ``as_of`` is given, only rows on or
    before that date are used.
    """
    history_df = panel.filter(F.col("daydate") <= as_of) if as_of else panel
    return history_df.groupBy(*series).agg(
        F.count("*").alias("row_count"),
        first_zero_date().alias("oos_date"),
        F.bool_and(is_zero()).alias("always_zero"),
    )


def always_zero_series(
    panel: DataFrame, series: Sequence[str] = SERIES_KEYS, as_of: date | None = None
) -> DataFrame:
    """Return the keys of the series whose balance is always 0."""
    return series_status(panel, series, as_of).filter("always_zero").select(*series)


def series_status_with_cutoff(panel: DataFrame, cutoff: date) -> DataFrame:
    """Return each series' first stock-out date and always-zero flag, overall and as of the cut-off."""
    within_cutoff = F.col("daydate") <= cutoff
    return panel.groupBy(*SERIES_KEYS).agg(
        first_zero_date().alias("oos_date"),
        F.bool_and(is_zero()).alias("always_zero"),
        F.min(F.when(within_cutoff & is_zero(), F.col("daydate"))).alias(
            "oos_date_at_cutoff"
        ),
        F.bool_and(F.when(within_cutoff, is_zero())).alias("always_zero_at_cutoff"),
    )


def add_labels(panel: DataFrame, series: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Add ``oos_date``, ``always_zero`` and the label ``days_to_oos`` to every row.

    The label is 0 on the day of the first stock-out. It is null afterwards, even if the item is
    restocked, and null throughout for a series with no stock-out.
    """
    return attach_labels(panel, series_status(panel, series), series)


def attach_labels(
    df: DataFrame, status_df: DataFrame, series: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add the ``add_labels`` columns to any dated rows, using a precomputed ``series_status``."""
    stockouts_df = status_df.filter(F.isnotnull("oos_date")).select(
        *series, "oos_date", "always_zero"
    )
    return join_lookup(df, stockouts_df, series).withColumns(
        {
            "always_zero": F.coalesce("always_zero", F.lit(False)),
            "days_to_oos": days_until(F.col("oos_date")),
        }
    )


def attach_zero_days(
    df: DataFrame, panel: DataFrame, series: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``zero_days``: the distinct dates on which the row's series is out of stock in ``panel``.

    The array is null if there are none. Its size is bounded by the number of dates in the panel.
    """
    zero_days_df = (
        zero_stock_rows(panel)
        .groupBy(*series)
        .agg(F.collect_set("daydate").alias("zero_days"))
    )
    return join_lookup(df, zero_days_df, series)


def next_zero_day() -> Column:
    """Return the earliest date in ``zero_days`` on or after ``daydate``."""
    return F.array_min(F.filter("zero_days", lambda day: day >= F.col("daydate")))


def add_first_and_next_labels(panel: DataFrame) -> DataFrame:
    """Add the days to the first and next stock-outs. The latter also applies after a restock."""
    return (
        attach_zero_days(panel, panel)
        .withColumn("days_to_oos", days_until(F.array_min("zero_days")))
        .withColumn("next_oos_date", next_zero_day())
        .withColumn("days_to_next_oos", F.datediff("next_oos_date", "daydate"))
        .drop("zero_days")
    )


def attach_cutoffs(
    df: DataFrame, panel: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Label rows from ``panel`` and emit one copy per ``cutoff`` at which they can be trained on.

    A series is eligible once it has had both a stock-out and a row that is not a stock-out. Its
    labels never change after that, so a single pass covers all cut-offs.
    """
    eligible_series_df = (
        panel.groupBy(*SERIES_KEYS)
        .agg(
            first_zero_date().alias("oos_date"), first_nonzero_date().alias("_stocked")
        )
        .dropna()
        .select(
            *SERIES_KEYS,
            "oos_date",
            F.greatest("oos_date", "_stocked").alias("_usable_from")
        )
        .filter(F.col("_usable_from") <= max(cutoffs))
    )
    return (
        join_lookup(
            df.filter(F.col("daydate") <= max(cutoffs)),
            eligible_series_df,
            SERIES_KEYS,
            "inner",
        )
        .filter(F.col("daydate") <= F.col("oos_date"))
        .withColumn("days_to_oos", F.datediff("oos_date", "daydate"))
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .filter(F.col("_usable_from") <= F.col("cutoff"))
        .drop("_usable_from")
    )

"""Stock-out reports: episodes, lost sales, time to first stock-out and demand variability."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import SERIES_KEYS
from shelfcast.functions.stock import balance, first_zero_date, is_in_stock, is_zero
from shelfcast.functions.values import normalized_department, number, stable_stddev
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.storage import materialize


def find_stockout_episodes(snapshots: DataFrame) -> DataFrame:
    """Find runs of consecutive zero balances. Missing days and null balances do not end a run."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("daydate")
    is_episode_start = ~F.lag(is_zero(), default=False).over(series_window)
    zero_balances = (
        snapshots.filter(balance().isNotNull())
        .withColumns(
            {
                "starts": is_episode_start,
                "next_date": F.lead("daydate").over(series_window),
            }
        )
        .filter(is_zero())
        .withColumn("episode_no", F.count_if("starts").over(series_window).cast("int"))
    )
    return (
        zero_balances.groupBy(*SERIES_KEYS, "episode_no")
        .agg(
            F.min("daydate").alias("start_date"),
            F.max("daydate").alias("last_zero_date"),
            F.count("*").cast("int").alias("zero_days"),
            F.max_by("next_date", "daydate").alias("ended_on"),
        )
        .withColumn("duration_days", F.datediff("ended_on", "start_date"))
    )


def estimate_lost_sales(snapshots: DataFrame) -> DataFrame:
    """Compute each series' unmet forecast demand on stock-out days and share of the store total."""
    shortfall = number("dmdforecastquantity") - number("salesquantity")
    series_totals = materialize(
        snapshots.filter(is_zero())
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").cast("int").alias("zero_days"),
            F.count_if(shortfall.isNull()).cast("int").alias("unknown_days"),
            F.sum(F.when(shortfall > 0, shortfall).otherwise(0.0)).alias("lost_units"),
        )
    )
    store_totals = series_totals.groupBy("storeid").agg(
        F.sum("lost_units").alias("store_units")
    )
    return (
        join_lookup(series_totals, store_totals, ["storeid"])
        .withColumn("store_share", F.try_divide("lost_units", "store_units"))
        .drop("store_units")
    )


def estimate_survival_curve(panel: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for time to first stock-out per department.

    Series with no stock-out are right-censored on their last day, so they are included even
    though they have no label. Always-zero series are excluded.
    """
    series_stats = (
        panel.groupBy(*SERIES_KEYS)
        .agg(
            F.min_by("department", F.struct("daydate", "row_id")).alias("department"),
            F.min("daydate").alias("first_date"),
            F.max("daydate").alias("last_date"),
            first_zero_date().alias("oos_date"),
            F.bool_and(is_zero()).alias("always_zero"),
        )
        .filter("NOT always_zero")
    )
    duration = F.datediff(F.coalesce("oos_date", "last_date"), "first_date")
    event_counts = series_stats.groupBy(
        normalized_department().alias("department"), duration.alias("duration")
    ).agg(
        F.count("oos_date").alias("stockouts"),
        F.count_if(F.isnull("oos_date")).alias("censored"),
    )

    # These window partitions are small: at most one row per day of the period per department.
    duration_window = Window.partitionBy("department").orderBy("duration")
    at_risk_window = duration_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    at_risk = F.sum(F.col("stockouts") + F.col("censored")).over(at_risk_window)
    survival = F.product(1 - F.col("stockouts") / F.col("at_risk")).over(
        duration_window
    )
    return event_counts.select(
        "department", "duration", at_risk.alias("at_risk"), "stockouts", "censored"
    ).withColumn("survival", survival)


def compute_sales_variability(snapshots: DataFrame) -> DataFrame:
    """Compute each series' daily sales mean, standard deviation and coefficient of variation.

    Only in-stock days are included, because sales do not reflect demand during a stock-out.
    """
    sales = F.when(is_in_stock(), number("salesquantity"))
    variation = F.when(
        F.col("mean_sales") > 0, F.col("std_sales") / F.col("mean_sales")
    )
    return (
        snapshots.groupBy(*SERIES_KEYS)
        .agg(
            F.count(sales).cast("int").alias("selling_days"),
            F.count_if(sales == 0).cast("int").alias("idle_days"),
            F.avg(sales).alias("mean_sales"),
            stable_stddev(sales).alias("std_sales"),
        )
        .withColumn("variation", variation)
    )

"""Shelf availability (in-stock rate) reports. Every function expects one row per snapshot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import HOLIDAYS
from shelfcast.functions.dates import holiday_flag, week_start
from shelfcast.functions.stock import balance, is_in_stock, is_zero
from shelfcast.functions.values import normalized_department, number


def compute_availability(snapshots: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Compute in-stock and out-of-stock SKU counts and the in-stock rate per group.

    The rate's denominator is the number of non-null balances. It includes negative balances,
    which count as neither in stock nor out of stock.
    """
    non_null_count = F.count(balance())
    in_stock_count = F.count_if(is_in_stock())
    return snapshots.groupBy(*by).agg(
        F.count("*").alias("skus"),
        non_null_count.alias("known"),
        in_stock_count.alias("in_stock"),
        F.count_if(is_zero()).alias("out_of_stock"),
        F.try_divide(in_stock_count, non_null_count).alias("availability"),
    )


def compute_weekly_rollup(snapshots: DataFrame) -> DataFrame:
    """Compute weekly availability at the 'aisle', 'department', 'store' and 'chain' grains."""
    rollup_keys = ["week_start", "storeid", "department", "aisle"]
    # Pre-aggregate to limit the four-grain expansion; only out-of-stock SKUs need separate rows.
    pre_aggregated = (
        snapshots.filter(balance().isNotNull())
        .withColumns(
            {"week_start": week_start(), "department": normalized_department()}
        )
        .groupBy(*rollup_keys, F.when(is_zero(), F.col("itemsku")).alias("sku_out"))
        .agg(
            F.count("*").alias("snapshots"), F.count_if(is_in_stock()).alias("in_stock")
        )
    )
    grain = (
        F.when(F.grouping("aisle") == 0, "aisle")
        .when(F.grouping("department") == 0, "department")
        .when(F.grouping("storeid") == 0, "store")
        .otherwise("chain")
    )
    return (
        pre_aggregated.groupingSets(
            [rollup_keys[:depth] for depth in (4, 3, 2, 1)], *rollup_keys
        )
        .agg(
            grain.alias("grain"),
            F.sum("snapshots").alias("snapshots"),
            F.sum("in_stock").alias("in_stock"),
            F.count_distinct("sku_out").alias("skus_out"),
        )
        .select(
            "week_start",
            "grain",
            *rollup_keys[1:],
            "snapshots",
            "in_stock",
            (F.col("in_stock") / F.col("snapshots")).alias("availability"),
            "skus_out",
        )
    )


def compute_calendar_stockout_rates(
    snapshots: DataFrame, holidays: Sequence[date] = HOLIDAYS
) -> DataFrame:
    """Compute the stock-out rate and mean sales per department, weekday and holiday flag."""
    return (
        snapshots.filter(balance().isNotNull())
        .groupBy(
            normalized_department().alias("department"),
            F.weekday("daydate").alias("day_of_week"),
            holiday_flag(holidays).alias("is_holiday"),
        )
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if(is_zero()).alias("zero_snapshots"),
            (F.count_if(is_zero()) / F.count("*")).alias("stockout_rate"),
            F.avg(number("salesquantity")).alias("mean_sales"),
        )
    )

"""Sales-history and stock-flag features, for exports that arrive without them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import SERIES_KEYS
from shelfcast.functions.stock import is_zero
from shelfcast.functions.values import number

HISTORY_FEATURES = (
    "avg_sales_last7",
    "avg_sales_50to8",
    "ooscount",
    "dayssincelastsale",
    "positivebohflag",
    "bohgtmdqflag",
)


def add_history_features(snapshots: DataFrame) -> DataFrame:
    """Compute ``HISTORY_FEATURES`` for each snapshot, overwriting any columns with those names.

    Window frames use calendar days, so gaps don't widen them, and no feature reads future dates.
    All six features share one shuffle and one sort.
    """
    day_window = Window.partitionBy(*SERIES_KEYS).orderBy("_day_no")
    sales = number("salesquantity")
    on_hand = number("currentboh")
    last_sale_date = F.max(F.when(sales > 0, F.col("daydate"))).over(day_window)
    features = {
        "avg_sales_last7": F.avg(sales).over(day_window.rangeBetween(-7, -1)),
        "avg_sales_50to8": F.avg(sales).over(day_window.rangeBetween(-50, -8)),
        "ooscount": F.count_if(is_zero()).over(day_window.rangeBetween(-28, -1)),
        "dayssincelastsale": F.datediff("daydate", last_sale_date).cast("double"),
        "positivebohflag": (on_hand > 0).cast("bigint"),
        "bohgtmdqflag": (on_hand > number("mdq")).cast("bigint"),
    }
    indexed_df = snapshots.withColumn("_day_no", F.unix_date("daydate"))
    return indexed_df.withColumns(features).drop("_day_no")

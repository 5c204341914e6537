"""Interval merging for word spans matched in a document."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(intervals: DataFrame, *group_cols: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals within each group.

    Ends are exclusive. A group must be no larger than a single document.
    """
    window = Window.partitionBy(*group_cols).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = F.coalesce(F.col("start") > previous_max_end, F.lit(True))
    return (
        intervals.withColumn("opening", F.when(is_new_interval, F.col("start")))
        .withColumn("start", F.max("opening").over(window))
        .groupBy(*group_cols, "start")
        .agg(F.max("end").alias("end"))
    )

"""Ranks and running totals for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfcast.sources.storage import materialize

SLICE_COL = "_slice"

Order = Sequence[str | Column]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``n`` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def latest_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group when sorted by ``order`` descending, with nulls last."""
    return top_n_per_group(
        df, group_cols, [F.desc(name) for name in order], 1, "_rank"
    ).drop("_rank")


def add_range_slices(
    df: DataFrame, order: Sequence[str], row_count: int, num_slices: int
) -> DataFrame:
    """Assign rows to about ``num_slices`` ascending ranges of ``order``, numbered in ``SLICE_COL``.

    Range boundaries are sampled and embedded in the query plan as a literal, so slices are
    consistent across tasks and retries without shuffling or materializing the rows.
    """
    keyed_df = df.withColumn("_place", F.struct(*order))
    sample_df = keyed_df.select("_place").sample(
        min(num_slices / row_count, 1.0), seed=0
    )
    boundaries_json = sample_df.agg(
        F.to_json(F.sort_array(F.collect_list("_place")))
    ).first()[0]
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(sample_df.schema["_place"].dataType)
    )

    # Binary search for the number of boundaries at or below the sort key, unrolled for codegen.
    sliced_df = keyed_df.withColumn(SLICE_COL, F.lit(0))
    slice_id = F.col(SLICE_COL)
    for power in range(num_slices.bit_length(), -1, -1):
        boundary_reached = F.get(boundaries, slice_id + (2**power - 1)) <= F.col(
            "_place"
        )
        sliced_df = sliced_df.withColumn(
            SLICE_COL, F.when(boundary_reached, slice_id + 2**power).otherwise(slice_id)
        )
    return sliced_df.drop("_place")


def add_running_totals(
    df: DataFrame, group_cols: Sequence[str], order: Order, value_cols: Sequence[str]
) -> DataFrame:
    """Add a per-group running total ``<col>_so_far`` and total ``<col>_total`` for each value column.

    ``order`` must be unique within a group. A plain window would move each group, or the whole
    table if ungrouped, into a single partition. Instead, each slice is summed independently and
    offset by the preceding slices' totals, so the group-wide window sees only one row per slice.
    """
    # Range boundaries are nondeterministic. Materialize the slices so that both consumers, and
    # any retry after an executor failure, see the same partitioning.
    sliced_df = materialize(
        df.repartitionByRange(*group_cols, *order).withColumns(
            {
                "_group": F.struct(*group_cols) if group_cols else F.lit(0),
                SLICE_COL: F.spark_partition_id(),
            }
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_slices_window = group_window.orderBy(SLICE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_window = (
        Window.partitionBy("_group", SLICE_COL)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = (
        sliced_df.groupBy("_group", SLICE_COL)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            "_group",
            SLICE_COL,
            *(
                F.sum(name).over(preceding_slices_window).alias(f"_{name}_before")
                for name in value_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )
    running_totals = {
        f"{name}_so_far": F.zeroifnull(f"_{name}_before")
        + F.sum(name).over(slice_window)
        for name in value_cols
    }
    return (
        sliced_df.join(offsets_df, ["_group", SLICE_COL])
        .withColumns(running_totals)
        .drop("_group", SLICE_COL, *(f"_{name}_before" for name in value_cols))
    )


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number per group, without moving the group into one partition."""
    numbered_df = add_running_totals(
        df.withColumn("_one", F.lit(1)), group_cols, order, ["_one"]
    )
    return numbered_df.withColumnRenamed("_one_so_far", output_col).drop(
        "_one", "_one_total"
    )

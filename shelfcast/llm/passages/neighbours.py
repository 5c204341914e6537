"""Sort suffixes globally and compare each with the previous and next suffix."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.sinks import Materializer

# Sentinel prefix length, used when the adjacent row is in another partition.
_NEIGHBOUR_IN_OTHER_PARTITION = -1


def compare_neighbours(
    df: DataFrame, keys: Sequence[str], materialize: Materializer
) -> DataFrame:
    """Return the rows that share their first key with an adjacent row in sort order.

    Rows are sorted by the bigint ``keys``, then ``doc`` and ``start``, and deduplicated. ``before``
    and ``after`` hold the number of leading keys shared with the previous and next row: the longest
    common prefix (LCP) lengths of a suffix array.

    Range partitioning on the full sort key avoids skew, even if a third of the rows share one key.
    Only the first and last row of each partition are shuffled again, to be compared across
    partition boundaries.
    """
    sort_cols = [*keys, "doc", "start"]
    schema = df.withColumns({"before": F.lit(0), "after": F.lit(0)}).schema
    with_lcp = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(partial(_compare_sorted, keys), schema)
    )
    is_boundary = (F.col("before") == _NEIGHBOUR_IN_OTHER_PARTITION) | (
        F.col("after") == _NEIGHBOUR_IN_OTHER_PARTITION
    )
    boundary_window = Window.partitionBy(keys[0]).orderBy(*sort_cols[1:])

    def resolve_lcp(col_name: str, offset: int) -> Column:
        key_matches = [
            F.col(key).eqNullSafe(F.lead(key, offset).over(boundary_window))
            for key in keys
        ]
        lcp = (
            F.array_position(F.array(*key_matches, F.lit(False)), False).cast("int") - 1
        )
        return F.when(F.col(col_name) == _NEIGHBOUR_IN_OTHER_PARTITION, lcp).otherwise(
            F.col(col_name)
        )

    boundary_rows = with_lcp.filter(is_boundary).withColumns(
        {"before": resolve_lcp("before", -1), "after": resolve_lcp("after", 1)}
    )
    return with_lcp.filter(~is_boundary).union(
        boundary_rows.filter("before > 0 OR after > 0")
    )


def _compare_sorted(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    last_row = None
    last_before = _NEIGHBOUR_IN_OTHER_PARTITION
    for batch in batches:
        rows = batch if last_row is None else pa.concat_batches([last_row, batch])
        doc = rows["doc"]
        doc_key_cols = [
            doc.field("id").is_null(),
            doc.field("id").fill_null(0),
            doc.field("text_hash"),
        ]
        columns = [*(rows[key] for key in keys), *doc_key_cols, rows["start"]]
        values = [column.to_numpy(zero_copy_only=False) for column in columns]
        lcp = np.logical_and.accumulate([v[1:] == v[:-1] for v in values]).sum(axis=0)
        is_distinct = np.concatenate([[True], lcp < len(columns)])
        rows = rows.filter(is_distinct)
        before = np.concatenate([[last_before], np.minimum(lcp, len(keys))])[
            is_distinct
        ]
        yield _filter_matching_rows(rows[:-1], before[:-1], before[1:])
        last_row, last_before = rows[-1:], before[-1]
    if last_row is not None:
        yield _filter_matching_rows(
            last_row, np.array([last_before]), np.array([_NEIGHBOUR_IN_OTHER_PARTITION])
        )


def _filter_matching_rows(
    rows: pa.RecordBatch, before: np.ndarray, after: np.ndarray
) -> pa.RecordBatch:
    rows = rows.append_column("before", pa.array(before, pa.int32()))
    rows = rows.append_column("after", pa.array(after, pa.int32()))
    return rows.filter((before != 0) | (after != 0))

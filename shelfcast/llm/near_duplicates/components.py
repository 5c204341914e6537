"""Distributed connected components using union-find, for graphs too large for a single task."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.sinks import Materializer

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, materialize: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest id reachable from it.

    ``edges`` must be a materialized table with two bigint id columns. Component roots have no row
    of their own in the result.

    Each task runs union-find on its partition of the edges. Nodes are then reassigned to their
    grandparents (pointer jumping) and the edges are repartitioned by node, until every tree is a
    star. These are the large-star and small-star steps of Kiveris et al. (2014), so the edge count
    never grows and long chains converge in few iterations.
    """
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    partitioned_edges = edges.repartition(num_partitions)
    while True:
        forest = materialize(
            partitioned_edges.mapInArrow(_union_find, "node long, component long")
        )
        if _is_star_forest(forest):
            return forest
        parents = materialize(
            forest.groupBy(F.col("node").alias("parent")).agg(
                F.min("component").alias("above")
            )
        )
        with_grandparents = forest.join(
            parents, F.col("component") == F.col("parent"), "left"
        )
        partitioned_edges = with_grandparents.select(
            "node", F.coalesce("above", "component")
        ).repartition(num_partitions, "node")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for batch in batches:
        for edge in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parent[max_root] = min_root
    columns = [
        pa.array(values, pa.int64())
        for values in (list(parent), list(map(find_root, parent)))
    ]
    yield pa.record_batch(columns, ["node", "component"])


def _is_star_forest(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    roles = forest.selectExpr(
        "stack(2, node, 1, 0, component, 0, 1) AS (id, child, parent)"
    )
    role_counts = roles.groupBy("id").agg(
        (F.sum("child") + F.max("parent")).alias("duties")
    )
    return role_counts.filter("duties > 1").count() == 0

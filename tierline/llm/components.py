"""Connected components of an edge table, without bringing edges to the driver."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import materialize


def joined_roots(pairs: Iterable[tuple[int, int]]) -> dict[int, int]:
    """The smallest node reachable from each node of the pairs."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in list(parent)}


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's edges by one edge from each node to the smallest node it reaches."""
    for batch in batches:
        roots = [(a, b) for a, b in joined_roots(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())).items() if a != b]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in roots], pa.int64()) for i in (0, 1)], names=["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node with an edge.

    edges: two whole-number columns. Rounds of two star steps (every neighbour is linked to the
    smallest one around, first the larger neighbours, then the smaller) shrink the graph to
    one star per component. A null end, a loop and a repeated edge change nothing.
    """
    first, second = edges.columns
    pairs = edges.select(F.greatest(first, second).cast("bigint").alias("a"), F.least(first, second).cast("bigint").alias("b"))
    pairs = pairs.filter(F.col("a") != F.col("b"))
    while True:
        stars = materialize(pairs.mapInArrow(_contracted, "a bigint, b bigint").distinct(), "stars")
        several = stars.groupBy("a").count().filter("count > 1").select("a")
        if several.union(stars.select(F.col("b").alias("a")).join(stars.select("a"), "a", "left_semi")).isEmpty():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        pairs = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b").union(lowest).distinct()

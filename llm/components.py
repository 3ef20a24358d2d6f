"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.tables import ship, stored

#: A task joins up at most this many vertices before it passes its links on.
LINKED_VERTICES = 500_000


class Links:
    """Union-find over ids; passes on one link per id that isn't its set's root."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def add(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)

    def edges(self) -> tuple[list[int], list[int]]:
        ids = [x for x, up in self.parent.items() if x != up]
        return ids, [self.root(x) for x in ids]


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's links, each vertex linked to the smallest that it is connected with here."""
    links = Links()
    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            links.add(a, b)
        if len(links.parent) > LINKED_VERTICES:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in links.edges()], ["a", "b"])
            links = Links()
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in links.edges()], ["a", "b"])


def _all_stars(pairs: DataFrame) -> bool:
    """Whether every vertex either is a root or has one link, to a root."""
    up, down = pairs.selectExpr("a AS id", "1 AS up", "0 AS down"), pairs.selectExpr("b AS id", "0 AS up", "1 AS down")
    ends = up.union(down).groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.filter("up + down > 1 AND up > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (id, root) per vertex of ``edges`` (a, b); root is its component's smallest id.

    In each round every vertex hands its larger neighbours to its smallest
    one.  Then the smaller neighbours of a vertex meet in one task, which joins
    up all that its links connect.  It ends when each component is a star; the
    rounds grow with the logarithm of the component size.  A vertex with very
    many larger neighbours is a skewed join, which adaptive execution splits,
    as the smallest neighbours are written first and so are not summed up in
    the join's own tasks.  Loops are ignored.
    """
    ship(edges.sparkSession)
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
    pairs = stored(ordered.distinct(), "edges")
    while not _all_stars(pairs):
        both = pairs.union(pairs.select("b", "a")).toDF("a", "b")
        lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(large.repartition("a").mapInArrow(_joined_up, "a long, b long").distinct(), "edges")
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
        pairs.select("b", "b").distinct()
    )

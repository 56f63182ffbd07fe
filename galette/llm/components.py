"""Connected components of a graph of links too large for one machine.

Links are dealt to as few tasks as can hold them, and each task reduces its own
with union-find, which leaves one link per node and task.  Unless one task held
them all, rounds of large-star and small-star steps (each a grouped minimum and
a join) then pull every node to the smallest id of its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS = "node bigint, parent bigint"
# Links that one task holds at a time, about 100 MB as Python numbers.
TASK_LINKS = 250_000


def find_root(parent: dict[int, int], x: int) -> int:
    """Root of ``x``; the path to it is halved on the way."""
    while (up := parent.get(x, x)) != x:
        parent[x] = parent.get(up, up)
        x = parent[x]
    return x


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One (node, smallest node of its local component) row per non-root node, batch by batch."""
    for batch in batches:
        parent: dict[int, int] = {}
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ra, rb = find_root(parent, a), find_root(parent, b)
            parent.setdefault(a, a), parent.setdefault(b, b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        rows = [(x, root) for x in parent if (root := find_root(parent, x)) != x]
        nodes, roots = np.array(rows, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], names=["node", "parent"])


def _union_find_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same over all links of the task."""
    if held := list(batches):
        yield from _union_find(pa.Table.from_batches(held).combine_chunks().to_batches())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("parent", "node"))
    least = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("least"))
    return (
        both.join(least, "node").filter("parent > node")
        .select(F.col("parent").alias("node"), F.col("least").alias("parent")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("parent").alias("least"))
    moved = links.join(least, "node").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    return moved.union(least).filter("node <> parent").distinct()


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one parent, which has none itself."""
    ends = links.select(F.col("node").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("parent", F.lit(0), F.lit(1)).distinct()
    )
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).filter("up > 1 or (up > 0 and down > 0)").isEmpty()


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(node, component) of every node in ``links`` (two bigint columns), component its smallest node.

    Self-links and nulls say nothing and are ignored, as are repeated links;
    no links give an empty table.
    """
    pairs = links.toDF("a", "b").filter("a <> b")
    links = pairs.mapInArrow(_union_find, LINKS).checkpoint()
    tasks = links.count() // task_links + 1
    links = links.repartition(tasks).mapInArrow(_union_find_of_task, LINKS).checkpoint()
    while tasks > 1 and not _is_settled(links):
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.select("node", F.col("parent").alias("component")).union(roots)

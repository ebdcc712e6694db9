"""Connected components of a graph that may be too large for one machine.

Links that one task can hold are put together there. Where there are more, nodes are linked
to smaller and smaller ones in rounds, each of which Spark spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.tables import saved

LINKS_IN_ONE_TASK = 1_000_000


def _towards_minimum(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest among the node and its neighbours.

    With ``smaller_only``, these are its smaller neighbours and itself, else its larger ones.
    Only minima are gathered per node, so a node with very many neighbours does no harm.
    """
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if not smaller_only:
        both = both.unionAll(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    moved = both.join(lowest, "u").select(F.col("v").alias("a"), F.col("low").alias("b"), "u")
    if smaller_only:
        moved = moved.select("a", "b").unionAll(lowest.select(F.col("u").alias("a"), F.col("low").alias("b")))
    else:
        moved = moved.where("a > u").select("a", "b")
        # A node that has only smaller neighbours keeps its link to the smallest.
        moved = moved.unionAll(lowest.where("low < u").select(F.col("u").alias("a"), F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def _in_one_task(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` by merging trees, for a bounded number of ``edges``."""
    kind = edges.schema["a"].dataType.simpleString()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}

        def root(node):
            while (up := above.setdefault(node, node)) != node:
                above[node] = above[up]
                node = up
            return node

        types = (pa.null(), pa.null())
        for batch in batches:
            types = batch.schema.types
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                low, high = sorted((root(a), root(b)))
                above[high] = low
        nodes = list(above)
        for i in range(0, len(nodes), 100_000):
            part = nodes[i : i + 100_000]
            columns = [pa.array(part, types[0]), pa.array(map(root, part), types[1])]
            yield pa.RecordBatch.from_arrays(columns, ["node", "root"])

    return edges.coalesce(1).mapInArrow(merge, f"node {kind}, root {kind}")


def connected_components(links: DataFrame, in_one_task: int = LINKS_IN_ONE_TASK) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, itself included.

    ``links`` has two columns of one orderable type. Links with a null end, from a node to
    itself or given twice do no harm; nodes without any other link are left out. Up to
    ``in_one_task`` links are put together by a single task.
    """
    a, b = links.columns
    pairs = links.toDF("a", "b").where("a != b")
    edges = saved(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    before = mark(edges)
    if before[0] <= in_one_task:
        return saved(_in_one_task(edges), "components")
    while True:
        edges = saved(_towards_minimum(_towards_minimum(edges, False), True), "links", replaces=edges)
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )

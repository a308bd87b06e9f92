"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import written


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself; written, so that Spark can split the links of one node in a join."""
    return written(links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")), "components")


def _link_to_smallest(links: DataFrame) -> DataFrame:
    """Each ``(node, other)`` link replaced by one from ``other`` to the node's smallest neighbour."""
    smallest = _smallest_neighbours(links)
    moved = links.join(smallest, "node")
    return moved.select(F.explode(F.array(
        F.struct(F.col("other").alias("a"), F.col("root").alias("b")),
        F.struct(F.col("node").alias("a"), F.col("root").alias("b")))).alias("link")) \
        .select("link.*").filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats, loops
    and nulls don't matter. Returns ``node`` and ``root`` for every node with a
    link to another, roots included. Each pass moves the links of a node to its
    smallest neighbour, larger neighbours first and smaller ones then, so chains
    shorten by a factor each time; only minima are aggregated, so no
    neighbourhood is ever gathered in one place.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = written(links, "components")
    before = None
    while True:
        both = links.select(F.col("b").alias("node"), F.col("a").alias("other")) \
            .union(links.select(F.col("a").alias("node"), F.col("b").alias("other")))
        outward = both.filter("other > node").join(_smallest_neighbours(both), "node") \
            .select(F.col("other").alias("node"), F.col("root").alias("other"))
        links = written(_link_to_smallest(outward), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)

"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixlake.llm.batches import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Every linked node with the smallest node it can reach: node, component.

    ``links`` has two long columns a and b. Each round points the neighbours of
    a node to the smallest among them, first the larger ones and then the smaller
    ones, which at least halves long chains; it ends when no link changes.
    Links stay one row per node and neighbour. The minima are dealt anew before
    they meet the links, which lets Spark split the rows of a node with many.
    """
    edges = work.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{name}-0",
    )
    state, number = _state(edges), 0
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")).hint("rebalance")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        tops = least.where("m < a").select("a", F.col("m").alias("b"))
        large = large.unionByName(tops).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).hint("rebalance")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        number += 1
        edges = work.store(
            small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), f"{name}-{number}"
        )
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _state(edges: DataFrame) -> tuple:
    """The number of links and an order-free fingerprint of them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.crc32(F.concat("a", F.lit(","), "b").cast("binary")))).first())

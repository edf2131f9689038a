"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _written(edges: DataFrame, path: str) -> DataFrame:
    edges.write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def _smallest(edges: DataFrame) -> DataFrame:
    """(a, least): the smallest of each ``a`` and what it is linked to."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def component_roots(edges: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node of its component.

    Each round links the larger neighbours of a node, then the smaller ones, to
    the smallest of them (large and small stars), until every node is linked to
    its root alone. The number of rounds grows with the logarithm of the longest
    chain, and only edges are shuffled. Each round's edges are written to
    ``folder``, so that a lost executor costs one round.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = _written(edges.where("a <> b").select("a", "b").distinct(), f"{folder}/edges-0")
    mark, round_no = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark, round_no = state, round_no + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(_smallest(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _written(large.where("a <> b").distinct(), f"{folder}/large-{round_no}")  # a is the larger node from here on
        least = _smallest(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.unionByName(least.select("a", F.col("least").alias("b")))
        edges = _written(small.where("a <> b").distinct(), f"{folder}/edges-{round_no}")
    return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root")
    )

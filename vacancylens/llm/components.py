"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.session import discard, materialize, new_work_dir


def forest(edges: np.ndarray) -> np.ndarray:
    """Link every node of ``edges`` (n x 2) to the smallest node of its component, in memory."""
    if not len(edges):
        return np.empty((0, 2), np.int64)
    nodes, ends = np.unique(edges, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
    moved = label != np.arange(len(nodes))
    return np.stack([nodes[moved], nodes[label[moved]]], 1)


def _hang_on_lowest(edges: DataFrame, higher: bool) -> DataFrame:
    """Relink the neighbours of each node to the lowest node among them and itself.

    ``higher`` moves the neighbours above the node (all neighbours compete), otherwise those
    below it move, with the node itself.  The lowest neighbour is one row per node, so a node
    with very many neighbours is a skewed join that adaptive execution splits.
    """
    if higher:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    joined = edges.join(lowest.withColumn("low", F.least("a", "low")), "a")
    if higher:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.union(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a long, b long)``; component is its lowest node.

    Alternates two relinking steps until nothing moves, which takes a number of rounds that grows
    with the logarithm of the longest chain.  Each round is written to the shared folder, so a
    lost executor costs no more than the current round.  Nodes without an edge are not listed.
    """
    spark = edges.sparkSession
    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    path, state = None, None
    current = edges.where("a <> b").select(high, low).distinct()
    while True:
        written = new_work_dir(spark, "components")
        current = materialize(current, written)
        if path:
            discard(spark, path)
        path = written
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        current = _hang_on_lowest(_hang_on_lowest(current, higher=True), higher=False)

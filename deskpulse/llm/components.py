"""Connected components, of numpy edges inside a task and of a DataFrame of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.session import shared_dir


def stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace edges by ones from each node to the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest reachable node (``root``) of every ``node`` that is not its own root.

    ``edges`` has the columns ``node`` and ``root``, in any direction. Every step ties each node's
    larger neighbours, then its smaller ones, to the smallest node it knows, until nothing
    changes; the number of steps grows with the logarithm of the longest path. Each step is an
    aggregation and a join on nodes, so a node with very many neighbours is summed in parts and
    its rows can be split. Steps are checkpointed to the shared folder.
    """
    shared_dir(edges.sparkSession)
    edges, before = edges.where("node <> root").distinct().checkpoint(), None
    while True:
        both = edges.select("node", "root").union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        edges = both.where("root > node").join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = edges.distinct()
        smallest = edges.groupBy("node").agg(F.min("root").alias("least"))
        tied = edges.join(smallest, "node")
        edges = tied.select("node", F.col("least").alias("root")).union(
            tied.select(F.col("root").alias("node"), F.col("least").alias("root"))).where("node <> root").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.hash("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now

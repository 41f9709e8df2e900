"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import materialize


# Tasks that share the edges of one node.
EDGE_SPLIT = 16


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The smallest node each node reaches: one row ``(node, component)`` per node of an edge.

    Edges are hashed by their smaller end and a split, and those that meet in a task shrink to stars
    around the smallest node there. Until only stars are left, two steps join them up: the
    first links every larger neighbour of a node to that node's smallest neighbour, the
    second does so for the smaller neighbours. Minima are plain aggregations (combined
    before the shuffle) joined back to the edges, so a node with very many edges is never
    gathered into one task. Every round is written to the shared checkpoint folder, which
    cuts the lineage. Self-loops keep their node in the result; edges with a null end are
    ignored; no edges give no rows.
    """
    current = materialize(
        edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct(),
        "edges",
    )
    nodes = current.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = _shrunk(current.where("a > b"))
    while not _only_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        lower = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = lower.groupBy("a").agg(F.min("b").alias("m"))
        ends = F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
        links = _shrunk(lower.join(lowest, "a").select(ends.alias("e")).select("e.*").where("a > b").distinct())
    return nodes.join(links.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )


def _shrunk(links: DataFrame) -> DataFrame:
    return materialize(dealt_edges(links).mapInPandas(_contract, "a long, b long"), "edges")


def dealt_edges(links: DataFrame) -> DataFrame:
    """Edges of one smaller end together, but those of a node with very many in several tasks."""
    return links.repartition("b", F.pmod(F.xxhash64("a"), F.lit(EDGE_SPLIT)))


def _only_stars(links: DataFrame) -> bool:
    """True if every larger end has one link and is no other link's smaller end."""
    twice = links.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a")
    chained = links.select("a").join(links.select(F.col("b").alias("a")), "a", "left_semi")
    return twice.unionByName(chained).isEmpty()


CONTRACT_ROWS = 500_000


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= CONTRACT_ROWS:
            yield _stars(held)
            held = []
    if held:
        yield _stars(held)


def _stars(parts: list[pd.DataFrame]) -> pd.DataFrame:
    edges = pd.concat(parts)
    nodes, roots = local_components(edges["a"].to_numpy(), edges["b"].to_numpy())
    return pd.DataFrame({"a": nodes, "b": roots})[nodes > roots]


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the edges ``a[i] - b[i]`` and the smallest node each reaches, in memory."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for end in (x, y, root[x], root[y]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new

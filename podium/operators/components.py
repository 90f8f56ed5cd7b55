"""Connected components of a graph whose edges fill a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.session import stored


# Edges that a task looks at together before it passes on what they link.
CHUNK_EDGES = 1_000_000


def linked_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some edges, and the smallest node that these edges connect each one with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        for end in (root[left], root[right], left, right):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _shortened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edges of a task as one edge from each node to the smallest that they connect it with."""
    def passed() -> pd.DataFrame:
        edges = pd.concat(kept)
        nodes, roots = linked_roots(edges["a"].to_numpy(), edges["b"].to_numpy())
        return pd.DataFrame({"a": nodes, "b": roots})[nodes != roots]

    kept, n = [], 0
    for batch in batches:
        kept.append(batch)
        n += len(batch)
        if n >= CHUNK_EDGES:
            yield passed()
            kept, n = [], 0
    if kept:
        yield passed()


def _hung(edges: DataFrame) -> DataFrame:
    """Every node once with ``own`` true, hung on the smallest node that any task connects it with, its ``root``.

    What other tasks connect it with is linked with that root by a row of its
    own, with ``own`` false. Each task names a node once, so no node has many rows.
    """
    of_node = Window.partitionBy("a").orderBy("b")
    rows = (edges.mapInPandas(_shortened, "a long, b long")
            .select("a", "b", F.first("b").over(of_node).alias("root"), (F.row_number().over(of_node) == 1).alias("own")))
    return stored(rows.where("own or b != root")
                  .select(F.when(F.col("own"), F.col("a")).otherwise(F.col("b")).alias("node"), "root", "own"), "hung")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``edges`` (columns a, b).

    The edges are first gathered into as few tasks as can hold them, because each
    task makes a row for every node that it meets. Each round, tasks shorten the
    paths within their own edges, every node is hung on the smallest root found
    for it, and then on that root's own root. So paths at least halve until all
    nodes hang on a node that hangs on none.
    The table of roots is joined from files, so Spark broadcasts a small one
    and splits a root that a large share of the nodes has in common.
    """
    edges = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b"), "edges")
    hung = _hung(edges.coalesce(max(1, -(-edges.count() // CHUNK_EDGES))))
    while True:
        roots = hung.where("own").select(F.col("node").alias("root"), F.col("root").alias("above"))
        moved = hung.join(roots, "root", "left")
        if not moved.agg(F.count_if(~F.col("own") | F.col("above").isNotNull())).first()[0]:
            break
        hung = _hung(moved.select(F.col("node").alias("a"), F.coalesce("above", "root").alias("b")))
    return hung.select("node", "root").unionByName(hung.select(F.col("root").alias("node"), "root").distinct())

"""Approximate nearest neighbours by cosine, over small-world graphs of shards.

Vectors are dealt to shards of bounded size. Each shard gets a hierarchical
navigable small-world graph: every vector is a node of the lowest layer, fewer
and fewer rise to the layers above, and a search walks greedily down from the
top. A graph is stored as flat arrays, one row per shard. Queries, in blocks,
meet every shard, and the best of all shards are merged.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import stored

SHARD_ROWS = 10_000
BLOCK_QUERIES = 5_000
LINKS = 16  # per node and layer; the lowest layer has twice as many
BUILD_WIDTH = 80
SEARCH_WIDTH = 120


class Graph:
    """Unit vectors and, for each layer, a row of neighbour numbers per node, filled up with -1."""

    def __init__(self, vectors: np.ndarray, layers: np.ndarray, entry: int):
        self.vectors, self.layers, self.entry = vectors, layers, entry

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 3) -> Graph:
        """Insert the vectors one after another, linking each to diverse near ones on its layers."""
        n = len(vectors)
        rng = np.random.default_rng(seed)
        heights = (-np.log(1 - rng.random(n)) / math.log(LINKS)).astype(int)
        graph = cls(vectors, np.full((heights.max(initial=0) + 1, n, 2 * LINKS), -1, np.int32), 0)
        top = heights[0] if n else 0
        for node in range(1, n):
            near = [graph.entry]
            for layer in range(top, heights[node], -1):
                near = [graph._search(vectors[node], near, 1, layer)[0][1]]
            for layer in range(min(top, heights[node]), -1, -1):
                found = graph._search(vectors[node], near, BUILD_WIDTH, layer)
                near = [i for _, i in found]
                limit = 2 * LINKS if layer == 0 else LINKS
                graph._link(node, near, layer, LINKS)
                for other in graph.layers[layer, node, :LINKS]:
                    if other >= 0:
                        row = graph.layers[layer, other]
                        used = int((row >= 0).sum())
                        if used < limit:
                            row[used] = node
                        else:
                            graph._link(other, [*row[:used].tolist(), node], layer, limit)
            if heights[node] > top:
                top, graph.entry = heights[node], node
        return graph

    def _link(self, node: int, others: list[int], layer: int, limit: int) -> None:
        """Link ``node`` to the nearest of ``others`` that lie closer to it than to one already linked, then to the rest."""
        others = np.array(others)
        to_node = self.vectors[others] @ self.vectors[node]
        order = np.argsort(-to_node, kind="stable")
        others, to_node = others[order], to_node[order]
        between = self.vectors[others] @ self.vectors[others].T
        hidden, kept = np.zeros(len(others), bool), []
        for i in range(len(others)):
            if not hidden[i] and len(kept) < limit:
                kept.append(i)
                hidden |= between[i] > to_node
        kept += [i for i in range(len(others)) if i not in set(kept)][:limit - len(kept)]
        row = self.layers[layer, node]
        row[:] = -1
        row[:len(kept)] = others[kept]

    def _search(self, query: np.ndarray, start: list[int], width: int, layer: int) -> list[tuple[float, int]]:
        """The ``width`` most similar nodes found from ``start``: (similarity, node), best first."""
        links, seen = self.layers[layer], np.zeros(len(self.vectors), bool)
        seen[start] = True
        best = [(float(s), i) for s, i in zip(self.vectors[start] @ query, start)]
        todo = [(-s, i) for s, i in best]
        heapq.heapify(best)
        heapq.heapify(todo)
        while len(best) > width:
            heapq.heappop(best)
        while todo:
            similarity, node = heapq.heappop(todo)
            if len(best) >= width and -similarity < best[0][0]:
                break
            near = links[node]
            near = near[near >= 0]
            near = near[~seen[near]]
            if not len(near):
                continue
            seen[near] = True
            for s, i in zip((self.vectors[near] @ query).tolist(), near.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (s, i))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, i))
                else:
                    continue
                heapq.heappush(todo, (-s, i))
        return sorted(best, reverse=True)

    def nearest(self, query: np.ndarray, width: int = SEARCH_WIDTH) -> list[int]:
        """Nodes near a unit vector, best first."""
        near = [self.entry]
        for layer in range(len(self.layers) - 1, 0, -1):
            near = [self._search(query, near, 1, layer)[0][1]]
        return [i for _, i in self._search(query, near, width, 0)]


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # first, so that squares neither overflow nor vanish
    vectors = vectors / largest
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component and not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, id_col: str, vector_col: str, copies: int, shard_rows: int | None = None) -> DataFrame:
    """One row per shard: its ids, vectors, entry node and flat neighbour arrays.

    Of equal vectors only the ``copies`` with the smallest ids are indexed: the
    others can never be among as many nearest. Shards hold one vector length each.
    """
    first = Window.partitionBy("vector").orderBy("id")
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & usable(F.col("vector")))
            .withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= copies).drop("nth"))
    rows = stored(rows, "vectors")
    shards = max(1, -(-rows.count() // (shard_rows or SHARD_ROWS)))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        original = np.stack(part["vector"])
        graph = Graph.build(_unit(original).astype(np.float32))
        return pd.DataFrame({"shard": part["shard"].iloc[:1], "size": [original.shape[1]], "ids": [part["id"].tolist()],
                             "vectors": [original.tobytes()], "entry": [graph.entry], "links": [graph.layers.tobytes()]})

    return stored(
        rows.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), "size": F.size("vector")})
        .groupBy("shard", "size")
        .applyInPandas(build, "shard int, size int, ids array<long>, vectors binary, entry int, links binary"), "graphs")


def search(index: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int,
           block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query but itself: query_id, rank, vec_id and score.

    The score is the cosine of the original vectors in double precision; ties
    go to the smaller id. Every block of queries meets every shard of its vector length.
    """
    asked = stored(queries.select(F.col(id_col).alias("query_id"), F.col(vector_col).cast("array<double>").alias("vector"))
                   .where(F.col("query_id").isNotNull() & usable(F.col("vector"))).distinct(), "queries")
    blocks = max(1, -(-asked.count() // block_queries))
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.select("*", F.size("vector").alias("size"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"),
                         every(shards).alias("shard"))
    graphs = index.withColumn("block", every(blocks))
    columns = ["query_id", "vec_id", "score"]

    def find(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame(columns=columns)
        shard = shard.iloc[0]
        ids = np.array(shard["ids"], np.int64)
        units = _unit(np.frombuffer(shard["vectors"]).reshape(len(ids), -1))
        links = np.frombuffer(shard["links"], np.int32).reshape(-1, len(ids), 2 * LINKS)
        graph = Graph(units.astype(np.float32), links, int(shard["entry"]))
        out = []
        for query_id, query in zip(block["query_id"], _unit(np.stack(block["vector"]))):
            near = np.array(graph.nearest(query.astype(np.float32)))
            near = near[ids[near] != query_id]
            scores = (units[near] * query).sum(axis=1)
            out += [(query_id, ids[near[i]], scores[i]) for i in np.lexsort((ids[near], -scores))[:k]]
        return pd.DataFrame(out, columns=columns)

    keys = ["shard", "block", "size"]
    found = graphs.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(find, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``; see ``search``. Unusable vectors take no part."""
    return search(build_index(vectors, id_col, vector_col, copies=k + 1), queries, id_col, vector_col, k)

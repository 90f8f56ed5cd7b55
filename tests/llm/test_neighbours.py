"""Nearest neighbours against a search through all vectors."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np

from podium.llm import neighbours


def cosine(a, b):
    a, b = np.array(a, float), np.array(b, float)
    return float(a @ b / np.sqrt(a @ a) / np.sqrt(b @ b))


def by_query(df):
    out = defaultdict(list)
    for r in df.orderBy("query_id", "rank").collect():
        out[r.query_id].append((r.rank, r.vec_id, r.score))
    return out


def test_recall_and_scores(spark, data_root, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 200)
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet"))
    vectors = {r.vec_id: r.embedding for r in table.collect()}
    got = by_query(neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")))
    assert set(got) == {i for i in vectors if i % 50 == 0}
    hits = []
    for query, rows in got.items():
        scores = {i: cosine(vectors[query], v) for i, v in vectors.items() if i != query}
        want = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        assert [r for r, _, _ in rows] == [1, 2, 3, 4, 5]
        assert all(abs(s - scores[i]) < 1e-12 for _, i, s in rows)
        hits.append(len({i for _, i, _ in rows} & set(want)) / 5)
    assert np.mean(hits) >= 0.9


def test_ties_odd_vectors_and_small_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(40, 0, -1)] + [(0, [2.0, 1.0]), (100, [1.0, 0.0]), (101, None), (102, []),
            (103, [0.0, 0.0]), (104, [nan, 1.0]), (105, [inf, 1.0]), (106, [None, 1.0]), (None, [1.0, 1.0]),
            (107, [1.0, 2.0, 3.0]), (100, [1.0, 0.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    got = by_query(neighbours.nearest_neighbours(table, table.where("vec_id in (0, 1, 100, 101, 103, 104, 107)")))
    assert [i for _, i, _ in got[1]] == [2, 3, 4, 5, 6]
    assert [i for _, i, _ in got[0]][:1] == [100] or [i for _, i, _ in got[0]] == [1, 2, 3, 4, 5]
    assert [i for _, i, _ in got[100]] == [0, 1, 2, 3, 4]
    assert set(got) == {0, 1, 100}
    few = table.where("vec_id in (0, 1, 100)")
    assert {q: [i for _, i, _ in r] for q, r in by_query(neighbours.nearest_neighbours(few, few)).items()} == {
        0: [100, 1] if cosine([2, 1], [1, 0]) > cosine([2, 1], [1, 2]) else [1, 100], 1: [0, 100], 100: [0, 1]}
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0

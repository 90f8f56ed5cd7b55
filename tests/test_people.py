"""Person ids, own-entry fills and positions against plain Python over small tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from podium import jobs
from podium.operators import components as graph
from podium.sources import feed_sql
from tests.oracle import assert_same, duck


def present(v):
    return None if v is None or v != v else v


def entries(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/athlete_events.parquet").collect()]


def test_ids_of_one_person(spark, small_dir):
    rows = entries(spark, small_dir)
    root = {r["ID"]: r["ID"] for r in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    alike = defaultdict(set)
    for r in rows:
        name = " ".join((r["Name"] or "").split()).lower()
        if name and r["Sex"] and present(r["Age"]) is not None:
            alike[name, r["Sex"], r["NOC"]].add((r["ID"], r["Year"] - r["Age"]))
    for group in alike.values():
        for a, born in group:
            for b, other in group:
                if abs(born - other) <= 1:
                    root[max(find(a), find(b))] = min(find(a), find(b))
    assert {tuple(r) for r in jobs.resolve_athlete_ids(spark, small_dir).collect()} == {(i, find(i)) for i in root}


def test_fills_from_own_entries(spark, small_dir):
    rows, seen = entries(spark, small_dir), defaultdict(list)
    for r in rows:
        for c in ("Age", "Height", "Weight"):
            r[c] = present(r[c])
            if r[c] is not None:
                seen[r["ID"], c].append((r["Year"], r[c]))
    want = []
    for r in rows:
        filled = dict(r)
        for c in ("Age", "Height", "Weight"):
            if r[c] is None and seen[r["ID"], c]:
                year, value = min(seen[r["ID"], c], key=lambda s: (abs(s[0] - r["Year"]), s[0], s[1]))
                filled[c] = value + (r["Year"] - year if c == "Age" else 0)
        want.append(tuple(filled.values()))
    got = [tuple(r) for r in jobs.fill_from_own_entries(spark, small_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert not any(isinstance(v, float) and math.isnan(v) for r in got for v in r)


def test_positions_follow_the_year(spark, small_dir):
    got = jobs.sort_entries_by_year(spark, small_dir)
    rows = sorted(got.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [r.Year for r in rows] == sorted(r.Year for r in rows)
    clean = jobs.clean_athletes(spark, small_dir)
    assert got.drop("position").exceptAll(clean).isEmpty() and got.count() == clean.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.feed_correction_log, feed_sql.FEED_CORRECTION_LOG_SQL),
    (lambda s, d: jobs.feed_merge_preview(s, d).selectExpr("* except(changed_columns)", "cast(changed_columns as string)"),
     feed_sql.FEED_MERGE_PREVIEW_SQL),
    (jobs.current_medal_standings, feed_sql.CURRENT_MEDAL_STANDINGS_SQL)], ids=["corrections", "preview", "standings"])
def test_feed_reports_match_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} not found")
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_components_of_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(graph, "CHUNK_EDGES", 50)
    rng = np.random.default_rng(1)
    edges = [*rng.integers(0, 3000, (2000, 2)).tolist(), *([i, i + 1] for i in range(5000, 5200)), [7000, 7000]]
    root = {n: n for edge in edges[:-1] for n in edge}
    moved = True
    while moved:  # slow and plain
        moved = False
        for a, b in edges[:-1]:
            least = min(root[a], root[b])
            moved |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    got = {r.node: r.root for r in graph.components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()}
    linked = {n for a, b in edges[:-1] if a != b for n in (a, b)}
    assert got == {n: root[n] for n in linked}


def test_components_take_a_row_a_node_however_many_parts_the_edges_have(spark, monkeypatch):
    made, hung = [], graph._hung
    monkeypatch.setattr(graph, "_hung", lambda edges: made.append(edges.mapInPandas(graph._shortened, "a long, b long").count())
                        or hung(edges))
    edges = spark.range(4000).selectExpr("id % 100 + 1 AS a", "0 AS b").repartition(40)
    assert {tuple(r) for r in graph.components(edges).collect()} == {(i, 0) for i in range(101)}
    assert made[0] == 100

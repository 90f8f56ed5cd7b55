"""Careers, strengths and unusual bodies against SQL and plain definitions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from podium import jobs
from podium.operators.outliers import robust_distances
from podium.operators.strength import strengths
from podium.plans import careers, careers_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.retained_athletes_by_games, careers_sql.RETAINED_ATHLETES_SQL),
                                      (jobs.career_survival_by_sport, careers_sql.CAREER_SURVIVAL_SQL)])
def test_reports_match_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} not found")
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_unfinished_careers_count_as_at_risk(spark):
    # Made-up careers: lengths 0 and 4 have ended, 4 and 8 reach the last Games.
    rows = [(1, 2000), (2, 2000), (2, 2004), (3, 2004), (3, 2008), (4, 2000), (4, 2008)]
    athletes = spark.createDataFrame([(i, y, "Judo") for i, y in rows], "ID long, Year int, Sport string")
    got = [tuple(r) for r in careers.career_survival(athletes).orderBy("years").collect()]
    assert got == [("Judo", 0, 4, 1, 0.75), ("Judo", 4, 3, 1, 0.75 * (1 - 1 / 3))]


def test_strengths_are_the_most_likely():
    rng = np.random.default_rng(1)
    wins = rng.poisson(2, (12, 12)) * (rng.random((12, 12)) < 0.4)
    np.fill_diagonal(wins, 0)
    wins[3] = wins[:, 3] = 0
    s, games = strengths(wins.astype(float)), wins + wins.T
    expected = (games * s[:, None] / (s[:, None] + s)).sum(1) + 2 * s / (s + 1)
    assert expected == pytest.approx(wins.sum(1) + 1)
    assert s[3] == pytest.approx(1)
    slow = np.ones(12)
    for _ in range(20_000):  # the textbook iteration
        slow = (wins.sum(1) + 1) / ((games / (slow[:, None] + slow)).sum(1) + 2 / (slow + 1))
    assert s == pytest.approx(slow, rel=1e-6)


def test_wins_and_losses_of_teams(spark, small_dir):
    order, best = {"Gold": 0, "Silver": 1, "Bronze": 2}, defaultdict(dict)
    rows = jobs._athletes(spark, small_dir).collect()
    for r in rows:
        event = best[r.Games, r.Event]
        event[r.NOC] = min(event.get(r.NOC, 3), order.get(r.Medal, 3))
    wins, losses = Counter(), Counter()
    for event in best.values():
        for a, x in event.items():
            for b, y in event.items():
                wins[a] += x < y
                losses[a] += x > y
    got = jobs.team_strength(spark, small_dir).collect()
    assert {(r.NOC, r.wins, r.losses) for r in got} == {(c, wins[c], losses[c]) for c in {r.NOC for r in rows}}


def slow_distances(bodies):
    """The definition, over bodies one by one."""
    core = np.arange(len(bodies))
    for _ in range(100):
        away = bodies - bodies[core].mean(0)
        d = np.einsum("ij,jk,ik->i", away, np.linalg.inv(np.cov(bodies[core].T, bias=True)), away)
        middle = np.sort(d)[-(-len(d) // 2) - 1]
        new = np.flatnonzero(d <= middle * (1 + 1e-12))
        if np.array_equal(new, core):
            break
        core = new
    return d / middle * 2.366


def test_unusual_bodies_match_the_definition(spark, sf_dir):
    groups = defaultdict(set)
    for r in jobs._athletes(spark, sf_dir).collect():
        body = (r.Age, r.Height, r.Weight)
        if r.Sex in ("M", "F") and r.Sport and all(v is not None and v == v for v in body):
            groups[r.Sex, r.Sport].add((r.ID, r.Year, *body))
    want = {}
    for group, bodies in groups.items():
        bodies = sorted(bodies)
        if len(bodies) >= 50:
            found = slow_distances(np.array([b[2:] for b in bodies]))
            want |= {(b[0], b[1], *group, *b[2:]): d for b, d in zip(bodies, found) if d > 21.1}
    got = {tuple(r)[:-1]: r.distance for r in jobs.unusual_bodies(spark, sf_dir).collect()}
    assert got == pytest.approx(want, rel=1e-6) and want


def test_a_body_can_be_unusual_though_each_measure_is_not():
    rng = np.random.default_rng(3)
    height = rng.normal(180, 10, 400)
    bodies = np.column_stack([rng.normal(25, 4, 400), height, height - 105 + rng.normal(0, 2, 400)])
    bodies[0] = 25, 195, 65  # tall and light
    found = robust_distances(bodies, np.ones(400, int))
    assert found[0] > 21.1 and np.mean(found > 21.1) < 0.05
    assert robust_distances(bodies * [365, 0.01, 1000], np.ones(400, int)) == pytest.approx(found)
    assert robust_distances(np.column_stack([bodies[:, :2], bodies[:, 1]]), np.ones(400, int)) is None

"""Approximate summaries stay within their error bounds; models match brute-force fits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.operators import distributions, models
from podium.plans import estimates
from podium.sources.tables import read_table


@pytest.fixture(scope="module")
def athletes(spark, sf_dir):
    return read_table(spark, sf_dir, "athlete_events")


def _present(values):
    return [v for v in values if v is not None and not math.isnan(v)]


def test_approx_distinct_within_bounds(spark, sf_dir, athletes):
    got = {r["Sport"]: (r["entries"], r["athletes"]) for r in jobs.approx_distinct_athletes_by_sport(spark, sf_dir).collect()}
    exact = {r["Sport"]: (r["e"], r["a"]) for r in athletes.where("Sport IS NOT NULL").groupBy("Sport")
             .agg(F.count(F.lit(1)).alias("e"), F.count_distinct("ID").alias("a")).collect()}
    assert got.keys() == exact.keys()
    for sport, (entries, ids) in exact.items():
        assert got[sport][0] == entries
        if ids < 100:
            assert got[sport][1] == ids
        else:
            assert abs(got[sport][1] - ids) <= 0.05 * ids


def test_approx_distinct_exact_for_small_groups(spark):
    # Made-up rows: group "a" holds 3 ids, group "b" 250 ids, one null group.
    rows = [("a", i % 3) for i in range(30)] + [("b", i) for i in range(250)] + [(None, 1)]
    df = spark.createDataFrame(rows, "g string, v long")
    out = {r["g"]: r["athletes"] for r in estimates.approx_distinct_by_group(df, "g", "v").collect()}
    assert out == {"a": 3, "b": 250}


def test_approx_top_teams_within_bounds(spark, sf_dir, athletes):
    got = {r["Team"]: r["medal_rows"] for r in jobs.approx_top_teams(spark, sf_dir).collect()}
    rows = athletes.where("Medal IS NOT NULL AND Team IS NOT NULL")
    n = rows.count()
    exact = {r["Team"]: r["c"] for r in rows.groupBy("Team").agg(F.count(F.lit(1)).alias("c")).collect()}
    c20 = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    assert len(got) <= 20
    for team, est in got.items():
        assert abs(est - exact[team]) <= 0.001 * n
        assert exact[team] >= c20 - 0.002 * n
    for team, c in exact.items():
        if c > c20 + 0.002 * n:
            assert team in got


def test_approx_box_stats_rank_error(spark, sf_dir, athletes):
    got = {r["column_name"]: r for r in jobs.approx_box_stats(spark, sf_dir).collect()}
    for col in ("Age", "Height", "Weight"):
        values = sorted(_present([r[0] for r in athletes.select(col).collect()]))
        n = len(values)
        assert got[col]["n"] == n
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = got[col][name]
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            best = min(abs(r - p * n) for r in (lo, hi, min(max(p * n, lo), hi)))
            assert best <= 0.01 * n


def test_approx_kde_close_to_exact(spark, sf_dir, athletes):
    long = distributions.long_values(athletes, ["Age", "Height", "Weight"])
    exact = {(r["column_name"], r["point"]): (r["x"], r["density"]) for r in distributions.kde(long).collect()}
    approx = {(r["column_name"], r["point"]): (r["x"], r["density"]) for r in distributions.approx_kde(long).collect()}
    assert exact.keys() == approx.keys()
    for col in ("Age", "Height", "Weight"):
        peak = max(d for (c, _), (_, d) in exact.items() if c == col)
        for (c, p), (x, d) in exact.items():
            if c == col:
                assert approx[(c, p)][0] == pytest.approx(x)
                assert abs(approx[(c, p)][1] - d) <= 0.01 * peak


def test_height_regression_matches_brute_force(spark, sf_dir, athletes):
    rows = athletes.select("Sex", "Sport", "Height", "Weight").collect()
    clean = [(r[0], r[1], r[2], r[3]) for r in rows]

    def ok(v):
        return v is not None and not math.isnan(v)

    train = [r for r in clean if r[0] in ("M", "F") and r[1] is not None and ok(r[2]) and ok(r[3])]
    sports = sorted({r[1] for r in train})
    idx = {s: i for i, s in enumerate(sports)}
    x = np.zeros((len(train), 3 + len(sports) - 1))
    y = np.array([r[2] for r in train])
    for i, (sex, sport, _, w) in enumerate(train):
        x[i, 0], x[i, 1], x[i, 2] = 1.0, w, 1.0 if sex == "M" else 0.0
        if idx[sport] > 0:
            x[i, 2 + idx[sport]] = 1.0
    beta = np.linalg.lstsq(x, y, rcond=None)[0]

    def predict(sex, sport, w):
        z = np.zeros(x.shape[1])
        z[0], z[1], z[2] = 1.0, w, 1.0 if sex == "M" else 0.0
        if idx[sport] > 0:
            z[2 + idx[sport]] = 1.0
        return float(z @ beta)

    wanted = {(r[0], r[1], r[3]) for r in clean
              if r[0] in ("M", "F") and r[1] in idx and not ok(r[2]) and ok(r[3])}
    got = {(r["Sex"], r["Sport"], r["Weight"]): r["height_pred"]
           for r in jobs.height_regression_impute(spark, sf_dir).collect()}
    assert got.keys() == wanted
    for key, value in got.items():
        assert value == pytest.approx(predict(*key), rel=1e-7)


def _brute_force_chained(data, max_iter=1000, tol=0.01):
    """The same chained regression in plain numpy, for a small table."""
    arr = np.array(data, dtype=float)
    obs = ~np.isnan(arr)
    filled = arr.copy()
    for j in range(arr.shape[1]):
        filled[~obs[:, j], j] = np.nanmean(arr[:, j])
    for _ in range(max_iter):
        moved = 0.0
        for j in range(arr.shape[1]):
            others = [k for k in range(arr.shape[1]) if k != j]
            x = np.column_stack([np.ones(len(arr))] + [filled[:, k] for k in others])
            rows = obs[:, j]
            beta = np.linalg.lstsq(x[rows].T @ x[rows], x[rows].T @ filled[rows, j], rcond=None)[0]
            new = np.where(obs[:, j], filled[:, j], x @ beta)
            moved = max(moved, float(np.max(np.abs(new - filled[:, j]))))
            filled[:, j] = new
        if moved <= tol:
            break
    return filled


def test_chained_impute_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    n = 400
    a = rng.normal(25, 4, n)
    h = 100 + 2.5 * a + rng.normal(0, 3, n)
    w = -60 + 0.75 * h + rng.normal(0, 4, n)
    data = np.column_stack([a, h, w])
    holes = rng.random(data.shape) < 0.2
    data[holes] = np.nan
    data[5] = np.nan  # one row with every value missing
    rows = [(i, *[None if math.isnan(v) else float(v) for v in r]) for i, r in enumerate(data)]
    df = spark.createDataFrame(rows, "k long, a double, h double, w double")
    got = {r["k"]: (r["a"], r["h"], r["w"]) for r in models.chained_impute(df, ["a", "h", "w"]).collect()}
    want = _brute_force_chained(data)
    for k in range(n):
        assert np.allclose(got[k], want[k], rtol=1e-6, atol=1e-6)


def test_medal_classifier_beats_base_rate_on_held_out_rows(spark, sf_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    enriched = jobs.engineer_features(spark, sf_dir)
    train, test = enriched.randomSplit([0.8, 0.2], seed=11)
    model, _ = models.medal_classifier(train, estimates.CLASSIFIER_FEATURES, estimates.medal_label(train))
    held_out = (test.withColumn("_label", estimates.medal_label(test).cast("double"))
                .withColumns({f: F.col(f).cast("double") for f in estimates.CLASSIFIER_FEATURES}))
    scored = models.score(model, held_out)
    auc = BinaryClassificationEvaluator(rawPredictionCol="_raw", labelCol="_label").evaluate(scored)
    assert auc > 0.5
    base = train.select(F.avg(estimates.medal_label(train))).first()[0]
    p = F.least(F.greatest(F.col("p_medal"), F.lit(1e-12)), F.lit(1 - 1e-12))
    y = F.col("_label")
    losses = scored.select(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("model"),
        F.avg(-(y * math.log(base) + (1 - y) * math.log(1 - base))).alias("base")).first()
    assert losses["model"] < losses["base"]


def test_medal_classifier_scores_every_entry(spark, sf_dir):
    out = jobs.medal_win_classifier(spark, sf_dir)
    total = jobs.engineer_features(spark, sf_dir).count()
    assert out.count() == total
    assert out.where("p_medal IS NULL OR p_medal < 0 OR p_medal > 1").count() == 0


"""Misspelt names, column dependencies and fills from similar entries against brute force."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.operators import  spelling


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def brute_matches(names, regions):
    out = set()
    for name in names:
        found = {r: edits(name.strip().lower(), r.strip().lower()) for r in regions}
        least = min(found.values(), default=9)
        out |= {(name, r, d) for r, d in found.items() if d == least} if least <= 2 else {(name, None, None)}
    return out


def test_names_match_brute_force(spark):
    # Made-up names: misspelt, padded, in other case, accented, very short and very long.
    regions = ["Merovia", "Méravia", "Orvalis", "UK", "UA", "Tessek", "tessek ", "", "Zubrava Union"]
    rng = random.Random(2)
    names = {"", " ", "u", "xyz", "  MEROVIA\t", "Merrovia", "Moravia", "x" * 300, *regions}
    for region in regions:
        for _ in range(25):
            text = list(region)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(text) + 1)
                text[at:at + rng.randrange(2)] = rng.choice(["", "e", "É", "x"])
            names.add("".join(text))
    table = lambda values: spark.createDataFrame([(v,) for v in values], "t string")
    got = {tuple(r) for r in spelling.nearest_spellings(table(names), table(regions)).collect()}
    assert got == brute_matches(names, regions)
    assert {tuple(r) for r in spelling.nearest_spellings(table(["a"]), table([])).collect()} == {("a", None, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_country_names_match_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} not found")
    got = [tuple(r) for r in jobs.match_country_names(spark, data_dir).collect()]
    regions = {r.region for r in jobs._regions(spark, data_dir).collect()} - {"NA", None}
    names = {r[0] for r in got}
    assert set(got) == brute_matches(names, regions) and len(set(got)) == len(got)
    assert {r.Team for r in jobs._athletes(spark, data_dir).collect() if r.Team is not None} <= names


def brute_dependencies(rows, columns, share):
    found = []
    for a in columns:
        others = [c for c in columns if c != a]
        for size in range(len(columns)):
            for x in combinations(others, size):
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[c] for c in x)][row[a]] += 1
                breaking = len(rows) - sum(max(g.values()) for g in groups.values())
                if breaking <= share * len(rows) and not any(d[1] == a and set(d[0]) <= set(x) for d in found):
                    found.append((x, a, breaking))
    return found


def test_dependencies_of_the_entries(spark, small_dir):
    got = {(r.determinant, r.dependent): r.breaking_rows for r in jobs.find_column_dependencies(spark, small_dir).collect()}
    assert ("Games", "Year") in got and ("ID", "NOC") in got and ("Event", "Sport") in got
    assert got["Games", "Year"] == 0


def test_dependencies_may_need_many_columns(spark, monkeypatch):
    rng = random.Random(7)
    joint, rows = ["NOC", "Games", "City", "Sport", "Event"], []
    for _ in range(3000):  # made up so that any four of the columns give the fifth, and the others never change
        drawn = [rng.randrange(4) for _ in joint[1:]]
        values = dict(zip(joint, [str(v) for v in [-sum(drawn) % 4, *drawn]]))
        rows.append((1, *[values.get(c, "same") for c in jobs.DEPENDENCY_COLUMNS[1:]]))
    columns = ", ".join(f"{c} {'long' if c == 'ID' else 'string'}" for c in jobs.DEPENDENCY_COLUMNS)
    entries = spark.createDataFrame(rows, columns)
    monkeypatch.setattr(jobs, "_athletes", lambda *_: entries)
    got = {tuple(r) for r in jobs.find_column_dependencies(spark, "").collect()}
    assert got == ({(",".join(c for c in joint if c != a), a, 0) for a in joint}
                   | {("", a, 0) for a in jobs.DEPENDENCY_COLUMNS if a not in joint})


def brute_fills(rows, k):
    present = lambda v: v is not None and v == v
    donors = defaultdict(list)
    for r in rows:
        if r["Sex"] in ("M", "F") and r["Sport"] and all(present(r[c]) for c in ("Age", "Height", "Weight")):
            donors[r["Sex"], r["Sport"]].append(r)
    out = []
    for r in rows:
        filled = dict(r)
        for target, other in (("Height", "Weight"), ("Weight", "Height")):
            if not present(r[target]):
                near = sorted((sum(abs(r[c] - d[c]) for c in ("Age", other) if present(r[c])), d[target])
                              for d in donors.get((r["Sex"], r["Sport"]), []))
                near = [v for d, v in near if d <= near[min(k, len(near)) - 1][0]]
                filled[target] = float(round(sum(near) / len(near))) if near else None
        out.append(repr(tuple(filled.values())))
    return sorted(out)

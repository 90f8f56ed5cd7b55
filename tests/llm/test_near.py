"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm import near, overlap
from podium.operators.components import components
from tests.llm.conftest import ODD_TEXTS


def plain(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (k, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), k), k)
    return {(k, len(sets[i]), least[find(i)]) for i, (k, _) in enumerate(rows)}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of 1 to 120 words with copies, chains of edits and a shared passage."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(400)}"
    passage = [word() for _ in range(30)]
    out = []
    for n in [1, 2, 3, 4, 5, 8, 9, 10, 12, 14, 15, 16, 17, 20, 30, 60, 120] * 4:
        words = [word() for _ in range(n)] + passage * (rng.random() < 0.3)
        for _ in range(rng.choice([1, 1, 3, 8])):
            out.append(" ".join(words))
            for _ in range(rng.randint(0, 1 + n // 60)):  # the next text is this one, edited a little
                at = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
                words = words[:at] + [word()] * rng.randint(0, 2) + words[at + 1:] or [word()]
    return out


@pytest.mark.parametrize("block", [2000, 5])
def test_groups(spark, texts, block, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_SETS", block)
    monkeypatch.setattr(near, "HUBS", 2)
    rows = list(enumerate(texts + ODD_TEXTS + [t.upper() for t in texts[:9]]))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(4)
    assert {tuple(r) for r in near.similar_groups(docs).collect()} == plain(rows)


def test_texts_of_one_template_are_not_all_searched_together(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_SETS", 20)
    monkeypatch.setattr(near, "SAMPLED", 4)
    searched = []
    search = near._search
    monkeypatch.setattr(near, "_search", lambda sets, placed, percent: (
        searched.append(placed.groupBy("root", "block").agg(F.countDistinct("node").alias("n")).agg(F.max("n"), F.sum("n")).first()),
        search(sets, placed, percent))[1])
    rng = random.Random(3)
    template = " ".join(f"t{i}" for i in range(120))
    rows = [(i, template + "".join(f" w{rng.randrange(10**9)}" for _ in range(60))) for i in range(400)]
    rows += [(1000 + i, text + " end") for i, text in rows[:40]]
    got = {tuple(r) for r in near.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == plain(rows)
    assert len(searched) == 2 and searched[1][0] <= 2 * 20 and searched[1][1] < 3 * len(rows)


def test_odd_tables(spark, odd_docs):
    got = near.similar_groups(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r.component_id for r in got if r.doc_id == 5} == {5} and {r.component_id for r in got if r.doc_id == 6} == {5}
    assert near.similar_groups(odd_docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark, odd_docs):
    kept = near.keep_one_per_group(odd_docs.unionByName(odd_docs.where("doc_id = 7")))
    assert kept.columns == odd_docs.columns
    ids = sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect())
    assert ids == sorted([-1, 3, *(i for i in range(len(ODD_TEXTS)) if i != 6)])


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(4)
    for size in [*range(1, 60), 100, 500, 3000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**64, size, np.uint64))
            out = int(rng.integers(0, max(1, size * (100 - percent) // 100 + 1)))
            new = int(rng.integers(0, max(1, size * (100 - percent) // percent + 1)))
            b = np.unique(np.concatenate([a[rng.permutation(size)[out:]], rng.integers(0, 2**64, new, np.uint64)]))
            if not np.array_equal(a, b) and 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                assert len(np.intersect1d(near.slice_keys(a, percent), near.slice_keys(b, percent))), (size, out, new)


def test_search_finds_every_similar_set():
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 40, rng.integers(1, 60), np.uint64)) for _ in range(120)]
    for percent in (50, 85):
        index = overlap.SetIndex(sets, percent)
        for q, a in enumerate(sets):
            want = [i for i, b in enumerate(sets)
                    if i != q and 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))]
            assert sorted(index.similar(q, set(range(120)))) == want


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 90), (95, 95)] + [(200, i) for i in range(300, 320)]
    got = {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {(i, 0) for i in range(41)} | {(i, 90) for i in (90, 95, 100)} | {(i, 200) for i in (200, *range(300, 320))}
    assert got == want

"""Ranked search against a plain scan of all texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from podium.llm import ranking

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(docs, items, k):
    words = lambda text: [w.translate(LOWER) for w in WORD.findall(text or "")]
    texts = [(i, Counter(words(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    out = []
    for item, text in items:
        found = []
        for doc_id, c in texts:
            m = 10 + 90 * c.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(words(text)) if c[t])
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("shard_docs, bundle_items, flags", [(10_000, 500, 1 << 20), (40, 3, 4)])
def test_ranks_match_a_plain_scan(spark, odd_docs, monkeypatch, shard_docs, bundle_items, flags):
    monkeypatch.setattr(ranking, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(ranking, "BUNDLE_ITEMS", bundle_items)
    monkeypatch.setattr(ranking, "FLAGS", flags)
    rng = random.Random(3)
    # Made-up texts whose words are the rarer the larger their number; some are copies.
    text = lambda n: " ".join(f"w{int(1 / (rng.random() + 0.004))}" for _ in range(n))
    rows = [(100 + i, text(rng.randrange(1, 60))) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(25)]
    docs = odd_docs.select("doc_id", "text", "part").unionByName(
        spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    items = [(i, text(12)) for i in range(8)] + [(8, rows[7][1]), (9, None), (9, "The CAT and the déjà"), (None, "w1 w2"), (11, "")]
    got = ranking.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain([(r.doc_id, r.text) for r in docs.collect()], items, 10)


def test_bundles_drop_what_cannot_win():
    bundle = dict(shard=0, bundle=0, item=1, terms=np.array([5, 9]), owners=np.array([0, 1]), weights=np.array([10, 1]),
                  bounds=np.array([100, 3]), closed=False, docs=np.array([], int), ids=np.array([], int), scores=np.array([], int))
    lists = pd.DataFrame({"term": 5, "doc": [1, 2, 3], "id": [1, 2, 3], "impact": [9, 5, 1]})
    after = ranking.serve(0, 2)(pd.DataFrame([bundle]), lists).iloc[0]
    assert after.closed and after.docs.tolist() == [1, 2] and after.scores.tolist() == [90, 50]


def test_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "two words")], "item_id long, text string")
    assert ranking.rank_documents(odd_docs.limit(0), items).isEmpty()
    assert ranking.rank_documents(odd_docs, items.limit(0)).isEmpty()

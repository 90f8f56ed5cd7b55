"""The language model against slow definitions, and its scores on held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm import attention, scoring

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def weights():
    rng = np.random.default_rng(5)
    return {k: v + rng.normal(0, 0.1, v.shape).astype(np.float32) for k, v in attention.new_weights().items()}


def test_slopes_match_small_steps(weights):
    rng = np.random.default_rng(2)
    ids, wanted = rng.integers(0, attention.IDS, (2, 3, 7))
    exact = {k: v.astype(float) for k, v in weights.items()}
    loss = lambda w: -attention.forward(w, ids, wanted)[0].mean()
    slopes = attention.backward(weights, attention.forward(weights, ids, wanted)[1])
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        moved = []
        for step in (1e-2, -1e-2):
            w = {**exact, name: exact[name].copy()}
            w[name][at] += step
            moved.append(loss(w))
        assert slope[at] == pytest.approx((moved[0] - moved[1]) / 2e-2, rel=0.05, abs=1e-4), name


def test_probabilities_add_up_and_ignore_what_follows(weights):
    ids = np.tile(np.arange(9), (attention.IDS, 1))
    every = np.tile(np.arange(attention.IDS)[:, None], 9)
    assert np.exp(attention.forward(weights, ids, every)[0].reshape(-1, 9)).sum(0) == pytest.approx(np.ones(9), abs=1e-3)
    ids = np.arange(12).reshape(1, -1)
    after = np.where(np.arange(12) < 7, ids, 99)
    assert attention.forward(weights, ids, ids)[0][:7] == pytest.approx(attention.forward(weights, after, ids)[0][:7], abs=1e-5)


def test_windows_score_every_token_once(weights):
    rng = np.random.default_rng(4)
    texts = [rng.integers(0, attention.IDS, n) for n in (1, 23, 24, 25, 200)]
    want, end, fresh = [], scoring.END, attention.WINDOW - scoring.CONTEXT
    for ids in texts:
        before, total = [end] * (scoring.CONTEXT + 1) + ids.tolist(), 0.0
        for i, token in enumerate(ids):  # each token alone, after its window so far
            start = i // fresh * fresh
            window = np.array([before[start:i + scoring.CONTEXT + 1]])
            total += attention.forward(weights, window, np.array([[token]]), window.shape[1] - 1)[0][0]
        want.append(total)
    assert scoring.log_probabilities(weights, texts) == pytest.approx(want, rel=1e-4)


def test_base_scores_match_their_formula(spark, vocabulary, odd_docs, monkeypatch):
    monkeypatch.setattr(scoring, "COMMON_WORDS", 20)
    monkeypatch.setattr(scoring, "MEMO_WORDS", 5)
    docs = [(r.doc_id, [*WORD.findall((r.text or "").encode().lower().decode()), None]) for r in odd_docs.collect()]
    held = [zlib.crc32(("" if i is None else str(i)).encode()) % 5 == 1 for i, _ in docs]
    c = Counter(t for (_, tokens), h in zip(docs, held) if not h for t in tokens)
    n, v = c.total(), len(c)
    want = [(i, h, len(t), sum(c[x] > 0 for x in t), n, round(sum(math.log10((c[x] + 0.5) / (n + 0.5 * (v + 1))) for x in t), 6))
            for (i, t), h in zip(docs, held)]
    got = scoring.score_texts(odd_docs, vocabulary("byte_bpe_50k.tiktoken")).collect()
    assert sorted(((*r[:5], round(r.base_score, 6)) for r in got), key=repr) == sorted(want, key=repr)
    assert all(r.score < 0 for r in got)


def test_learns_what_held_out_texts_are_like(spark, vocabulary):
    rng = random.Random(1)
    # Made-up texts: every word fixes the next but one, which word frequencies cannot tell.
    words = "the of and to in for that with".split()

    def text(rule):
        found = [rng.randrange(8), rng.randrange(8)]
        while len(found) < 200:
            found.append((found[-2] * 3 + 1) % 8 if rule else rng.randrange(8))
        return " ".join(words[i] for i in found)

    docs = spark.createDataFrame([(i, text(i % 10 != 1), i % 10 == 1 or i % 10 == 2) for i in range(3000)],
                                 "doc_id long, text string, held boolean").repartition(2)
    got = scoring.score_texts(docs, vocabulary("byte_bpe_50k.tiktoken"), F.col("held"), learn_every=1)
    per_word = {r[0]: r[1] for r in got.where("held_out").groupBy((F.col("doc_id") % 10 == 2).alias("like"))
                .agg(F.avg(F.col("score") / F.col("n_tokens"))).collect()}
    base = got.where("held_out").agg(F.avg(F.col("base_score") / F.col("n_tokens"))).first()[0]
    assert per_word[True] > per_word[False] + 0.2 and per_word[True] > base + 0.2


def test_empty_table(spark, vocabulary, odd_docs):
    assert scoring.score_texts(odd_docs.limit(0), vocabulary("byte_bpe_50k.tiktoken")).isEmpty()


def test_model_learns_from_all_windows(spark):
    ids = np.random.default_rng(3).integers(0, scoring.END, 3000).astype("<u2")  # made up
    texts = spark.createDataFrame([(bytearray(ids.tobytes()),)], "ids binary")
    found, on_all, on_some = (scoring.train(texts, **given)["token"] for given in ({}, {"every": 1}, {"every": 8}))
    assert np.array_equal(found, on_all) and not np.array_equal(found, on_some)

"""Repeat removal against a count of every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from podium.llm import repeats, sketch
from tests.llm.conftest import ODD_TEXTS


def plain(texts, size=35):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    for w in words:
        gone = {i + k for i in range(len(w) - size + 1) if count[tuple(w[i:i + size])] > 1 for k in range(size)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        yield len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages of 30 to 80 words, repeat themselves, or equal each other."""
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "é", "a,b", "C"]) if rng.random() < 0.5 else f"w{rng.randrange(3000)}"
    shared = [[word() for _ in range(rng.randint(30, 80))] for _ in range(12)]
    out = []
    for _ in range(150):
        parts = [[word() for _ in range(rng.randint(0, 60))] for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(shared)[rng.randint(0, 4):])
        out.append(rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p))
    return out + out[:5] + ["same " * 100, "one two three " * 40, "x y " * 17 + "z", " " + " ".join(shared[0]) + "\n"] + ODD_TEXTS


def test_report(spark, texts, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_ROWS", 100)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    got = {r.doc_id: tuple(r)[1:] for r in repeats.removal_report(docs.repartition(5)).collect()}
    assert [got[i] for i in range(len(texts))] == list(plain(texts))


def test_a_common_short_phrase_does_not_fill_one_group(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_ROWS", 200)
    monkeypatch.setattr(repeats, "SAMPLED", 4)
    rng = random.Random(8)
    some = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    notice = some(30)  # shorter than a window
    texts = [f"{some(20)} {notice} {some(20)}" for _ in range(600)]
    texts += [f"{some(9)} {' '.join(t.split()[10:60])} {some(9)}" for t in texts[:5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    rows, _ = repeats._candidates(repeats._keyed(docs, "text"), 35)
    windows = [r.n for r in rows.where("windows != ''").groupBy("group").agg(F.sum("n").alias("n")).collect()]
    assert max(windows) < sum(windows) / 10
    got = {r.doc_id: tuple(r)[1:] for r in repeats.removal_report(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(plain(texts))


def test_rest_of_a_row_is_untouched(spark, texts):
    docs = spark.createDataFrame([(None, texts[0], 1), (1, texts[0], 2), (1, "alone \n here ", 3), (2, None, 4)],
                                 "doc_id int, text string, key_1 int")
    out = repeats.remove_repeats(docs)
    assert out.columns == docs.columns
    assert {(r.doc_id, r.text, r.key_1) for r in out.collect()} == {
        (None, "", 1), (1, "", 2), (1, "alone \n here ", 3), (2, None, 4)}
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_sketch_never_hides_a_repeated_hash(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**64, 20_000, np.uint64)
    twice = np.concatenate([values, values[:5000], values[:10], values[:10]]).view(np.int64)
    rows = spark.createDataFrame([(int(v),) for v in twice], "h long").repartition(4)
    found, n = sketch.count_hashes(rows, lambda b: b.column(0).to_numpy().view(np.uint64), ["h"])
    assert n == len(twice) and found(values[:5000]).all() and found(values[5000:]).mean() < 0.01


def test_a_task_sketches_few_hashes_at_once(monkeypatch):
    monkeypatch.setattr(sketch, "PART_HASHES", 1000)
    monkeypatch.setattr(sketch, "HASHED_ROWS", 100)
    asked = []

    def hashes_of(batch: pa.RecordBatch) -> np.ndarray:
        asked.append(batch.num_rows)
        return np.repeat(batch.column(0).to_numpy(), 3)

    batch = pa.RecordBatch.from_arrays([pa.array(range(1, 4501), pa.uint64())], ["h"])
    parts = list(sketch.sketches(iter([batch, batch]), hashes_of, sketch.SLICE_BITS))
    counted = [sum(part.column(2).to_pylist()) for part in parts]
    assert max(asked) == 100 and sum(asked) == 9000 and max(counted) <= 1200 and sum(counted) == 27_000


def test_columns_of_any_name_stay(spark):
    table = spark.createDataFrame([("a b c", 1, 2)], "text string, cut int, doc int")
    assert tuple(repeats.remove_repeats(table).first()) == ("a b c", 1, 2)

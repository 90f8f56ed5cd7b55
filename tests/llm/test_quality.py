"""Quality statistics against a plain count, the forest on held-out rows, and odd tables."""

from __future__ import annotations

import os
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from podium.llm import quality
from tests.llm.conftest import ODD_TEXTS


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


@given(st.text("ab \n\x1c\x85é#", max_size=60))
def test_statistics(text):
    assert quality.statistics(text)[:5] == plain(text)


def test_statistics_of_odd_texts():
    for text in [t for t in ODD_TEXTS if len(t or "") < 6000]:
        assert quality.statistics(text)[:5] == plain(text)


def test_forest_finds_rows_unlike_the_good_ones():
    rng = np.random.default_rng(1)
    good, held, odd = rng.normal(0, 1, (3000, 3)), rng.normal(0, 1, (500, 3)), rng.normal(6, 1, (500, 3))
    forest = quality.IsolationForest.fit(good, np.full(3, -9.0), np.full(3, 9.0))
    forest.calibrate(good, odd[:100])
    assert (forest.path_lengths(held) < forest.min_path).mean() < 0.01
    assert (forest.path_lengths(odd[100:]) < forest.min_path).mean() > 0.95


def test_verdict_on_held_out_documents(spark, data_root):
    """Labels of even ids teach, those of odd ids judge."""
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    got = {r.doc_id: r for r in quality.judge_documents(docs, labels.where("doc_id % 2 = 0")).collect()}
    held = [r for r in labels.where("doc_id % 2 = 1").collect() if not got[r.doc_id].base_failed]
    good, poor = ([got[r.doc_id].kept for r in held if r.quality == q] for q in (1, 0))
    assert len(got) == docs.count() and np.mean(good) > 0.98 and np.mean(poor) < 0.1


def test_odd_tables(spark, odd_docs):
    labels = spark.createDataFrame([(8, 1), (8, 1), (None, 1), (8, None), (1, 0)], "doc_id long, quality int")
    got = quality.judge_documents(odd_docs, labels).collect()
    assert len(got) == odd_docs.count()
    assert all(not r.kept for r in got if r.base_failed)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got)
    assert quality.judge_documents(odd_docs, labels.limit(0)).where("kept = base_failed").count() == 0
    assert quality.judge_documents(odd_docs.limit(0), labels).count() == 0
    assert quality.keep_good(odd_docs, labels).columns == odd_docs.columns

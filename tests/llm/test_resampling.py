"""Resampling and its hashes against plain Python over whole texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from podium.llm.resampling import resample, run_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(docs, target, percent, longest, buckets, min_words):
    def runs(text):
        words = WORD.findall((text or "").translate(LOWER))
        return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                       for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in texts for b in runs(text)[1]) for texts in ([d[1] for d in docs], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
    rows = []
    for doc_id, text in docs:
        words, found = runs(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None, len(words)])
    fits = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(fits[:percent * len(fits) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=repr)


def test_longer_runs_go_on_from_shorter_ones():
    words = [b"a", b"bc", "dé".encode()]
    assert list(run_hashes(words, 3)) == [zlib.crc32(b" ".join(words[i:i + n])) for n in (1, 2, 3) for i in range(4 - n)]


@pytest.mark.parametrize("longest, percent, buckets", [(1, 10, 10_000), (2, 50, 97), (3, 100, 1000)])
def test_draws_match_plain_python(spark, odd_docs, longest, percent, buckets):
    # Made-up texts: words of a few numbers, so that many are shared.
    rows = [(100 + i, " ".join(f"W{i * k % 23}, x" for k in range(i % 40))) for i in range(200)]
    docs = odd_docs.select("doc_id", "text", "part").unionByName(
        spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    target = ["w3 w7 w9 X", None, "", "The cat, the hat."]
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest, buckets)
    want = plain([(r.doc_id, r.text) for r in docs.collect()], target, percent, longest, buckets, 20)
    assert sorted(map(tuple, got.collect()), key=repr) == want


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert resample(none, odd_docs).isEmpty()
    assert resample(odd_docs, none).count() == odd_docs.count()

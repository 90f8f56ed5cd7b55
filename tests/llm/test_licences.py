"""The licence scan against a direct search and a brute-force similarity join."""

from __future__ import annotations

import random
import re

from podium.llm import licences
from tests.llm.conftest import ODD_TEXTS

# Made up for the tests.
TEXTS = [
    "Released under the MIT License.", "licensed UNDER the Apache License, Version 2.0. Apache license version 2 again",
    "CC BY-NC 4.0, cc_by nc", "This work is licensed under the GNU General Public License, version 3.",
    "under the the mit license", "under the mit", "Ünder the MIT license mit license under the mit license",
    "Permission is hereby granted, free of charge, to any one obtaining copies of this software and associated "
    "documentation files, to deal in the Software without restriction",
]


def plain(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in found})))


def test_phrases(spark):
    texts = TEXTS + ODD_TEXTS
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id int, text string, score double")
    got = {r.doc_id: r for r in licences.scan(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1
    assert got[3].labels == "gpl" and got[7].labels == "mit" and not got[7].base_labels and got[4].labels == ""
    assert licences.scan(docs.limit(0)).count() == 0


def test_similarity_join_finds_every_pair():
    rng = random.Random(3)
    letters = "abcdefghijkl"
    templates = [(f"t{k}", " ".join(rng.sample(letters, rng.randint(1, 8)))) for k in range(12)]
    index = licences.TemplateIndex(templates, {c: rng.randint(0, 5) for c in letters})
    for _ in range(3000):
        block = set(rng.sample(letters, rng.randint(0, 12)))
        want = {label: len(block & set(words.split())) / len(words.split()) for label, words in templates}
        assert index.matches(block) == {k: v for k, v in want.items() if v >= licences.THRESHOLD}


def test_blocks_cover_the_whole_text():
    wording = licences.TEMPLATES[0][1]
    index = licences.TemplateIndex(licences.TEMPLATES, {})
    for before in (0, 1, 31, 32, 33, 63, 500):
        assert index.search(["x"] * before + wording.split() + ["y"] * 7) == {"mit": 1.0}


def test_long_templates_are_found_in_their_own_text():
    wording = " ".join(f"clause{i}" for i in range(120))  # made up
    index = licences.TemplateIndex([("long", wording), *licences.TEMPLATES], {})
    assert index.search(["x"] * 77 + wording.split() + ["y"] * 500)["long"] == 1

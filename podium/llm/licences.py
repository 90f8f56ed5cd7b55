"""Finding licence statements in texts.

Fixed phrases are found wherever their words stand in a row. Reworded, cut or
interrupted statements are found by an exact set-similarity join: every text
block that holds at least ``THRESHOLD`` of a template's distinct words meets
that template. The template words are ordered by how many documents hold them,
rarest first. A block that misses at most m words of a template must hold one
of its first m + 1 words, so only those words are looked up (prefix filter); a
block with too few distinct words (length filter) or with too few template
words from the shared one on (positional filter) is dropped before counting.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Label of each phrase.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label and wording of common licence statements, each long enough that the
# words which may be missing cannot turn one licence into another.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the "
                 "license at http www apache org licenses"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc", "this work is licensed under a creative commons attribution 4 0 international license"),
]

THRESHOLD = 0.8
# A block has this many words, or twice as many as a longer template, and starts
# every half block, so that a statement of up to half a block lies whole in one.
BLOCK_WORDS = 64

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

def words_of(text: str | None) -> list[str]:
    """The words of a text with A-Z in lower case; a null text has none."""
    return _WORD.findall((text or "").encode().lower().decode())  # bytes change A-Z alone


def places(words: list[str], phrases: list[tuple[list[str], str]]) -> list[tuple[int, str]]:
    """(first word, label) of every place where the words of a phrase stand in a row."""
    found = []
    for phrase, label in phrases:
        rare = max(phrase, key=len)
        ahead, at = phrase.index(rare), -1
        for _ in range(words.count(rare)):
            at = words.index(rare, at + 1)
            if at >= ahead and words[at - ahead:at - ahead + len(phrase)] == phrase:
                found.append((at - ahead, label))
    return found


class TemplateIndex:
    """Templates as word sets in the global order, with an index of their prefixes."""

    def __init__(self, templates: list[tuple[str, str]], frequency: dict[str, int], threshold: float = THRESHOLD):
        self.templates = []
        self.prefixes: dict[str, list[int]] = defaultdict(list)
        self.block_words: list[int] = []  # of each template
        for label, wording in templates:
            self.block_words.append(max(BLOCK_WORDS, 2 * len(words_of(wording))))
            words = sorted(set(words_of(wording)), key=lambda w: (frequency.get(w, 0), w))
            least = max(1, math.ceil(threshold * len(words) - 1e-9))
            for word in words[:len(words) - least + 1]:
                self.prefixes[word].append(len(self.templates))
            self.templates.append((label, words, least))

    def matches(self, block: set[str], block_words: int = BLOCK_WORDS) -> dict[str, float]:
        """Labels of the templates for such blocks that this one holds enough of, and the largest share held."""
        best: dict[str, float] = {}
        seen: set[int] = set()
        for word in block & self.prefixes.keys():
            for k in self.prefixes[word]:
                label, words, least = self.templates[k]
                if k in seen or len(block) < least or self.block_words[k] != block_words:
                    continue
                seen.add(k)
                first = next(i for i, w in enumerate(words) if w in block)
                if len(words) - first < least:
                    continue
                held = sum(w in block for w in words[first:])
                if held >= least:
                    best[label] = max(best.get(label, 0.0), held / len(words))
        return best

    def search(self, words: list[str]) -> dict[str, float]:
        """What any block of a text matches."""
        best: dict[str, float] = {}
        if self.prefixes.keys().isdisjoint(words):
            return best
        for size in set(self.block_words):
            step = size // 2
            for at in range(0, max(1, len(words) - step), step):
                for label, share in self.matches(set(words[at:at + size]), size).items():
                    best[label] = max(best.get(label, 0.0), share)
        return best


def document_frequency(docs: DataFrame, vocabulary: set[str], text_col: str = "text") -> dict[str, int]:
    """How many documents hold each word of a small vocabulary, counted over all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                count.update(vocabulary.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(count), pa.string()), pa.array(list(count.values()), pa.int64())],
                                         ["word", "n"])

    counts = docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counts.collect()}  # at most one row per vocabulary word


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
         threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: where phrases stand, and the labels of phrases and templates.

    Returns ``id_col``, n_words, n_base (places of phrases), first_word and
    last_word (their smallest and largest start, null without one), base_labels
    and labels (distinct, sorted, joined by commas) and score: 1 with a phrase,
    else the largest share of a matched template, else 0.
    """
    index = TemplateIndex(templates, document_frequency(
        docs, {w for _, wording in templates for w in words_of(wording)}, text_col), threshold)
    split = [(words_of(phrase), label) for phrase, label in phrases.items()]
    kind = docs.schema[id_col].dataType.simpleString()
    columns = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
               "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}

    def judge(text: str | None) -> tuple:
        words = words_of(text)
        base = places(words, split)
        more = index.search(words)
        starts, labels = [at for at, _ in base], {label for _, label in base}
        return (len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
                ",".join(sorted(labels | more.keys())), 1.0 if base else max(more.values(), default=0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(judge(text.as_py()) for text in batch.column(1)))) or [()] * len(columns)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v, t) for v, t in zip(rows, columns.values()))], [id_col, *columns])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_words long, n_base long, first_word long, last_word long, "
             "base_labels string, labels string, score double")

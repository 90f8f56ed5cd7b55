"""Removing passages that occur more than once in a corpus.

A window is a run of consecutive words. Every window that starts anywhere else
too, in the same text or another, marks its words for removal.

Windows are found in two passes. Each window has an anchor: of the shorter runs
inside it, the one with the smallest hash. Equal windows have equal anchors,
and neighbouring windows mostly share one, so a count-min sketch of the anchors
overestimates how often each window occurs at a tenth of the cost of counting
windows. The second pass groups exactly the windows whose anchor may be
repeated; no repeated window is ever left out. Windows are grouped by anchor,
but those of a very common anchor, such as a phrase shorter than a window that
many texts hold, by their own hash: most of them differ, and one task could not
hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm import sketch
from podium.llm.windows import WORD, window_hashes, word_hashes
from podium.session import stored

WINDOW_WORDS = 35
# Rows of candidate windows that one task groups.
GROUP_ROWS = 200_000
# One text in so many is sampled for common anchors: those it shows so many times.
SAMPLED = 64
COMMON = 16

_KEY = ["key_1", "key_2"]


def _keyed(docs: DataFrame, text_col: str) -> DataFrame:
    """Texts with a 128-bit key. Equal texts have equal windows, so a text is all the identity needed."""
    return docs.select(F.xxhash64(text_col).alias("key_1"), F.xxhash64(F.lit(1), F.col(text_col)).alias("key_2"),
                       F.col(text_col).alias("_text"))


def anchors(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``size`` word hashes: the position and hash of its anchor."""
    inner = (size + 1) // 2
    grams = window_hashes(words, inner)
    reach = size - inner + 1
    if len(words) < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    views = np.lib.stride_tricks.sliding_window_view(grams, reach)
    at = np.arange(len(views)) + views.argmin(axis=1)
    return at, grams[at]


def _runs(*columns: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Start of each stretch in which ``at`` rises by one and all ``columns`` stay the same, and the end."""
    if not len(at):
        return np.zeros(1, np.int64)
    new = at[1:] != at[:-1] + 1
    for column in columns:
        new |= column[1:] != column[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(at)]])


def _occurring_again(anchor: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows' (anchor, window) pairs occur in another row, and which rows are the first of their pair."""
    order = np.lexsort((window, anchor))
    a, w = anchor[order], window[order]
    same = (a[1:] == a[:-1]) & (w[1:] == w[:-1])
    again, first = np.zeros(len(order), bool), np.ones(len(order), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    first[order[1:][same]] = False
    return again, first


def _common_anchors(texts: DataFrame, anchors_of) -> np.ndarray:
    """Sorted hashes of the anchors that a sample of the texts shows ``COMMON`` times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(anchors_of(batch).view(np.int64))], ["anchor"])

    counts = (texts.where(F.pmod("key_1", F.lit(SAMPLED)) == 0).select("_text").mapInArrow(run, "anchor long")
              .groupBy("anchor").count().where(F.col("count") >= COMMON))
    return np.sort(np.array([row.anchor for row in counts.select("anchor").collect()], np.int64).view(np.uint64))


def _candidates(texts: DataFrame, window_words: int) -> tuple[DataFrame, Broadcast]:
    """Rows of windows that may be repeated, with the group in which equal windows meet, and the broadcast they need."""
    def anchors_of(batch: pa.RecordBatch) -> np.ndarray:
        found = []
        for text in batch.column(0):
            at, hashes = anchors(word_hashes(WORD.findall(text.as_py())), window_words)
            found.append(hashes[np.flatnonzero(np.diff(at, prepend=-1))])
        return np.concatenate(found) if found else np.empty(0, np.uint64)

    repeated, n_anchors = sketch.count_hashes(texts, anchors_of, ["_text"])
    shared = texts.sparkSession.sparkContext.broadcast((repeated, _common_anchors(texts, anchors_of)))
    groups = max(1, -(-n_anchors // GROUP_ROWS))
    columns = ["group", *_KEY, "anchor", "start", "n", "known", "windows"]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows that may be repeated, in runs that share an anchor.

        Each batch first settles what repeats within itself (``known``) and
        sends such a window on once, so that no passage, however common, sends
        more than one row per batch.
        """
        repeated, common = shared.value
        for batch in batches:
            parts = []
            for i, text in enumerate(batch.column(2)):
                words = word_hashes(WORD.findall(text.as_py()))
                _, anchor = anchors(words, window_words)
                at = np.flatnonzero(repeated(anchor))
                if len(at):
                    parts.append((np.full(len(at), i), at, anchor[at], window_hashes(words, window_words, 1)[at]))
            if not parts:
                continue
            doc, at, anchor, window = map(np.concatenate, zip(*parts))
            again, first = _occurring_again(anchor, window)
            keys = [batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)]

            def rows(chosen: np.ndarray, known: np.ndarray, send: bool) -> pa.RecordBatch:
                d, a, c, w, k = doc[chosen], at[chosen], anchor[chosen], window[chosen], known[chosen]
                by = np.where(np.isin(c, common), w, c) if send else keys[0][d].view(np.uint64)
                cuts = _runs(d, c, k, by, at=a) if send else _runs(d, at=a)
                begin, size = cuts[:-1], np.diff(cuts)
                group = by[begin] % np.uint64(groups)
                windows = [w[x:x + n].tobytes() for x, n in zip(begin, size)] if send else [b""] * len(begin)
                return pa.RecordBatch.from_arrays(
                    [pa.array(group.astype(np.int32)), *(pa.array(key[d[begin]]) for key in keys), pa.array(c[begin].view(np.int64)),
                     pa.array(a[begin].astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(k[begin]),
                     pa.array(windows, pa.binary())], columns)

            yield rows(again, again, send=False)
            yield rows(first, again, send=True)

    return texts.mapInArrow(candidates, "group int, key_1 long, key_2 long, anchor long, start int, n int, "
                                        "known boolean, windows binary"), shared


def repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS, text_col: str = "text") -> DataFrame:
    """Words to remove by text: key_1, key_2, and spans, a list of the first and last-plus-one word of each."""
    def group(part: pd.DataFrame) -> pd.DataFrame:
        sent = part["windows"].str.len() > 0
        settled, part = part.loc[~sent, [*_KEY, "start", "n"]], part[sent]
        size = part["n"].to_numpy()
        row = np.repeat(np.arange(len(part)), size)
        step = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        again, _ = _occurring_again(part["anchor"].to_numpy()[row], np.frombuffer(b"".join(part["windows"]), np.uint64))
        new = again & ~part["known"].to_numpy()[row]
        row, at = row[new], part["start"].to_numpy()[row[new]] + step[new]
        cuts = _runs(row, at=at)
        found = part[_KEY].iloc[row[cuts[:-1]]]
        return pd.concat([settled, found.assign(start=at[cuts[:-1]], n=np.diff(cuts))]).drop_duplicates()

    candidates, shared = _candidates(_keyed(docs, text_col).where(F.col("_text").isNotNull()), window_words)
    spans = candidates.groupBy("group").applyInPandas(group, "key_1 long, key_2 long, start int, n int")
    span = F.array("start", F.col("start") + F.col("n") + F.lit(window_words - 1))
    found = stored(spans.distinct().groupBy(*_KEY).agg(F.flatten(F.collect_list(span)).alias("spans")), "spans")
    shared.destroy()
    return found


def cut(text: str | None, spans: np.ndarray | None) -> tuple[int, int, str | None]:
    """Number of words, number removed, and the text without them.

    White space after a removed word goes with it; all else stays as it was.
    """
    if spans is None or text is None:
        return len(WORD.findall(text or "")), 0, text
    starts = [m.start() for m in WORD.finditer(text)]
    marks = np.zeros(len(starts) + 1, np.int64)
    np.add.at(marks, spans[::2], 1)
    np.add.at(marks, spans[1::2], -1)
    removed = np.cumsum(marks)[:-1] > 0
    edges = np.flatnonzero(np.diff(removed, prepend=False, append=False))
    kept, at = [], 0
    for begin, end in zip(edges[::2], edges[1::2]):
        kept.append(text[at:starts[begin]])
        at = starts[end] if end < len(starts) else len(text)
    return len(starts), int(removed.sum()), "".join(kept) + text[at:]


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS, text_col: str = "text",
                   counts: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text_col``, all other columns as they were.

    ``counts`` names two further columns, for a text's words before and for the
    words removed; columns of those names are replaced. A null text stays null
    and repeats nothing. Both of two repeated rows lose their common windows.
    """
    spans = repeated_spans(docs, window_words, text_col)
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(text_col).alias("key_1"),
                        F.xxhash64(F.lit(1), F.col(text_col)).alias("key_2"))

    @F.pandas_udf("n_words long, n_removed long, text string")
    def apply(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(t, s) for t, s in zip(texts, spans)], columns=["n_words", "n_removed", "text"])

    done = keyed.join(spans, _KEY, "left").select("doc", apply(F.col("doc")[text_col], "spans").alias("cut"))
    new = {text_col: F.col("cut.text")}
    if counts:
        new |= {counts[0]: F.col("cut.n_words"), counts[1]: F.col("cut.n_removed")}
    return done.select(*[new.pop(c, F.col("doc")[c]).alias(c) for c in docs.columns], *[v.alias(c) for c, v in new.items()])


def removal_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, n_words, n_removed and kept_sha256 of every row; the digest is of the kept words joined by one space."""
    words = F.btrim(F.regexp_replace(F.coalesce(text_col, F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return (remove_repeats(docs.select(id_col, text_col), text_col=text_col, counts=("n_words", "n_removed"))
            .select(id_col, "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")))

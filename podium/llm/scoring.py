"""Scoring texts by how likely a language model finds them, and by their words' frequencies.

The model (``podium.llm.attention``) reads subwords: the tokens of a public
vocabulary's first ranks. Its base rates are the counts of all training texts.
From there every task learns on its own part of them, and the mean of what all
have learnt is where the next round starts. Texts are scored in windows that
overlap, so that each token is scored once, with some before it as context.

The frequencies of common words fit into every task, since few words can have a
large share of all. The others are counted and looked up by joins.
"""

from __future__ import annotations

import base64
import functools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm import attention
from podium.llm.encoding import SPLIT_PATTERN
from podium.session import stored

# The last id ends a text; the others are the vocabulary's first tokens.
END = attention.IDS - 1
# Tokens at the start of a window that only lend context.
CONTEXT = 8
# Windows scored at once, or learnt from in one step; with more, NumPy spreads the
# small products over threads, which takes twice the CPU time and saves none.
BATCH_WINDOWS = 32
RATE = 0.01
ROUNDS = 3
# Parts in which weights are merged, each by another task.
SLICES = 16
# No more words than this can each have more than one in so many of all tokens.
COMMON_WORDS = 400_000
# Words kept with their subwords, or counted before they are passed on, per task.
MEMO_WORDS = 300_000
PIECE = 32

_LOWER = bytes(range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """What white space of ASCII separates, with A-Z in lower case."""
    return text.translate(_LOWER).split() if text else []


class Subwords(dict):
    """Maps a word to the ids of its subwords, as little-endian 16-bit integers."""

    def __init__(self, rank_file: str):
        super().__init__()
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if int(rank) < END}
        self.encoding = tiktoken.Encoding("first-ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        # Merging takes longer the longer a word is, so it goes in pieces.
        text = " " + word.decode()
        ids = [i for at in range(0, len(text), PIECE) for i in self.encoding.encode_ordinary(text[at:at + PIECE])]
        found = np.array(ids, "<u2").tobytes()
        if len(word) <= PIECE:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = found
        return found


@functools.lru_cache(maxsize=1)
def _subwords(rank_file: str) -> Subwords:
    return Subwords(rank_file)


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``word`` and ``n`` over all texts; the empty word is the end of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        passed = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            counts[b""] += batch.num_rows
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > MEMO_WORDS:
                    yield passed()
                    counts.clear()
        yield passed()

    return (docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _read(docs: DataFrame, common: dict[bytes, float], rank_file: str, id_col: str, text_col: str) -> DataFrame:
    """Per row its subwords, the sums over its common words, and its other words to look up."""
    shared = docs.sparkSession.sparkContext.broadcast(common)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, logs, end = _subwords(rank_file), shared.value, np.array([END], "<u2").tobytes()
        for batch in batches:
            rows, ids, names, counts, ends = [], [], [], [], [0]
            for text in batch.column(3):
                words = words_of(text.as_py())
                ids.append(b"".join(map(subwords.__getitem__, words)) + end)
                known, total = 0, 0.0
                for word, n in [*Counter(words).items(), (b"", 1)]:
                    if word in logs:
                        known += n
                        total += n * logs[word]
                    else:
                        names.append(word)
                        counts.append(n)
                ends.append(len(names))
                rows.append((len(words) + 1, known, total))
            sizes, known, totals = zip(*rows) if rows else ((),) * 3
            rare = pa.StructArray.from_arrays([pa.array(names, pa.binary()), pa.array(counts, pa.int64())], ["word", "times"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(totals, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare), pa.array(ids, pa.binary())],
                ["doc", "id", "held_out", "n_tokens", "known", "total", "rare", "ids"])

    rows = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("id"), "held_out",
                       F.col(text_col).cast("binary").alias("text"))
    return stored(rows.mapInArrow(run, f"doc long, id {kind}, held_out boolean, n_tokens long, known long, total double, "
                                       "rare array<struct<word:binary,times:long>>, ids binary"), "subwords")


def _merged(parts: DataFrame) -> np.ndarray | None:
    """The mean of the vectors that tasks give in slices (``slice``, ``value``), weighted by ``n``; None without any."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, weight = 0.0, 0
        for part in batches:
            for value, n in zip(part["value"], part["n"]):
                total = total + np.frombuffer(value) * n
                weight += n
        yield pd.DataFrame({"slice": part["slice"].iloc[:1], "value": [(total / weight).tobytes()], "n": [weight]})

    found = parts.groupBy("slice").applyInPandas(run, "slice int, value binary, n long").orderBy("slice").collect()
    return np.concatenate([np.frombuffer(row.value) for row in found]) if found else None


def _sliced(vector: np.ndarray, n: int) -> pa.RecordBatch:
    """What ``_merged`` takes."""
    parts = [part.astype(float).tobytes() for part in np.array_split(vector, SLICES)]
    return pa.RecordBatch.from_arrays(
        [pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary()), pa.array([n] * SLICES, pa.int64())],
        ["slice", "value", "n"])


def with_base_rates(weights: attention.Weights, counts: np.ndarray) -> attention.Weights:
    """``weights`` whose shifts are the log frequencies of each digit after those before it."""
    out = dict(weights)
    for k in range(attention.DIGITS):
        shares = (counts + 0.01).reshape(attention.BASE ** k, attention.BASE, -1).sum(2)
        out[f"shift{k}"] = np.log(shares / shares.sum(1, keepdims=True)).astype(np.float32)
    return out


def train(texts: DataFrame, every: int = 1, rounds: int = ROUNDS) -> attention.Weights:
    """Weights learnt from the ``ids`` of all rows, with steps on all windows, or on one in ``every``."""
    size = attention.WINDOW

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(attention.IDS), 0
        for batch in batches:
            rows += batch.num_rows
            for ids in batch.column(0):
                counts += np.bincount(np.frombuffer(ids.as_py(), "<u2"), minlength=attention.IDS)
        if rows:
            yield _sliced(counts, 1)

    sliced = "slice int, value binary, n long"
    counts = _merged(texts.select("ids").mapInArrow(count, sliced))
    weights = attention.new_weights()
    if counts is None:
        return weights
    weights = with_base_rates(weights, counts)

    for turn in range(rounds):
        def learn(batches: Iterator[pa.RecordBatch], weights: attention.Weights = weights) -> Iterator[pa.RecordBatch]:
            learner, windows = attention.Learner(weights, RATE), []
            at = left = seen = 0

            def step() -> None:
                block = np.concatenate(windows).astype(np.int64)
                learner.learn(block[:, :-1], block[:, 1:])
                windows.clear()

            for batch in batches:
                ids = np.frombuffer(b"".join([np.array([END], "<u2").tobytes(), *batch.column(0).to_pylist()]), "<u2")
                # The batch is one row of texts; what does not fill a window is filled up with ends.
                ids = np.pad(ids, (0, -(len(ids) - 1) % size), constant_values=END)
                found = np.lib.stride_tricks.sliding_window_view(ids, size + 1)[::size]
                mine = (np.arange(at, at + len(found)) % (every * rounds)) // every == turn
                mine &= np.arange(at, at + len(found)) % every == 0
                at += len(found)
                found = found[mine]
                for k in range(0, len(found), BATCH_WINDOWS):
                    windows.append(found[k:k + BATCH_WINDOWS])
                    left += len(windows[-1])
                    if left >= BATCH_WINDOWS:
                        seen, left = seen + left, 0
                        step()
            if windows:
                seen += left
                step()
            if seen:
                yield _sliced(np.concatenate([w.ravel() for w in learner.weights.values()]), seen)

        vector = _merged(texts.select("ids").mapInArrow(learn, sliced))
        if vector is not None:
            cuts = np.cumsum([w.size for w in weights.values()])[:-1]
            weights = {name: part.astype(np.float32).reshape(old.shape)
                       for (name, old), part in zip(weights.items(), np.split(vector, cuts))}
    return weights


def log_probabilities(weights: attention.Weights, texts: list[np.ndarray]) -> np.ndarray:
    """The natural log of each text's probability, given its ids (at least one)."""
    fresh = attention.WINDOW - CONTEXT
    sizes = np.array([-(-len(ids) // fresh) for ids in texts], np.int64)
    wanted = np.full((sizes.sum(), fresh), END, np.int64)
    inputs = np.empty((sizes.sum(), attention.WINDOW), np.int64)
    real = np.zeros(wanted.shape, bool)
    at = 0
    for ids, n in zip(texts, sizes.tolist()):
        wanted[at:at + n].reshape(-1)[:len(ids)] = ids
        real[at:at + n].reshape(-1)[:len(ids)] = True
        before = np.concatenate([np.full(CONTEXT + 1, END, np.int64), wanted[at:at + n].reshape(-1)[:-1]])
        inputs[at:at + n] = np.lib.stride_tricks.sliding_window_view(before, attention.WINDOW)[::fresh]
        at += n
    scores = np.concatenate([attention.forward(weights, inputs[k:k + BATCH_WINDOWS], wanted[k:k + BATCH_WINDOWS], CONTEXT)[0]
                             .reshape(-1, fresh) for k in range(0, len(inputs), BATCH_WINDOWS)])
    by_window = np.where(real, scores, 0).sum(1, dtype=float)
    return np.add.reduceat(by_window, np.concatenate([[0], np.cumsum(sizes)[:-1]]))


def score_texts(docs: DataFrame, rank_file: str, held_out: Column | None = None, id_col: str = "doc_id",
                text_col: str = "text", learn_every: int = 1) -> DataFrame:
    """How likely each text is, by a model and by word frequencies learnt from the rows that are not ``held_out``.

    Per row ``id_col``, held_out, n_tokens (words and one end), n_known (those in
    the training texts), train_tokens (all of these), base_score (sum of the log10
    frequencies, with half a token added for each word) and score, the model's
    log10 probability of the text. By default a fifth of the rows is held out, as
    a hash of the id decides. A null text is empty: an end alone. Repeated rows
    count each time; a null id hashes as an empty one.
    """
    if held_out is None:
        held_out = F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 1
    docs = docs.select(F.col(id_col), F.col(text_col), held_out.alias("held_out"))
    counts = stored(word_counts(docs.where("not held_out"), text_col), "word-counts")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = F.col("n") * COMMON_WORDS > n
    # At most COMMON_WORDS rows.
    few = counts.where(common).toPandas()
    logs = dict(zip(map(bytes, few["word"]), np.log10(few["n"].to_numpy(float) + 0.5).tolist()))
    texts = _read(docs, logs, rank_file, id_col, text_col)

    rare = (texts.select("doc", F.explode("rare").alias("r")).select("doc", "r.*")
            .join(counts.where(~common), "word", "left")
            .groupBy("doc").agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
                                F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more")))
    weights = train(texts.where("not held_out"), learn_every)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                found = log_probabilities(weights, [np.frombuffer(ids.as_py(), "<u2") for ids in part.column(6)])
                yield pa.RecordBatch.from_arrays([*part.columns[:6], pa.array(found / math.log(10))],
                                                 [*part.schema.names[:6], "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = texts.select("doc", "id", "held_out", "n_tokens", "known", "total", "ids").mapInArrow(
        score, f"doc long, id {kind}, held_out boolean, n_tokens long, known long, total double, score double")
    return scored.join(rare, "doc", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("total") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * math.log10(n + 0.5 * (v + 1))).alias("base_score"),
        "score")

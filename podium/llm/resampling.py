"""Importance resampling: drawing the documents that look most like a target collection.

Words and runs of words are hashed into a fixed number of buckets. How much more
frequent a bucket is in the target than in the corpus is its gain, and the mean
gain of a document's runs is its weight. Adding random noise of the right form
(Gumbel) to the weights and taking the highest sums draws documents without
replacement in proportion to their weights. The noise comes from a hash of the
id, so the same documents are drawn again.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.terms import terms
from podium.session import stored


def run_hashes(words: list[bytes], longest: int = 1) -> Iterator[int]:
    """crc32 of every run of 1 to ``longest`` words joined by a space; a run goes on from the hash of the one before it."""
    hashes = list(map(crc32, words))
    found = [hashes]
    for more in range(1, longest):
        hashes = [crc32(b" " + word, seed) for word, seed in zip(words[more:], hashes)]
        found.append(hashes)
    return chain.from_iterable(found)


def bucket_counts(docs: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket; every task sends one count for each bucket at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            seen: Counter = Counter()
            for text in batch.column(0):
                seen.update(run_hashes(terms(text.as_py()), longest))
            np.add.at(totals, np.fromiter(seen.keys(), np.int64, len(seen)) % buckets,
                      np.fromiter(seen.values(), np.int64, len(seen)))
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array(totals[filled])], ["bucket", "n"])

    found = (docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # one row for each bucket at most
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share of the target over its share of the corpus, rounded down."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, n_words, n_features (runs) and weight, the mean gain of the runs rounded down, of every row."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column(1)):
                words = terms(text.as_py())
                hashes = np.fromiter(run_hashes(words, longest), np.int64)
                total = int(gain[hashes % len(gain)].sum())
                rows[:, i] = len(words), len(hashes), total // len(hashes) if len(hashes) else 0
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows)],
                                             [id_col, "n_words", "n_features", "weight"])

    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(
        run, f"`{id_col}` {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             min_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, n_features, weight, score and rank for every row; rank is null where a row is not drawn.

    Of the rows with at least ``min_words`` words, ``percent`` percent are drawn,
    rounded down: those with the highest scores, and of equal scores the smaller
    ids. ``target`` has its texts in ``text_col``. A null text has no words and
    weighs 0. Repeated rows are drawn each on their own; a null id draws its
    noise as an empty one and comes last of equal scores.
    """
    gain = gains(bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, text_col, buckets, longest))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 2.0 ** 32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    rows = stored(weigh(docs, gain, longest, id_col, text_col).withColumn("score", F.col("weight") + noise), "weighed")

    # Scores are whole numbers within the few ten thousand values that logs of
    # counts and of 32 random bits can take, so their counts are a small table.
    fits = rows.where(F.col("n_words") >= min_words)
    by_score = fits.groupBy("score").agg(F.count("*").alias("n"))
    drawn = percent * (by_score.agg(F.sum("n")).first()[0] or 0) // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = (by_score.withColumn("before", F.coalesce(F.sum("n").over(higher), F.lit(0)))
              .where(F.col("before") < drawn).select("score", "before"))
    least = starts.agg(F.min("score")).first()[0]

    out = [id_col, "n_features", "weight", "score"]
    chosen = F.lit(False) if least is None else (F.col("n_words") >= min_words) & (F.col("score") >= least)
    nth = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last(id_col)))
    placed = rows.where(chosen).join(F.broadcast(starts), "score").select(*out, (F.col("before") + nth).alias("rank"))
    return (placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(rows.where(~chosen).select(*out, F.lit(None).cast("long").alias("rank"))))

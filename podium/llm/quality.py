"""Quality rules: statistics of a text's words and lines, fixed limits, and an isolation forest on the rest.

The limits catch what is plainly no prose. An isolation forest judges what
passes them: random splits of the statistics of known good texts isolate an
unusual text after few steps, so a short mean path marks an anomaly. How short
is too short is read off labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STOPS = b".,;:!?"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The forest is fitted and calibrated on at most this many labelled texts of
# each label, taken in an order that a hash of the id decides.
SAMPLE_TEXTS = 5_000
TREES = 100
TREE_ROWS = 256
# Share of the good labelled texts that the limit on path lengths may cost.
MAX_GOOD_LOSS = 0.001

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_stops"]


def statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in ``STATISTICS``; a null text has no words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` words inside a run of three words that occurs again.
    """
    text = text or ""
    raw = text.encode()
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    count = lambda letters: len(raw) - len(raw.translate(None, letters))
    return (len(words), len(text) - count(SPACES), count(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), count(CAPITALS), count(STOPS))


def repeated_words(words: list[str], size: int = 3) -> int:
    """Number of words covered by windows of ``size`` words that occur twice or more."""
    windows = list(zip(*(words[k:] for k in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if found[window] > 1:
            covered += at + size - max(at, end)
            end = at + size
    return covered


def rates(counts: np.ndarray) -> np.ndarray:
    """What the forest splits on: shares that do not depend on a text's length."""
    words, chars, symbols, *_, capitals, stops = counts.astype(float).T
    words, chars = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack([chars / words, symbols / words, capitals / chars, stops / words])


def passes_limits(counts: np.ndarray) -> np.ndarray:
    """Whether texts have enough words and few enough repeated ones."""
    return (counts[:, 0] >= MIN_WORDS) & (100 * counts[:, 4] <= MAX_REPEAT_PERCENT * counts[:, 0])


def mean_depth(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search among ``n`` rows, what a leaf of ``n`` rows still hides."""
    n = np.asarray(n, float)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), 0.0)


@dataclass
class IsolationForest:
    """Trees of random splits: per node its column (-1: leaf), split value or path length, and first child."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    min_path: float = 0.0  # texts with a shorter path are anomalies

    @classmethod
    def fit(cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = TREES,
            tree_rows: int = TREE_ROWS, seed: int = 7) -> IsolationForest:
        """Grow every tree on its own random ``tree_rows`` of ``rows``.

        Splits are drawn between ``low`` and ``high``, which may reach beyond
        ``rows``: values that no row has are then cut off early.
        """
        rng = np.random.default_rng(seed)
        deepest = 2 * int(np.ceil(np.log2(max(2, min(tree_rows, len(rows))))))

        def grow() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            nodes = [(-1, 0.0, 0)]
            todo = [(0, rows[rng.permutation(len(rows))[:tree_rows]], low, high, 0)]
            while todo:
                at, part, least, most, depth = todo.pop()
                wide = np.flatnonzero(most > least)
                if depth >= deepest or len(part) <= 1 or len(wide) == 0:
                    nodes[at] = (-1, depth + float(mean_depth(len(part))), 0)
                    continue
                column = rng.choice(wide)
                value = rng.uniform(least[column], most[column])
                nodes[at] = (column, value, len(nodes))
                below, left, right = part[:, column] < value, most.copy(), least.copy()
                left[column] = right[column] = value
                todo += [(len(nodes), part[below], least, left, depth + 1),
                         (len(nodes) + 1, part[~below], right, most, depth + 1)]
                nodes += [(-1, 0.0, 0), (-1, 0.0, 0)]
            columns, values, children = zip(*nodes)
            return np.array(columns), np.array(values), np.array(children)

        return cls([grow() for _ in range(trees)])

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean steps that isolate each row; few steps mean an unusual row."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for columns, values, children in self.trees:
            at = np.zeros(len(rows), int)
            while (inner := columns[at] >= 0).any():
                now = at[inner]
                at[inner] = children[now] + (rows[every[inner], columns[now]] >= values[now])
            total += values[at]
        return total / max(1, len(self.trees))

    def calibrate(self, good: np.ndarray, poor: np.ndarray, max_good_loss: float = MAX_GOOD_LOSS) -> None:
        """Set the shortest path of a normal text.

        It may cost ``max_good_loss`` of the good rows; within that, it lies
        halfway between the longest path of a poor row and the next good one.
        Without poor rows below, it is where that loss is reached.
        """
        paths = np.sort(self.path_lengths(good))
        self.min_path = paths[int(max_good_loss * len(paths))]
        below = self.path_lengths(poor)
        below = below[below < self.min_path]
        if len(below):
            self.min_path = (below.max() + paths[paths > below.max()][0]) / 2


def fit_forest(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               label_col: str = "quality", sample_texts: int = SAMPLE_TEXTS) -> IsolationForest | None:
    """A forest of the labelled good texts (label 1), calibrated with the poor ones (label 0).

    Takes at most ``sample_texts`` labels of each kind. Gives None, so that the
    limits decide alone, if no good text passes them.
    """
    of = lambda label: (labels.where((F.col(label_col) == label) & F.col(id_col).isNotNull())
                        .select(id_col, F.lit(label).alias("_good")).orderBy(F.xxhash64(id_col), id_col)
                        .limit(sample_texts))
    chosen = F.broadcast(of(1).unionByName(of(0)))  # two integers for each of at most 2 * sample_texts rows
    rows = (docs.select(id_col, F.col(text_col).alias("_text")).join(chosen, id_col)
            .select("_good", verdict(F.col("_text"), None).alias("c")).select("_good", "c.*")
            .limit(4 * sample_texts).toPandas())
    counts = rows[STATISTICS].to_numpy(np.int64).reshape(-1, len(STATISTICS))
    fine, good = passes_limits(counts), rows["_good"].to_numpy() == 1
    if not (fine & good).any():
        return None
    shares = rates(counts[fine])
    forest = IsolationForest.fit(shares[good[fine]], shares.min(0), shares.max(0))
    forest.calibrate(shares[good[fine]], shares[~good[fine]])
    return forest


def verdict(text: Column, forest: IsolationForest | None) -> Column:
    """A struct of the statistics, base_failed (a limit is missed), path_length and kept."""
    fields = ", ".join(f"{name} long" for name in STATISTICS)

    @F.pandas_udf(f"{fields}, base_failed boolean, path_length double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([statistics(t) for t in texts], columns=STATISTICS, dtype="int64")
        counts = out.to_numpy().reshape(-1, len(STATISTICS))
        paths = forest.path_lengths(rates(counts)) if forest else np.full(len(out), np.nan)
        failed = ~passes_limits(counts)
        return out.assign(base_failed=failed, path_length=paths,
                          kept=~failed & ~(paths < (forest.min_path if forest else 0.0)))

    return judge(text)


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the fields of ``verdict`` for every row; a null text has no words and fails."""
    forest = fit_forest(docs, labels, id_col, text_col)
    return docs.select(id_col, verdict(F.col(text_col), forest).alias("_v")).select(id_col, "_v.*")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    forest = fit_forest(docs, labels, id_col, text_col)
    return docs.where(verdict(F.col(text_col), forest)["kept"])

"""Rows whose measures are unusual together, by robust distances."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 100
# Median and 99.99 % point of a squared distance in three dimensions (chi-squared).
MEDIAN = 2.366
UNUSUAL = 21.1


def robust_distances(points: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS, median: float = MEDIAN) -> np.ndarray | None:
    """Squared Mahalanobis distance of each point from the half of all that lies closest together.

    A point stands for ``counts`` rows. The core is all rows at first, then the
    nearer half of them, until it stays the same. None if the core does not vary
    in every direction.
    """
    half = -(-counts.sum() // 2)
    spread = points.std(0)
    if not spread.all():
        return None
    points = (points - points.mean(0)) / spread
    core = np.ones(len(points), bool)
    for _ in range(rounds):
        weights = counts * core
        away = points - weights @ points / weights.sum()
        covariance = (away * weights[:, None]).T @ away / weights.sum()
        if np.linalg.eigvalsh(covariance)[0] < 1e-12:
            return None
        distances = (away @ np.linalg.inv(covariance) * away).sum(1)
        order = np.argsort(distances)
        middle = distances[order[np.searchsorted(np.cumsum(counts[order]), half)]]
        # A hair more, so that equally far points stay together.
        nearer = distances <= middle * (1 + 1e-12)
        if (nearer == core).all():
            break
        core = nearer
    return distances / middle * median


def unusual_rows(rows: DataFrame, keys: list[str], measures: list[str], least: int = 50, limit: float = UNUSUAL) -> DataFrame:
    """The ``rows`` whose ``measures`` lie farther than ``limit`` from their group's core, with their ``distance``.

    Groups of fewer than ``least`` rows are left out. Rows with equal measures are
    one point, so a group's points are as few as the values its measures take,
    however many rows it has.
    """
    points = rows.groupBy(*keys, *measures).agg(F.count("*").alias("n"))
    large = points.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(*keys)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.drop("n").schema)

    def far(group: pd.DataFrame) -> pd.DataFrame:
        distances = robust_distances(group[measures].to_numpy(float), group["n"].to_numpy())
        group = group.drop(columns="n")
        return (group.iloc[:0].assign(distance=0.0) if distances is None
                else group.assign(distance=distances)[distances > limit])

    found = points.join(large, keys, "left_semi").groupBy(*keys).applyInPandas(far, f"{fields}, distance double")
    return rows.join(found, [*keys, *measures]).select(*rows.columns, "distance")

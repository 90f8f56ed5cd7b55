"""Strengths of competitors from who beat whom."""

from __future__ import annotations

import numpy as np


def strengths(wins: np.ndarray, rounds: int = 100, settled: float = 1e-10) -> np.ndarray:
    """The most likely strength of each competitor, given how often each (row) beat each other one (column).

    i beats j with chance s(i) / (s(i) + s(j)). One win and one loss of each
    against an opponent of strength 1 keep every strength finite. Newton's
    method on the logs finds the one maximum there is; a step that overshoots is
    halved.
    """
    games = wins + wins.T
    won = wins.sum(1) + 1.0

    def likelihood(log: np.ndarray) -> float:
        return won @ log - (games * np.logaddexp(log[:, None], log)).sum() / 2 - 2 * np.logaddexp(log, 0).sum()

    log = np.zeros(len(wins))
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(log - log[:, None]))
        own = 1 / (1 + np.exp(-log))
        slope = won - (games * chance).sum(1) - 2 * own
        curve = games * chance * (1 - chance)
        step = np.linalg.solve(np.diag(curve.sum(1) + 2 * own * (1 - own)) - curve, slope)
        while likelihood(log + step) < likelihood(log) - 1e-9 * abs(likelihood(log)):
            step /= 2
        log += step
        if np.abs(step).max(initial=0) < settled:
            break
    return np.exp(log)

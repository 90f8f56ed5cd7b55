"""Hashes of words and of windows of consecutive words."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

WORD = re.compile(r"[^\x20\x09-\x0D]+")

_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so that each has an inverse modulo 2**64
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)


def _powers_of(factor: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of ``factor`` and of its inverse, modulo 2**64."""
    if factor not in _powers or len(_powers[factor][0]) < n:
        steps = np.ones(max(n, 1 << 14), np.uint64), np.ones(max(n, 1 << 14), np.uint64)
        for powers, base in zip(steps, (factor, pow(factor, -1, 1 << 64))):
            powers[1:] = np.uint64(base)
            np.multiply.accumulate(powers, out=powers)
        _powers[factor] = steps
    return _powers[factor]


def window_hashes(hashes: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """A 64-bit hash of every window of ``size`` consecutive hashes, in order; ``which`` (0 or 1) picks the function."""
    n = len(hashes)
    if n < size:
        return np.empty(0, np.uint64)
    powers, inverse = _powers_of(_FACTORS[which], n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers[:n], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * inverse[:n - size + 1])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))

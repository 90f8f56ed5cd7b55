"""A small causal language model with one layer of self-attention, in NumPy.

It reads windows of token ids. Every position attends to itself and those
before it in its window. The next id is predicted digit by digit, each given
those before it, so that 3 * 16 numbers instead of 4,096 are normalised for
each position.
"""

from __future__ import annotations

import numpy as np

DIGITS, BASE = 3, 16
IDS = BASE ** DIGITS
WIDTH = 16
HIDDEN = 32
WINDOW = 32
# Logits end here, far from what float32 can take the exponential of.
HIGHEST = np.float32(60)

Weights = dict[str, np.ndarray]


def new_weights(seed: int = 1) -> Weights:
    """Random weights; digit k has a ``gate`` and a ``shift`` for each value of the digits before it."""
    rng = np.random.default_rng(seed)
    normal = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
    out = {"token": normal(0.3, IDS, WIDTH), "place": normal(0.1, WINDOW, WIDTH), "qkv": normal(0.25, WIDTH, 3 * WIDTH),
           "own": normal(0.25, WIDTH, HIDDEN), "seen": normal(0.25, WIDTH, HIDDEN), "base": normal(0, 1, HIDDEN)}
    for k in range(DIGITS):
        out |= {f"digit{k}": normal(0.2, HIDDEN, BASE), f"shift{k}": normal(0, BASE ** k, BASE),
                f"gate{k}": normal(0.1, BASE ** k, HIDDEN) + np.float32(1)}
    return out


def forward(w: Weights, ids: np.ndarray, wanted: np.ndarray, first: int = 0) -> tuple[np.ndarray, tuple]:
    """Log probabilities of ``wanted``, the next id at each position from ``first`` on; and what ``backward`` needs.

    ``ids`` has a window in each row; positions before ``first`` are context only.
    """
    n, size = ids.shape
    x = w["token"].take(ids.ravel(), 0).reshape(n, size, WIDTH)
    x += w["place"][:size]
    qkv = (x.reshape(-1, WIDTH) @ w["qkv"]).reshape(n, size, 3 * WIDTH)
    q, k, v = (np.ascontiguousarray(qkv[..., i:i + WIDTH]) for i in range(0, 3 * WIDTH, WIDTH))
    q = np.ascontiguousarray(q[:, first:]) * np.float32(WIDTH ** -0.5)
    look = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
    np.minimum(look, HIGHEST, out=look)
    np.exp(look, out=look)
    look *= np.tri(size, dtype=np.float32)[first:]
    mix = look @ np.concatenate([v, np.ones((n, size, 1), np.float32)], 2)
    total = mix[..., WIDTH:]
    seen = (mix[..., :WIDTH] / total).reshape(-1, WIDTH)
    own = np.ascontiguousarray(x[:, first:]).reshape(-1, WIDTH)
    hidden = own @ w["own"]
    hidden += seen @ w["seen"]
    hidden += w["base"]
    np.maximum(hidden, 0, out=hidden)

    wanted, rows = wanted.ravel(), np.arange(wanted.size)
    score, digits = np.zeros(len(wanted), np.float32), []
    for i in range(DIGITS):
        before, digit = np.divmod(wanted // BASE ** (DIGITS - 1 - i), BASE)
        gate = w[f"gate{i}"].take(before, 0)
        gated = hidden * gate
        logits = gated @ w[f"digit{i}"]
        logits += w[f"shift{i}"].take(before, 0)
        np.minimum(logits, HIGHEST, out=logits)
        score += logits[rows, digit]
        np.exp(logits, out=logits)
        sums = logits @ np.ones((BASE, 1), np.float32)
        score -= np.log(sums[:, 0])
        digits.append((before, digit, gate, gated, logits, sums))
    return score, (ids, x, q, k, v, look, total, seen, own, hidden, digits)


def _summed(rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Rows added up by the place ``at`` says, of ``n`` places."""
    if n == 1:
        return rows.sum(0, keepdims=True)
    order = np.argsort(at, kind="stable")
    at = at[order]
    starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    out = np.zeros((n, rows.shape[1]), np.float32)
    out[at[starts]] = np.add.reduceat(rows.take(order, 0), starts)
    return out


def backward(w: Weights, kept: tuple) -> Weights:
    """Gradients of the mean negative log probability, for a ``forward`` over all positions."""
    ids, x, q, k, v, look, total, seen, own, hidden, digits = kept
    (n, size), count = ids.shape, np.float32(ids.size)
    out, d_hidden = {}, np.zeros_like(hidden)
    for i, (before, digit, gate, gated, slope, sums) in enumerate(digits):
        slope /= sums * count
        slope[np.arange(len(digit)), digit] -= 1 / count
        d_gated = slope @ w[f"digit{i}"].T
        out |= {f"digit{i}": gated.T @ slope, f"shift{i}": _summed(slope, before, BASE ** i),
                f"gate{i}": _summed(d_gated * hidden, before, BASE ** i)}
        d_gated *= gate
        d_hidden += d_gated
    d_hidden *= hidden > 0
    out |= {"own": own.T @ d_hidden, "seen": seen.T @ d_hidden, "base": d_hidden.sum(0, keepdims=True)}
    d_seen = d_hidden @ w["seen"].T
    level = (d_seen * seen).sum(1).reshape(n, size, 1)
    d_seen = d_seen.reshape(n, size, WIDTH)
    look /= total
    d_look = d_seen @ np.ascontiguousarray(v.transpose(0, 2, 1))
    d_look -= level
    d_look *= look
    turned = lambda a: np.ascontiguousarray(a.transpose(0, 2, 1))
    d_qkv = np.concatenate([d_look @ k * np.float32(WIDTH ** -0.5), turned(d_look) @ q, turned(look) @ d_seen], 2)
    d_qkv = d_qkv.reshape(-1, 3 * WIDTH)
    out["qkv"] = x.reshape(-1, WIDTH).T @ d_qkv
    d_x = d_qkv @ w["qkv"].T
    d_x += d_hidden @ w["own"].T
    out["place"] = np.zeros_like(w["place"])
    out["place"][:size] = d_x.reshape(n, size, WIDTH).sum(0)
    out["token"] = _summed(d_x, ids.ravel(), IDS)
    return out


class Learner:
    """Weights that follow the gradients of one batch of windows after another (Adam)."""

    def __init__(self, weights: Weights, rate: float):
        self.weights, self.rate, self.steps = {k: v.copy() for k, v in weights.items()}, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def learn(self, ids: np.ndarray, wanted: np.ndarray) -> float:
        """One step on a batch; returns its mean log probability."""
        scores, kept = forward(self.weights, ids, wanted)
        self.steps += 1
        # The first steps are small, until the means settle.
        rate = np.float32(self.rate * min(1.0, self.steps / 20) / (1 - 0.9 ** self.steps))
        settled = np.float32(1 - 0.99 ** self.steps)
        for name, slope in backward(self.weights, kept).items():
            mean, square = self.mean[name], self.square[name]
            mean += np.float32(0.1) * (slope - mean)
            square += np.float32(0.01) * (slope * slope - square)
            self.weights[name] -= rate * mean / (np.sqrt(square / settled) + np.float32(1e-6))
        return float(scores.mean())

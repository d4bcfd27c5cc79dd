"""A small character convolutional network in numpy: snippet in, logit out."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fieldspark.llm.linear import fit_logistic

LEFT, BODY, RIGHT = 24, 64, 8
LENGTH = LEFT + BODY + RIGHT
WIDTH, FILTERS = 5, 24
_ENDS = ((0, LEFT), (LEFT - 2, LEFT + BODY), (LEFT + BODY - 2, LENGTH - WIDTH + 1))


def windows(left: str, body: str, right: str) -> np.ndarray:
    """Character codes around a candidate: one row for each 64 characters of it,
    the context at fixed places (0: nothing there, 127: not ASCII)."""
    rows = []
    for i in range(0, max(1, len(body)), BODY):
        part = body[i: i + BODY]
        text = left[-LEFT:].rjust(LEFT, "\0") + part.ljust(BODY, "\0") + right[:RIGHT].ljust(RIGHT, "\0")
        rows.append(np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 127))
    return np.stack(rows).astype(np.int64)


@dataclass
class CharCNN:
    """Filters over characters, the strongest answer in each of three regions
    (before, candidate, after), and a linear layer; calibrated to probabilities."""

    filters: np.ndarray  # width x 128 x filters
    bias: np.ndarray
    out: np.ndarray  # regions x filters, then one bias
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0
    learned_from: int = 0  # examples that weights, calibration and threshold come from

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        span = LENGTH - WIDTH + 1
        answer = self.bias + sum(self.filters[k][x[:, k: k + span]] for k in range(WIDTH))
        best = np.stack([answer[:, a:b].argmax(axis=1) + a for a, b in _ENDS], axis=1)
        value = np.take_along_axis(answer[:, None], best[:, :, None], 2)[:, :, 0]
        return np.maximum(value, 0), best

    def logits(self, x: np.ndarray) -> np.ndarray:
        parts = [self.pooled(x[i: i + 2048])[0].reshape(-1, len(self.out) - 1) @ self.out[:-1] + self.out[-1]
                 for i in range(0, len(x), 2048)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(x) + self.shift, -30, 30)))


def fresh(seed: int = 0) -> CharCNN:
    """An untrained network."""
    rng = np.random.default_rng(seed)
    return CharCNN(rng.normal(0, 0.1, (WIDTH, 128, FILTERS)), np.zeros(FILTERS), np.append(rng.normal(0, 0.2, 3 * FILTERS), 0.0))


def flat(net: CharCNN) -> np.ndarray:
    """All weights as one vector."""
    return np.concatenate([net.filters.ravel(), net.bias, net.out])


def from_flat(weights: np.ndarray) -> CharCNN:
    filters, bias, out = np.split(weights, [WIDTH * 128 * FILTERS, (WIDTH * 128 + 1) * FILTERS])
    return CharCNN(filters.reshape(WIDTH, 128, FILTERS), bias, out)


class Trainer:
    """Goes on training a network in place, on one batch of snippets after another."""

    def __init__(self, net: CharCNN, seed: int = 0):
        self.net, self.rng, self.step = net, np.random.default_rng(seed), 0
        self.values = [net.filters, net.bias, net.out]
        self.state = [(np.zeros_like(v), np.zeros_like(v)) for v in self.values]

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int) -> None:
        """Pass over all snippets, more than once if that takes fewer than ``steps`` steps."""
        net, rng, last = self.net, self.rng, self.step + steps
        while self.step < last:
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                bx = x[rows].copy()
                bx[rng.random(len(bx)) < 0.5, :LEFT] = 0  # learn the candidate without its context, too
                value, best = net.pooled(bx)
                answers = value.reshape(len(bx), -1)
                p = 1 / (1 + np.exp(-np.clip(answers @ net.out[:-1] + net.out[-1], -30, 30)))
                error = weight[rows] * (p - y[rows]) / len(bx)
                back = (error[:, None] * net.out[:-1]).reshape(value.shape) * (value > 0)
                d_filters = np.zeros_like(net.filters)
                who, which = np.arange(len(bx))[:, None, None], np.arange(FILTERS)[None, None, :]
                for k in range(WIDTH):
                    np.add.at(d_filters[k], (bx[who, best + k], np.broadcast_to(which, best.shape)), back)
                self.step += 1
                for v, g, (m, s) in zip(self.values, [d_filters, back.sum(axis=(0, 1)), np.append(answers.T @ error, error.sum())], self.state):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= 0.01 * (m / (1 - 0.9 ** self.step)) / (np.sqrt(s / (1 - 0.999 ** self.step)) + 1e-8)


def calibrate(net: CharCNN, logit: np.ndarray, y: np.ndarray, n: np.ndarray, recall: float) -> None:
    """From held-out snippets, ``n`` with each logit and label, fit the output's
    calibration and set the highest threshold that keeps ``recall``."""
    net.slope, net.shift = fit_logistic(logit[:, None], y, n, penalty=0.01)
    p = 1 / (1 + np.exp(-np.clip(net.slope * logit + net.shift, -30, 30)))
    order = np.argsort(p)
    order = order[y[order] == 1]
    so_far = np.cumsum(n[order])
    net.threshold = float(p[order[np.searchsorted(so_far, (1 - recall) * (so_far[-1] - 1), side="right")]])

"""Sparse logistic regression learned by follow-the-regularised-leader (FTRL-proximal).

Every coordinate has a learning rate of its own, and the L1 term keeps weights at
exactly zero until their evidence is strong, so a model ships as a short list of weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LinearModel:
    """Non-zero weights by feature bucket, a bias, and the scale and shift of calibration."""

    bits: int
    index: np.ndarray
    weight: np.ndarray
    bias: float = 0.0
    scale: float = 1.0
    shift: float = 0.0

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << self.bits, np.float32)
        table[self.index] = self.weight
        return table

    def probability(self, margin):
        """Calibrated probability of the positive label for raw sums of weights."""
        return sigmoid(self.scale * (np.asarray(margin) + self.bias) + self.shift)


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, bits: int, passes: int = 4,
        alpha: float = 0.1, beta: float = 1.0, l1: float = 1.0, l2: float = 1.0, seed: int = 7,
        least_rows: int = 3) -> LinearModel:
    """Learn from rows of (distinct buckets, values) in a fixed shuffled order.

    Buckets met in fewer than ``least_rows`` rows keep weight zero; the others are
    numbered closely, so the state stays in the processor's cache.
    """
    met = np.zeros(1 << bits, np.int32)
    for at, _ in rows:
        met[at] += 1
    kept = np.flatnonzero(met >= least_rows)
    number = np.full(1 << bits, -1, np.int32)
    number[kept] = np.arange(len(kept))
    rows = [(number[at[known]], value[known]) for at, value in rows for known in (met[at] >= least_rows,)]
    z, n = np.zeros(len(kept)), np.zeros(len(kept))
    bias, bias_n = 0.0, 0.0
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            at, value = rows[k]
            zi, ni = z[at], n[at]
            root = np.sqrt(ni)
            w = -np.where(np.abs(zi) > l1, zi - np.sign(zi) * l1, 0.0) / ((beta + root) / alpha + l2)
            error = sigmoid(w @ value + bias) - labels[k]
            g = error * value
            g2 = g * g
            z[at] = zi + g - (np.sqrt(ni + g2) - root) / alpha * w
            n[at] = ni + g2
            bias_n += error * error
            bias -= alpha * error / (beta + bias_n ** 0.5)
    w = -np.where(np.abs(z) > l1, z - np.sign(z) * l1, 0.0) / ((beta + np.sqrt(n)) / alpha + l2)
    index = np.flatnonzero(w)
    return LinearModel(bits, kept[index].astype(np.int64), w[index].astype(np.float32), float(bias))


def margins(model: LinearModel, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    table = model.dense()
    return np.array([table[at] @ value for at, value in rows], dtype=float)


def calibrate(model: LinearModel, margin: np.ndarray, labels: np.ndarray, steps: int = 50) -> LinearModel:
    """Platt scaling: fit scale and shift on rows the weights have not seen.

    Targets are smoothed by the label counts, so a perfectly separated sample still gives
    finite values. Without both labels among the rows the model stays as it is.
    """
    positive, negative = float((labels == 1).sum()), float((labels == 0).sum())
    if not positive or not negative:
        return model
    x = margin + model.bias
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    scale, shift = 1.0, 0.0
    for _ in range(steps):
        p = sigmoid(scale * x + shift)
        v = np.maximum(p * (1 - p), 1e-9)
        gradient = np.array([((p - target) * x).sum(), (p - target).sum()])
        hessian = np.array([[(v * x * x).sum() + 1e-3, (v * x).sum()], [(v * x).sum(), v.sum() + 1e-3]])
        step = np.clip(np.linalg.solve(hessian, gradient), -1.0, 1.0)
        scale, shift = scale - step[0], shift - step[1]
        if np.abs(step).max() < 1e-6:
            break
    if scale <= 0:  # the sample is too small to tell; keep the order of the scores
        return model
    return LinearModel(model.bits, model.index, model.weight, model.bias, float(scale), float(shift))

"""Turning one raw figure per document into a probability."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 100
LEAST_IN_BIN = 5


@dataclass(frozen=True)
class Calibration:
    """A rising curve from raw figures to probabilities, straight between its points and flat beyond them."""

    figures: np.ndarray
    chances: np.ndarray

    def __call__(self, figures: np.ndarray) -> np.ndarray:
        return np.interp(np.asarray(figures, dtype=float), self.figures, self.chances)


def fit_calibration(figures: np.ndarray, labels: np.ndarray) -> Calibration:
    """The share of ones among 0/1 ``labels`` as a function that never falls as the figure rises.

    Equal figures stay together in bins of at least a hundredth of the rows.
    Each bin's share leans on the overall rate by one row. Neighbouring bins
    whose shares fall are pooled until none does. A hundredth of the result is
    the figure's rank, which keeps different figures apart on level stretches.
    Without labels the answer is a half.
    """
    figures, labels = np.asarray(figures, dtype=float), np.asarray(labels, dtype=float)
    if not len(figures):
        return Calibration(np.zeros(1), np.full(1, 0.5))
    values, place = np.unique(figures, return_inverse=True)
    rows, ones = np.bincount(place), np.bincount(place, labels)
    rate, least = (ones.sum() + 0.5) / (len(labels) + 1), max(LEAST_IN_BIN, len(labels) // BINS)
    bins: list[list[float]] = []  # rows, sum of figures, ones
    for value, n, k in zip(values, rows, ones, strict=True):
        if bins and bins[-1][0] < least:
            bins[-1] = [bins[-1][0] + n, bins[-1][1] + n * value, bins[-1][2] + k]
        else:
            bins.append([n, n * value, k])
    points = np.array([total / n for n, total, _ in bins])
    pooled: list[list[float]] = []  # ones, rows, bins
    for n, _, k in bins:
        pooled.append([k + rate, n + 1, 1])
        while len(pooled) > 1 and pooled[-2][0] / pooled[-2][1] >= pooled[-1][0] / pooled[-1][1]:
            last = pooled.pop()
            pooled[-1] = [a + b for a, b in zip(pooled[-1], last, strict=True)]
    chances = np.concatenate([np.full(int(count), k / n) for k, n, count in pooled])
    rank = np.linspace(0, 1, len(points)) if len(points) > 1 else np.full(1, rate)
    return Calibration(points, 0.99 * chances + 0.01 * rank)

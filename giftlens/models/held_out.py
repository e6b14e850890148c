"""Scores of held-out predictions from sums that add up over blocks of rows."""

from __future__ import annotations

import numpy as np

#: Steps of probability in which predictions are counted for the area under the curve.
SCORE_STEPS = 10_000


def error_sums(classify: bool, predicted: np.ndarray, actual: np.ndarray) -> np.ndarray:
    """Rows of each class by step of probability, or the number of rows and their squared errors."""
    if not classify:
        return np.array([len(actual), np.square(actual - predicted).sum()])
    step = np.rint(SCORE_STEPS * predicted).astype(np.int64)
    return np.stack([np.bincount(step[actual == v], minlength=SCORE_STEPS + 1) for v in (0, 1)])


def held_out_score(sums: np.ndarray) -> float:
    """Area under the ROC curve (0.5 if one class is missing), or the negative mean squared error."""
    if sums.ndim == 1:
        return -float(sums[1] / sums[0]) if sums[0] else float("nan")
    zeros, ones = sums
    pairs = float(zeros.sum()) * float(ones.sum())
    return float((ones * (np.cumsum(zeros) - zeros / 2)).sum() / pairs) if pairs else 0.5

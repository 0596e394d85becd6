"""Logistic calibration of raw classifier scores into probabilities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_SLOPE_PENALTY = 0.01
_NEWTON_STEPS = 200


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))


def _softsign(values: np.ndarray, scale: float) -> np.ndarray:
    return values / (scale + np.abs(values))


@dataclass(frozen=True)
class Calibration:
    """A logistic curve over scores mapped to (-1, 1) by softsign, for robustness to outliers."""

    scale: float
    slope: float
    intercept: float

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each score."""
        return sigmoid(self.slope * _softsign(scores, self.scale) + self.intercept)


def fit_calibration(histogram: Sequence[tuple[float, int, int]]) -> Calibration:
    """Fit the calibration curve to (score, label, count) rows using Newton's method.

    One pseudo-observation per label at score 0 and a small L2 penalty on the slope keep the
    coefficients finite when a class is missing or the classes are perfectly separable.
    """
    scores, labels, counts = np.array([*histogram, (0, 0, 1), (0, 1, 1)], float).T
    scale = (
        np.quantile(np.abs(scores), 0.5, weights=counts * labels, method="inverted_cdf")
        or 1.0
    )
    features = np.column_stack([_softsign(scores, scale), np.ones_like(scores)])
    penalty = np.diag([_SLOPE_PENALTY, 1e-9])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (counts * (probs - labels)) + penalty @ coefficients
        hessian = (features.T * counts * probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return Calibration(float(scale), *coefficients.tolist())

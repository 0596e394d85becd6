"""A factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from formline.llm.logistic import sigmoid
from formline.llm.words import concatenated_ranges

_BATCH_ROWS = 64
_INIT_STDDEV = 0.01


@dataclass
class SparseRows:
    """Rows of (feature, value) entries in a CSR-style layout. Every row has at least one entry."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.sizes.cumsum() - self.sizes

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        entries = concatenated_ranges(self.starts[indices], self.sizes[indices])
        return SparseRows(
            self.features[entries], self.values[entries], self.sizes[indices]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values within each row, along the last axis."""
        return np.add.reduceat(entry_values, self.starts, axis=-1)


@dataclass
class FactorisationMachine:
    """Models log-odds as bias + sum of w[i] x[i] + sum over i < j of <v[i], v[j]> x[i] x[j].

    Attributes:
        bias: The intercept.
        weights: The linear weights w, indexed by feature.
        factors: The latent factors v, indexed by factor and feature.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Compute logits in linear time: pairwise products sum to (sum(a)**2 - sum(a**2)) / 2."""
        terms = self.factors.take(rows.features, axis=1) * rows.values
        interactions = (rows.sums(terms) ** 2 - rows.sums(terms**2)) / 2
        return (
            self.bias
            + rows.sums(self.weights[rows.features] * rows.values)
            + sum(interactions)
        )


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    rank: int,
    steps: int,
    learning_rate: float,
    l2_penalty: float,
) -> FactorisationMachine:
    """Minimise log loss with AdaGrad on seeded mini-batches, L2-regularising active features."""
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, _INIT_STDDEV, (1 + rank, num_features))
    parameters[0] = 0
    positives = labels.sum()
    negatives = (1 - labels).sum()
    bias = float(np.log((positives + 1) / (negatives + 1)))
    if not (positives and negatives):
        return FactorisationMachine(bias, parameters[0], np.zeros_like(parameters[1:]))

    model = FactorisationMachine(bias, parameters[0], parameters[1:])
    grad_sq_sum = np.ones_like(parameters)
    bias_grad_sq_sum = 1.0
    for _ in range(steps):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = rows.take(batch_indices)
        errors = sigmoid(model.logits(batch)) - labels[batch_indices]
        active, gradients = _compute_gradients(model, batch, errors)
        gradients += l2_penalty * parameters[:, active]
        grad_sq_sum[:, active] += gradients**2
        parameters[:, active] -= (
            learning_rate * gradients / np.sqrt(grad_sq_sum[:, active])
        )
        bias_grad_sq_sum += errors.sum() ** 2
        model.bias -= float(learning_rate * errors.sum() / np.sqrt(bias_grad_sq_sum))
    return model


def _compute_gradients(
    model: FactorisationMachine, batch: SparseRows, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's active features and their loss gradients: weights first, then factors."""
    terms = model.factors.take(batch.features, axis=1) * batch.values
    other_terms = np.repeat(batch.sums(terms), batch.sizes, axis=1) - terms
    weight_grads = np.repeat(errors, batch.sizes) * batch.values
    active, inverse = np.unique(batch.features, return_inverse=True)
    return active, np.array(
        [
            np.bincount(inverse, row)
            for row in (weight_grads, *(other_terms * weight_grads))
        ]
    )

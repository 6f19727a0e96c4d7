"""Logistic regression on soft labels, with a few dense and many sparse features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from threadtone.llm.label_model import sigmoid

_TOLERANCE = 1e-3


class Features(NamedTuple):
    """One ``dense`` row per example, plus sparse features as COO indices ``rows`` and ``slots``.

    An example's sparse features all have the same value, scaled to unit L2 norm.
    """

    dense: np.ndarray
    rows: np.ndarray
    slots: np.ndarray

    def scales(self) -> np.ndarray:
        return np.maximum(np.bincount(self.rows, minlength=len(self.dense)), 1) ** -0.5


@dataclass(frozen=True)
class LinearClassifier:
    dense_weights: np.ndarray
    sparse_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        targets: np.ndarray,
        dense_prior: np.ndarray,
        slots: int,
        dense_penalty: float = 0.1,
        sparse_penalty: float = 2.0,
        max_iter: int = 200,
    ) -> LinearClassifier:
        """Minimise cross entropy with L2 penalties towards ``dense_prior`` (dense) and 0 (sparse).

        Uses Newton's method with the exact Hessian for the dense weights and a diagonal
        approximation for the sparse ones. A backtracking line search halves each step until the
        loss decreases.
        """
        dense = features.dense
        rows = features.rows
        scales = features.scales()

        def compute_loss(model: LinearClassifier) -> tuple[float, np.ndarray]:
            margins = model._margins(features, scales)
            penalty = dense_penalty * np.square(model.dense_weights - dense_prior).sum()
            penalty += sparse_penalty * np.square(model.sparse_weights).sum()
            return (
                np.logaddexp(0, margins) - targets * margins
            ).sum() + penalty / 2, margins

        model = cls(dense_prior.astype(float), np.zeros(slots))
        best_loss, margins = compute_loss(model)
        for _ in range(max_iter):
            probs = sigmoid(margins)
            residuals = probs - targets
            curvature = probs * (1 - probs)
            dense_step = np.linalg.solve(
                (dense.T * curvature) @ dense
                + dense_penalty * np.eye(len(dense_prior)),
                residuals @ dense + dense_penalty * (model.dense_weights - dense_prior),
            )
            residuals -= curvature * (dense @ dense_step)
            grad = np.bincount(features.slots, (residuals * scales)[rows], slots)
            hess = np.bincount(features.slots, (curvature * scales)[rows], slots)
            sparse_step = (grad + sparse_penalty * model.sparse_weights) / (
                hess + sparse_penalty
            )

            for step_size in 0.5 ** np.arange(12):
                candidate = cls(
                    model.dense_weights - step_size * dense_step,
                    model.sparse_weights - step_size * sparse_step,
                )
                candidate_loss, margins = compute_loss(candidate)
                if candidate_loss < best_loss:
                    break
            if candidate_loss >= best_loss * (1 - _TOLERANCE):
                break
            model, best_loss = candidate, candidate_loss
        return model

    def probabilities(self, features: Features) -> np.ndarray:
        return sigmoid(self._margins(features, features.scales()))

    def _margins(self, features: Features, scales: np.ndarray) -> np.ndarray:
        sparse_sums = np.bincount(
            features.rows, self.sparse_weights[features.slots], len(scales)
        )
        return features.dense @ self.dense_weights + scales * sparse_sums

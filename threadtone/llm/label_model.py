"""A generative model of noisy labelling functions and a latent binary label (Ratner et al., 2016).

Conditional on the label, dependencies between labelling functions (LFs) form a forest: each LF
depends on the one it is most correlated with (Chow and Liu, 1968), so redundant LFs are not double
counted. Accuracies and the dependency structure are estimated jointly by expectation maximisation
over vote pattern counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.5
_PRIOR_ROWS = 2
_TOLERANCE = 1e-6
# Weaker correlations are attributed to the label, which would otherwise be barely identifiable.
_MIN_CORRELATION = 0.3


@dataclass(frozen=True)
class LabelModel:
    """A label model where ``joint[y, i, j, a, b]`` is P(LF i votes a, LF j votes b | label y)."""

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        known: np.ndarray,
        guess: np.ndarray,
        max_iter: int = 500,
    ) -> LabelModel:
        """Fit to binary ``votes`` patterns weighted by ``counts``, initialised from ``guess``.

        ``known`` holds each pattern's true label, or NaN. Known labels stay fixed and guide the
        other estimates. ``guess`` also acts as a prior worth a few rows, which regularises
        patterns that are too rare to learn from.
        """
        probs = np.where(np.isnan(known), guess, known)
        data_weight = counts / (counts + _PRIOR_ROWS)
        for _ in range(max_iter):
            model = cls._most_likely(votes, counts, probs)
            estimate = guess + data_weight * (model.posterior(votes) - guess)
            prev_probs = probs
            probs = np.where(np.isnan(known), estimate, known)
            if counts @ np.abs(probs - prev_probs) <= _TOLERANCE * counts.sum():
                break
        return model

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, counts: np.ndarray, probs: np.ndarray
    ) -> LabelModel:
        num_lfs = votes.shape[1]
        one_hot = (
            np.stack([1 - votes, votes], axis=2)
            .reshape(len(votes), 2 * num_lfs)
            .astype(float)
        )
        pair_counts = np.array(
            [(one_hot.T * counts * p) @ one_hot for p in (1 - probs, probs)]
        )
        pair_counts = pair_counts.reshape(2, num_lfs, 2, num_lfs, 2).transpose(
            0, 1, 3, 2, 4
        )

        # Smooth each class towards the pooled counts so that an unseen vote carries no evidence.
        pooled = pair_counts.sum(axis=0) + _PSEUDO_COUNT
        pair_counts = pair_counts + _PSEUDO_COUNT * pooled / pooled.sum(
            axis=(2, 3), keepdims=True
        )
        joint = pair_counts / pair_counts.sum(axis=(3, 4), keepdims=True)
        prior = (counts @ probs + _PSEUDO_COUNT) / (counts.sum() + 2 * _PSEUDO_COUNT)

        independent_model = cls(prior, joint, parents=np.arange(num_lfs))
        return cls(
            prior,
            joint,
            _maximum_spanning_forest(np.abs(independent_model.correlations)),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        lf_ids = np.arange(len(self.parents))
        tables = self.joint[:, self.parents, lf_ids]
        is_root = self.parents == lf_ids
        tables[:, is_root] = tables[:, is_root].sum(axis=2, keepdims=True)
        log_probs = np.log(tables / tables.sum(axis=3, keepdims=True))
        log_ratio = (log_probs[1] - log_probs[0])[
            lf_ids, votes[:, self.parents], votes
        ].sum(axis=1)
        return sigmoid(log_ratio + np.log(self.prior / (1 - self.prior)))

    @property
    def accuracies(self) -> np.ndarray:
        """Each LF's precision: the probability that the label is 1 given that it votes 1."""
        positive_rates = np.diagonal(self.joint.sum(axis=4)[..., 1], axis1=1, axis2=2)
        return (
            self.prior
            * positive_rates[1]
            / ([1 - self.prior, self.prior] @ positive_rates)
        )

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between LF votes, conditional on the label."""
        p_i = self.joint.sum(axis=4)[..., 1]
        p_j = self.joint.sum(axis=3)[..., 1]
        class_priors = [1 - self.prior, self.prior]
        covariance = np.tensordot(class_priors, self.joint[..., 1, 1] - p_i * p_j, 1)
        variance = np.tensordot(class_priors, p_i * (1 - p_i), 1)
        return covariance / np.sqrt(variance * variance.T)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return the parents in a maximum spanning tree minus weak edges; a root is its own parent."""
    parents = np.arange(len(weights))
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), weights.shape)
        visited[child] = True
        if weights[parent, child] >= _MIN_CORRELATION:
            parents[child] = parent
    return parents

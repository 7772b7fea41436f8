"""Generative label model that estimates the probability of a latent label from noisy votes.

Each voter (labelling function) either fires or abstains. Its firing rate depends on the label,
which determines its accuracy, and may also depend on one other voter, so that correlated voters are
not double-counted. The dependencies form a forest (Chow and Liu 1968). Both the rates and the forest
are estimated by expectation-maximisation from a histogram of vote patterns. Known labels are
optional, but constrain the estimate when provided.
"""

from dataclasses import dataclass

import numpy as np

_STEPS_PER_DEPENDENCY = 30
_SMOOTHING = 0.5


def _count_vote_pairs(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted counts indexed by ``[label, vote_i, vote_j, voter_i, voter_j]``."""
    indicators = np.stack([~votes, votes]).astype(float)
    return np.array(
        [
            [[(left.T * weight) @ right for right in indicators] for left in indicators]
            for weight in weights
        ]
    )


def _fit_dependency_forest(pair_counts: np.ndarray, max_edges: int) -> np.ndarray:
    """Return each voter's parent index, or its own index if it is a root.

    Keeps up to ``max_edges`` dependencies whose likelihood gain exceeds the complexity penalty.
    """
    marginal_products = pair_counts.sum(1, keepdims=True) * pair_counts.sum(
        2, keepdims=True
    )
    expected = marginal_products / np.maximum(
        pair_counts.sum((1, 2), keepdims=True), 1e-12
    )
    gain = (pair_counts * np.log((pair_counts + 1e-12) / (expected + 1e-12))).sum(
        (0, 1, 2)
    )
    gain -= np.log(pair_counts[..., 0, 0].sum() + 2)
    parents = np.arange(len(gain))
    best_gain = np.zeros(len(gain))
    is_unvisited = np.ones(len(gain), bool)
    for _ in parents:
        node = np.argmax(np.where(is_unvisited, best_gain, -1))
        is_unvisited[node] = False
        is_improved = is_unvisited & (gain[node] > best_gain)
        parents[is_improved], best_gain[is_improved] = node, gain[node, is_improved]
    pruned = np.argsort(-best_gain)[max_edges:]
    parents[pruned] = pruned
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Label model parameterised by the expected counts in ``pairs`` (see ``_count_vote_pairs``)."""

    pairs: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, row_counts: np.ndarray, known_labels: np.ndarray
    ) -> "LabelModel":
        """Fit to vote patterns, given each pattern's row count and label (NaN if unknown).

        Initially, each vote is treated as independent evidence for label 1. Dependencies are then
        added one at a time, since an unmodelled correlation can induce spurious ones.
        """
        posterior = 1 - 0.99 * 0.6 ** votes.sum(axis=1)
        for max_edges in range(votes.shape[1]):
            for _ in range(_STEPS_PER_DEPENDENCY):
                posterior = np.where(np.isnan(known_labels), posterior, known_labels)
                pair_counts = _count_vote_pairs(
                    votes, row_counts * np.stack([1 - posterior, posterior])
                )
                model = cls(pair_counts, _fit_dependency_forest(pair_counts, max_edges))
                posterior = model.posterior(votes)
            if (model.parents != np.arange(votes.shape[1])).sum() < max_edges:
                break
        return model

    @property
    def prior(self) -> float:
        """The prior probability of label 1."""
        label_counts = self.pairs[..., 0, 0].sum((1, 2)) + _SMOOTHING
        return label_counts[1] / label_counts.sum()

    @property
    def accuracies(self) -> np.ndarray:
        """The probability of label 1 when each voter fires, or the prior if it never fires."""
        fire_counts = np.diagonal(self.pairs[:, 1, 1], axis1=1, axis2=2)
        return (fire_counts[1] + self.prior) / (fire_counts.sum(axis=0) + 1)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise voter correlations conditional on the label, from -1 to 1."""
        (neither, right_only), (left_only, both) = self.pairs.transpose(1, 2, 0, 3, 4)
        totals = np.maximum(neither + right_only + left_only + both, 1e-12)
        covariance = ((both * neither - left_only * right_only) / totals).sum(axis=0)
        std = np.sqrt(np.diag(covariance))
        return covariance / np.maximum(np.outer(std, std), 1e-12)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        voters = np.arange(len(self.parents))
        counts = self.pairs[:, :, :, self.parents, voters]
        counts = np.where(self.parents == voters, counts.sum(1, keepdims=True), counts)
        # Smooth both labels towards the same rates, so an unseen vote contributes no evidence.
        pooled = counts.sum(axis=0) + _SMOOTHING
        pooled /= pooled.sum(axis=1, keepdims=True)
        smoothing_weights = np.array([1 - self.prior, self.prior]) / min(
            self.prior, 1 - self.prior
        )
        counts = counts + smoothing_weights[:, None, None, None] * pooled
        log_probs = np.log(counts / counts.sum(2, keepdims=True))
        vote_indices = votes.astype(np.intp)
        log_ratio = (log_probs[1] - log_probs[0])[
            vote_indices[:, self.parents], vote_indices, voters
        ].sum(axis=1)
        return sigmoid(log_ratio + np.log(self.prior / (1 - self.prior)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

"""Batched linear-chain conditional random fields (CRFs) and their optimiser.

Chains are concatenated, with one row per position and one column per label.
"""

from collections.abc import Sequence

import numpy as np

from flightfold.llm.batches import lengths_to_offsets, ranges


class ChainBatch:
    """Packs chains in time-major order, longest first, to vectorise each step across chains."""

    def __init__(self, lengths: np.ndarray):
        starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        self.rows = starts[ranges(0 * batch_sizes, batch_sizes)] + np.arange(
            len(batch_sizes)
        ).repeat(batch_sizes)
        offsets = lengths_to_offsets(batch_sizes).tolist()
        self.first = slice(0, offsets[1] if len(batch_sizes) else 0)
        # For each step after the first: the previous and current row slices of its active chains.
        self.steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:])
        ]

    def by_step(self, values: np.ndarray) -> np.ndarray:
        return values.take(self.rows, axis=0)

    def by_chain(self, values: np.ndarray) -> np.ndarray:
        inverse_indices = np.empty_like(self.rows)
        inverse_indices[self.rows] = np.arange(len(inverse_indices))
        return values.take(inverse_indices, axis=0)


def to_potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, chains: ChainBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected transition counts."""
    transition_potentials = np.exp(transitions)
    ones = np.ones_like(transitions)
    emissions = chains.by_step(potentials)
    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    forward[chains.first] = emissions[chains.first] / (emissions[chains.first] @ ones)
    for prev, curr in chains.steps:
        predicted = forward[prev] @ transition_potentials
        emissions[curr] /= (predicted * emissions[curr]) @ ones
        forward[curr] = predicted * emissions[curr]
    pairwise_sums = np.zeros_like(transitions)
    for prev, curr in reversed(chains.steps):
        weighted_backward = emissions[curr] * backward[curr]
        backward[prev] = weighted_backward @ transition_potentials.T
        pairwise_sums += forward[prev].T @ weighted_backward
    return chains.by_chain(forward * backward), pairwise_sums * transition_potentials


def likelihood_gradients(
    scores: np.ndarray, transitions: np.ndarray, labels: np.ndarray, chains: ChainBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and transitions."""
    score_grads, transition_grads = forward_backward(
        to_potentials(scores), transitions, chains
    )
    score_grads[np.arange(len(labels)), labels] -= 1
    packed_labels = chains.by_step(labels)
    for prev, curr in chains.steps:
        np.subtract.at(transition_grads, (packed_labels[prev], packed_labels[curr]), 1)
    return score_grads, transition_grads


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, chains: ChainBatch
) -> np.ndarray:
    """Return the highest-scoring label sequence for each chain."""
    best_scores = chains.by_step(scores)
    for prev, curr in chains.steps:
        best_scores[curr] += (best_scores[prev][:, :, None] + transitions).max(axis=1)
    labels = best_scores.argmax(axis=1)
    for prev, curr in reversed(chains.steps):
        labels[prev] = (best_scores[prev] + transitions.T[labels[curr]]).argmax(axis=1)
    return chains.by_chain(labels)


class Adam:
    """Adam optimiser that updates the parameter arrays in place (Kingma and Ba 2015)."""

    def __init__(self, parameters: Sequence[np.ndarray], epsilon: float = 1e-8):
        self._state = [(param, 0 * param, 0 * param) for param in parameters]
        self._epsilon = epsilon
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), grad in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self._epsilon)
            )

"""Test CRF inference against path enumeration, and BiLSTM gradients against finite differences."""

from itertools import product

import numpy as np
import pytest

from flightfold.llm import lstm
from flightfold.llm.crf import ChainBatch, forward_backward, to_potentials, viterbi


def test_marginals_transitions_and_best_paths_match_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    best_labels = []
    for rows in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        paths = [np.array(path, int) for path in product(range(3), repeat=len(rows))]
        weights = np.exp(
            [scores[rows, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths]
        )
        best_labels += list(paths[weights.argmax()])
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[rows, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(to_potentials(scores), transitions, ChainBatch(lengths))
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )
    assert viterbi(scores, transitions, ChainBatch(lengths)).tolist() == best_labels


@pytest.fixture
def network() -> lstm.BiLstm:
    rng = np.random.default_rng(1)
    return lstm.BiLstm.untrained(rng.normal(size=(3, 5)), size=4, scores=2, chance=rng)


def test_backpropagation_matches_finite_differences(network, monkeypatch):
    monkeypatch.setattr(lstm, "_LEAK", 0)
    rng = np.random.default_rng(2)
    symbols = rng.integers(5, size=(6, 3))
    grad_output = np.float32(rng.normal(size=(6, 2, 3)))
    for param, gradient in zip(
        network.parameters, network.trace(symbols)[1](grad_output)
    ):
        step = np.float32(rng.normal(0, 1e-3, param.shape))
        param += step
        loss_plus = (network.trace(symbols)[0] * grad_output).sum()
        param -= 2 * step
        loss_minus = (network.trace(symbols)[0] * grad_output).sum()
        param += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.03, abs=1e-5
        )


def test_inference_scores_match_training_scores(network):
    symbols = np.random.default_rng(3).integers(5, size=(9, 4))
    assert np.allclose(
        network.scores(symbols, margin=2), network.trace(symbols)[0][2:-2]
    )

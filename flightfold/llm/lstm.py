"""A small bidirectional LSTM in NumPy for character-level inference on large corpora.

Gate and cell activations use clipping instead of ``exp``, and the batch is the last axis, so each
time step takes one matrix multiplication and a few passes over contiguous memory.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# Fraction of the gradient propagated through a saturated unit, to prevent dead units.
_LEAK = 0.02


def _steps(weights: np.ndarray, inputs: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Run one direction over ``(step, feature, batch)``, yielding ``(hidden, gates, cell)``.

    The yielded arrays are overwritten by the next step.
    """
    size = len(weights) // 4
    batch_size = inputs.shape[2]
    gate_inputs = np.ones((weights.shape[1], batch_size), np.float32)
    gates = np.empty((4 * size, batch_size), np.float32)
    cell = np.zeros((size, batch_size), np.float32)
    hidden = gate_inputs[:size]
    cell_update = np.empty_like(cell)
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
    sigmoid_gates = gates[: 3 * size]
    hidden[:] = 0
    for features in inputs:
        gate_inputs[size:-1] = features
        np.matmul(weights, gate_inputs, out=gates)
        sigmoid_gates.clip(0, 1, out=sigmoid_gates)
        candidate.clip(-1, 1, out=candidate)
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=cell_update)
        cell.clip(-1, 1, out=cell)
        np.multiply(output_gate, cell, out=hidden)
        yield hidden, gates, cell


def _forward_with_backprop(
    weights: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Return one direction's hidden states and a function for backpropagation through time."""
    saved_states = [
        [state.copy() for state in states] for states in _steps(weights, inputs)
    ]
    hidden, gates, cell = map(np.stack, zip(*saved_states))
    size = hidden.shape[1]

    def lag(states: np.ndarray) -> np.ndarray:
        return np.concatenate([0 * states[:1], states[:-1]])

    def leaky_derivative(is_linear: np.ndarray) -> np.ndarray:
        return np.maximum(is_linear.astype(np.float32), _LEAK)

    def backward(grad_hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        lower_bounds = np.float32([0, 0, 0, -1]).repeat(size)[:, None]
        grad_gates = np.concatenate([candidate, lag(cell), cell, input_gate], axis=1)
        grad_gates *= leaky_derivative((gates > lower_bounds) & (gates < 1))
        cell_derivative = leaky_derivative(abs(cell) < 1)
        recurrent_weights = weights[:, :size].T.copy()
        grad_recurrent, grad_cell = 0, 0
        for step in reversed(range(len(inputs))):
            grad_output = grad_hidden[step] + grad_recurrent
            grad_cell = (grad_cell + grad_output * output_gate[step]) * cell_derivative[
                step
            ]
            grad_gates[step] *= np.concatenate(
                [grad_cell, grad_cell, grad_output, grad_cell]
            )
            grad_recurrent = recurrent_weights @ grad_gates[step]
            grad_cell = grad_cell * forget_gate[step]
        gate_inputs = np.concatenate(
            [lag(hidden), inputs, np.ones_like(inputs[:, :1])], axis=1
        )
        return (grad_gates @ gate_inputs.mT).sum(axis=0), weights[
            :, size:-1
        ].T @ grad_gates

    return hidden, backward


@dataclass(frozen=True)
class BiLstm:
    """Bidirectional LSTM with shared symbol embeddings and per-direction gate and output weights."""

    embeddings: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, embeddings: np.ndarray, size: int, scores: int, chance
    ) -> "BiLstm":
        gate_weights = chance.normal(0, 0.08, (2, 4 * size, size + len(embeddings) + 1))
        gate_weights[:, 3 * size :] *= 3
        gate_weights[:, :, -1] = np.repeat([0.5, 0.7, 0.6, 0], size)
        output_weights = chance.normal(0, 0.3, (2, scores, size))
        return cls(
            *map(
                np.float32,
                (embeddings, gate_weights, output_weights, np.full((scores, 1), -2)),
            )
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, self.gates, self.outputs, self.bias]

    def _embedded(self, symbols: np.ndarray) -> np.ndarray:
        return self.embeddings.take(symbols, axis=1).swapaxes(0, 1)

    def scores(self, symbols: np.ndarray, margin: int) -> np.ndarray:
        """Map ``(step, window)`` symbols to ``(step, score, window)``, trimming ``margin`` at each end."""
        inputs = self._embedded(symbols)
        length = len(symbols) - 2 * margin
        scores = np.tile(self.bias, (length, 1, symbols.shape[1]))
        for gate_weights, output_weights, direction in zip(
            self.gates, self.outputs, (1, -1)
        ):
            states = _steps(gate_weights, inputs[::direction][: margin + length])
            for step, (hidden, _, _) in enumerate(states, start=-margin):
                if step >= 0:
                    scores[::direction][step] += output_weights @ hidden
        return scores

    def trace(self, symbols: np.ndarray) -> tuple[np.ndarray, Callable]:
        """Return all scores and a function that backpropagates their gradient to ``parameters``."""
        inputs = self._embedded(symbols)
        hidden_fwd, backprop_fwd = _forward_with_backprop(self.gates[0], inputs)
        hidden_rev, backprop_rev = _forward_with_backprop(self.gates[1], inputs[::-1])
        hidden = np.stack([hidden_fwd, hidden_rev[::-1]])

        def backward(grad_scores: np.ndarray) -> list[np.ndarray]:
            grad_gates_fwd, grad_inputs_fwd = backprop_fwd(
                self.outputs[0].T @ grad_scores
            )
            grad_gates_rev, grad_inputs_rev = backprop_rev(
                self.outputs[1].T @ grad_scores[::-1]
            )
            grad_embeddings = [
                np.bincount(
                    symbols.ravel(), grad_feature.ravel(), self.embeddings.shape[1]
                )
                for grad_feature in (grad_inputs_fwd + grad_inputs_rev[::-1]).swapaxes(
                    0, 1
                )
            ]
            grad_outputs = (grad_scores @ hidden.mT).sum(axis=1)
            grad_bias = grad_scores.sum(axis=(0, 2))[:, None]
            return [
                np.float32(grad_embeddings),
                np.stack([grad_gates_fwd, grad_gates_rev]),
                grad_outputs,
                grad_bias,
            ]

        return (self.outputs[:, None] @ hidden).sum(axis=0) + self.bias, backward

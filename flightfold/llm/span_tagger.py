"""Character-level span tagging with a bidirectional LSTM and a conditional random field (CRF).

The network processes a text in overlapping windows, and each character is scored by the window
whose central region contains it. Viterbi decoding then runs across the windows of each text, so a
span that crosses a window boundary is neither split nor duplicated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, punctuation

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flightfold.llm.batches import to_code_points, lengths_to_offsets, ranges
from flightfold.llm.crf import Adam, ChainBatch, likelihood_gradients, viterbi
from flightfold.llm.lstm import BiLstm
from flightfold.llm.pii_patterns import Span

# Input vocabulary. Case is folded, digits 1-9 map to 1, and all non-ASCII characters map to é.
_ALPHABET = "\n 01" + punctuation + "é" + ascii_lowercase
_STRIDE, _MARGIN = 256, 32
_WINDOW_BATCH_SIZE = 1024
_TRAINING_WINDOW, _TRAINING_BATCH = 64, 48
# Characters scoring below this for every kind are outside all spans and split the Viterbi path.
_SURELY_OUTSIDE = -2.0


def _char_to_symbol_id(character: str) -> int:
    if character.isdigit():
        return _ALPHABET.index("0" if character == "0" else "1")
    return _ALPHABET.index(character.lower() if character.lower() in _ALPHABET else " ")


_SYMBOL_LOOKUP = np.uint8(
    [*map(_char_to_symbol_id, map(chr, range(128))), _ALPHABET.index("é")]
)


def _encode_symbols(text: str) -> np.ndarray:
    return _SYMBOL_LOOKUP.take(to_code_points(text), mode="clip")


def _init_embeddings(embedding_dim: int, chance: np.random.Generator) -> np.ndarray:
    """Initialise similar embeddings within letters and within digits, to help generalisation."""
    char_classes = [
        "a" if symbol.isalpha() else symbol for symbol in _ALPHABET.replace("1", "0")
    ]
    shared = chance.normal(0, 0.7, (embedding_dim, len(_ALPHABET)))
    return shared[:, [*map(_ALPHABET.index, char_classes)]] + chance.normal(
        0, 0.05, shared.shape
    )


@dataclass(frozen=True)
class SpanTagger:
    """A BiLSTM-CRF tagger. Label 0 means outside and always scores 0; the rest map to ``kinds``."""

    kinds: tuple[str, ...]
    network: BiLstm
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        hidden_size: int = 12,
        embedding_dim: int = 6,
        steps: int = 600,
        seed: int = 0,
    ) -> "SpanTagger":
        """Train on labelled texts by maximising the likelihood of randomly sampled windows."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        if not kinds:
            raise ValueError("the examples hold no span to learn from")
        symbols = _encode_symbols(
            "\n".join(text for text, _ in examples) + "\n" * _TRAINING_WINDOW
        )
        labels = np.zeros(len(symbols), np.int64)
        for offset, (_, spans) in zip(
            lengths_to_offsets([len(text) + 1 for text, _ in examples]), examples
        ):
            for kind, start, end in spans:
                labels[offset + start : offset + end] = 1 + kinds.index(kind)

        rng = np.random.default_rng(seed)
        embeddings = _init_embeddings(embedding_dim, rng)
        network = BiLstm.untrained(embeddings, hidden_size, len(kinds), rng)
        tagger = cls(
            kinds, network, np.zeros((1 + len(kinds), 1 + len(kinds)), np.float32)
        )
        weight_optimiser = Adam(network.parameters)
        transition_optimiser = Adam([tagger.transitions])
        for step in range(steps):
            starts = rng.integers(len(symbols) - _TRAINING_WINDOW, size=_TRAINING_BATCH)
            positions = starts[:, None] + np.arange(_TRAINING_WINDOW)
            weight_grads, transition_grads = tagger._gradients(
                symbols[positions], labels[positions]
            )
            norm = np.sqrt(sum((gradient**2).sum() for gradient in weight_grads)) + 1e-6
            learning_rate = 0.02 * min(1, (step + 1) / 20, 2 * (1 - step / steps))
            weight_optimiser.step(
                [gradient / norm for gradient in weight_grads], learning_rate
            )
            # A lower transition learning rate lets emission scores dominate, keeping paths short.
            transition_optimiser.step([transition_grads], learning_rate / 8)
        return tagger

    def _gradients(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[list, np.ndarray]:
        n_windows, length = symbols.shape
        scores, backward = self.network.trace(symbols.T)
        emissions = np.pad(
            scores.transpose(2, 0, 1).reshape(labels.size, -1), ((0, 0), (1, 0))
        )
        emission_grads, transition_grads = likelihood_gradients(
            emissions,
            self.transitions,
            labels.ravel(),
            ChainBatch(np.full(n_windows, length)),
        )
        output_grads = (
            emission_grads[:, 1:].reshape(n_windows, length, -1).transpose(1, 2, 0)
        )
        return backward(output_grads.copy()), transition_grads

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans of each full text in order, independent of the rest of the batch."""
        separator = "\n" * _MARGIN
        lengths = np.array([len(text) for text in texts], np.int64)
        n_windows = -(-lengths // _STRIDE)
        padded = [
            text.ljust(count * _STRIDE, "\n")
            for text, count in zip(texts, n_windows.tolist())
        ]
        offsets = lengths_to_offsets(n_windows * _STRIDE + _MARGIN)[:-1]
        window_starts = offsets.repeat(n_windows) + _STRIDE * ranges(
            0 * n_windows, n_windows
        )
        spans_by_text = [[] for _ in texts]
        if not len(window_starts):
            return spans_by_text
        positions, scores = self._doubtful(
            _encode_symbols(separator.join(["", *padded, ""])), window_starts
        )
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        is_text = positions - offsets[text_ids] < lengths[text_ids]
        positions = positions[is_text]
        text_ids = text_ids[is_text]
        labels = self._best_path(positions, scores[is_text])

        is_boundary = (np.diff(positions) != 1) | (np.diff(labels) != 0)
        starts = np.flatnonzero(
            np.append(True, is_boundary)[: len(labels)] & (labels > 0)
        )
        inclusive_ends = np.flatnonzero(
            np.append(is_boundary, True)[: len(labels)] & (labels > 0)
        )
        for start, last in zip(starts, inclusive_ends):
            span_start = int(positions[start] - offsets[text_ids[start]])
            kind = self.kinds[labels[start] - 1]
            spans_by_text[text_ids[start]].append(
                Span(kind, span_start, span_start + int(last - start) + 1)
            )
        return spans_by_text

    def _doubtful(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions that score above ``_SURELY_OUTSIDE``, and their scores."""
        windows = sliding_window_view(symbols, _STRIDE + 2 * _MARGIN)
        positions = []
        scores = []
        for batch in np.array_split(starts, -(-len(starts) // _WINDOW_BATCH_SIZE)):
            batch_scores = self.network.scores(windows[batch].T, _MARGIN)
            window_ids, timesteps = np.nonzero(
                (batch_scores.max(axis=1) > _SURELY_OUTSIDE).T
            )
            positions.append(batch[window_ids] + timesteps)
            scores.append(batch_scores[timesteps, :, window_ids])
        return np.concatenate(positions), np.concatenate(scores)

    def _best_path(self, positions: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Viterbi-decode each contiguous segment, starting and ending in the outside state."""
        bounds = np.flatnonzero(np.diff(positions, prepend=-2, append=-2) != 1)
        scores = np.pad(scores, ((0, 0), (1, 0)))
        scores[bounds[:-1]] += self.transitions[0]
        scores[bounds[1:] - 1] += self.transitions[:, 0]
        return viterbi(scores, self.transitions, ChainBatch(np.diff(bounds)))

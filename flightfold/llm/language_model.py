"""Linear-chain conditional random field for word-level language identification.

A word is a run of letters, and each line is a separate chain. A word's features are its character
n-grams, prefixes, suffixes and lexicon entry. Learned transitions favour the same language for
adjacent words unless their features indicate otherwise, which disambiguates short words shared by
several languages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from flightfold.llm.batches import (
    to_code_points,
    deduplicate_ragged_rows,
    lengths_to_offsets,
    ranges,
    runs,
    splitmix64,
)
from flightfold.llm.crf import (
    Adam,
    ChainBatch,
    forward_backward,
    likelihood_gradients,
    to_potentials,
)

_HASH_BITS = 17
_AFFIX_LENGTHS = (3, 4)
_EPOCHS = 30
_LEARNING_RATE = 0.08
_WEIGHT_DECAY = 1.0


class TokenizedTexts:
    """Word offsets for a batch of texts, with each word's index among the distinct spellings."""

    def __init__(self, texts: Sequence[str]):
        code_points = to_code_points("\n".join(texts) + "\n")
        lowercase_lookup = np.zeros(code_points.max() + 1, np.uint32)
        lowercase_lookup[code_points] = 1
        for code in np.flatnonzero(lowercase_lookup).tolist():
            lowercase_lookup[code] = (
                ord(chr(code).lower()[0]) if chr(code).isalpha() else 0
            )
        letters = lowercase_lookup[code_points]
        is_letter = letters > 0
        self.starts, self.lengths = runs(is_letter)
        self.spelling, self.letters, self.letter_offsets = deduplicate_ragged_rows(
            letters[is_letter], lengths_to_offsets(self.lengths)
        )
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.text_offsets = np.searchsorted(self.starts, self.text_starts)
        line_ends = np.searchsorted(
            self.starts, np.flatnonzero(code_points == ord("\n"))
        )
        self.lines = ChainBatch(np.diff(line_ends, prepend=0))

    def spelling_hashes(self) -> np.ndarray:
        starts = self.letter_offsets[:-1]
        positions = ranges(0 * starts, np.diff(self.letter_offsets)).astype(np.uint64)
        return np.add.reduceat(
            splitmix64(positions << np.uint64(32) | self.letters), starts
        )


def _extend_hash(state: np.ndarray | int, letters: np.ndarray) -> np.ndarray:
    """Update each hash state with one more letter."""
    return ((state ^ (state >> 15)) + letters) * np.uint32(0x9E3779B1)


class WordFeatures:
    """Feature indices into the weight matrix for each distinct spelling."""

    def __init__(self, words: TokenizedTexts, lexicon: np.ndarray):
        word_lengths = np.diff(words.letter_offsets)
        self._gram_counts = word_lengths + 1
        self._gram_starts = lengths_to_offsets(self._gram_counts)[:-1]
        # Separate the spellings with zeros so that n-grams capture word boundaries.
        padded = np.zeros(self._gram_counts.sum() + 2, np.uint32)
        padded[ranges(self._gram_starts + 1, word_lengths)] = words.letters
        unigrams = _extend_hash(1 << 24, padded[:-2])
        bigrams = _extend_hash(unigrams, padded[1:-1])
        trigrams = _extend_hash(bigrams, padded[2:] * (padded[1:-1] > 0))
        self._grams = [
            gram >> (32 - _HASH_BITS) for gram in (unigrams, bigrams, trigrams)
        ]

        hashes = words.spelling_hashes()
        lexicon_ids = np.searchsorted(lexicon, hashes)
        lexicon_ids[np.append(lexicon, np.uint64(0))[lexicon_ids] != hashes] = len(
            lexicon
        )
        self._whole = [lexicon_ids + 2**_HASH_BITS]
        prefix, suffix = 2 << 24, 3 << 24
        for affix_length in range(1, max(_AFFIX_LENGTHS) + 1):
            offsets = np.minimum(affix_length, self._gram_counts)
            prefix = _extend_hash(prefix, padded[self._gram_starts + offsets])
            suffix = _extend_hash(
                suffix, padded[self._gram_starts + self._gram_counts - offsets]
            )
            if affix_length in _AFFIX_LENGTHS:
                self._whole += [
                    prefix >> (32 - _HASH_BITS),
                    suffix >> (32 - _HASH_BITS),
                ]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        ngram_scores = sum(weights.take(indices, axis=0) for indices in self._grams)
        word_scores = sum(weights.take(indices, axis=0) for indices in self._whole)
        return np.add.reduceat(ngram_scores, self._gram_starts) + word_scores

    def add_gradient(self, gradient: np.ndarray, grad_scores: np.ndarray) -> None:
        """Accumulate one language's per-spelling score gradients into the feature ``gradient``."""
        grad_ngrams = grad_scores.repeat(self._gram_counts)
        for features, values in (
            (self._grams, grad_ngrams),
            (self._whole, grad_scores),
        ):
            for indices in features:
                gradient += np.bincount(indices, values, len(gradient))


def _generate_code_switched_text(
    examples: Sequence[tuple[str, int]],
) -> tuple[str, np.ndarray]:
    """Return text built from shuffled word spans of the examples, and a label for each character."""
    rng = np.random.default_rng(0)
    spans = []
    for text, label in examples:
        tokens = text.split()
        offsets = lengths_to_offsets(rng.integers(3, 30, len(tokens) // 3 + 1)).tolist()
        spans += [
            (" ".join(tokens[a:b]), label)
            for a, b in zip(offsets, offsets[1:])
            if tokens[a:b]
        ]
    spans = [spans[i] for i in rng.permutation(len(spans))]
    mixed_text = "".join(text + " \n"[i % 3 == 2] for i, (text, _) in enumerate(spans))
    labels = np.array([label for _, label in spans], np.int64)
    return mixed_text, labels.repeat([len(text) + 1 for text, _ in spans])


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, str]]) -> "LanguageModel":
        """Fit to ``(text, language)`` pairs by maximum likelihood.

        The examples have no labelled language switches, so each training line mixes spans from
        several of them. The lexicon contains the words that occur more than once.
        """
        languages = tuple(sorted({language for _, language in examples}))
        text, labels = _generate_code_switched_text(
            [(text, languages.index(lang)) for text, lang in examples]
        )
        words = TokenizedTexts([text])
        lexicon = np.unique(words.spelling_hashes()[np.bincount(words.spelling) > 1])
        weights = np.zeros(
            (2**_HASH_BITS + len(lexicon) + 1, len(languages)), np.float32
        )
        transitions = np.zeros((len(languages), len(languages)), np.float32)
        features = WordFeatures(words, lexicon)
        optimiser = Adam([weights, transitions], epsilon=1.0)
        for _ in range(_EPOCHS if len(words.starts) else 0):
            scores = features.scores(weights)[words.spelling]
            grad_scores, grad_transitions = likelihood_gradients(
                scores, transitions, labels[words.starts], words.lines
            )
            grad_weights = _WEIGHT_DECAY * weights.T.copy()
            for gradient, grad_words in zip(grad_weights, grad_scores.T):
                features.add_gradient(gradient, np.bincount(words.spelling, grad_words))
            optimiser.step([grad_weights.T, grad_transitions], _LEARNING_RATE)
        return cls(languages, lexicon, weights, transitions)

    def word_probabilities(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's marginal language probabilities, conditioned on its whole line."""
        if not self.languages or not len(words.starts):
            return np.zeros((len(words.starts), len(self.languages)), np.float32)
        potentials = to_potentials(
            WordFeatures(words, self.lexicon).scores(self.weights)
        )
        word_potentials = potentials.take(words.spelling, axis=0)
        return forward_backward(word_potentials, self.transitions, words.lines)[0]

    def shares(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's expected fraction of words per language, or zeros if it has no words."""
        words = TokenizedTexts(texts)
        word_counts = np.diff(words.text_offsets)
        totals = np.zeros((len(texts), len(self.languages)))
        totals[word_counts > 0] = np.add.reduceat(
            self.word_probabilities(words),
            words.text_offsets[:-1][word_counts > 0],
            dtype=np.float64,
        )
        return np.minimum(totals / np.maximum(word_counts, 1)[:, None], 1)

    def segments(self, texts: Sequence[str]) -> list[list[tuple[int, int, str]]]:
        """Return each text's single-language spans as ``(start, end, language)`` tuples."""
        words = TokenizedTexts(texts)
        spans = [[] for _ in texts]
        if not self.languages:
            return spans
        labels = self.word_probabilities(words).argmax(axis=1)
        text_indices = np.arange(len(texts)).repeat(np.diff(words.text_offsets))
        starts = words.starts - words.text_starts[text_indices]
        run_keys = text_indices * len(self.languages) + labels
        boundaries = np.flatnonzero(np.diff(run_keys, prepend=-1, append=-1))
        for first, last in zip(boundaries[:-1], boundaries[1:] - 1):
            end = int(starts[last] + words.lengths[last])
            spans[text_indices[first]].append(
                (int(starts[first]), end, self.languages[labels[first]])
            )
        return spans

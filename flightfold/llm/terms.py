"""Extract *terms* within a single task: lowercased words and their prefixes (stems).

Stems let a model recognise unseen inflections of a word. A term is a 64-bit hash whose lowest bits
encode its *family*: 0 for a whole word, otherwise the stem length.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from flightfold.llm.batches import (
    to_code_points,
    lengths_to_offsets,
    ranges,
    runs,
    splitmix64,
)

STEM_LENGTHS = range(3, 8)
TERM_FAMILIES = (0, *STEM_LENGTHS)

_FAMILY_MASK = np.uint64(7)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 18
# Letters, marks and digits are word characters. Non-BMP code points, mostly emoji, are separators.
_IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(code_point))[0] in "LMN" for code_point in range(2**16)]
)


def get_term_family(terms: np.ndarray) -> np.ndarray:
    return terms & _FAMILY_MASK


def _make_term_ids(hashes: np.ndarray, family: int) -> np.ndarray:
    return splitmix64(hashes) & ~_FAMILY_MASK | np.uint64(family)


@dataclass(frozen=True)
class Terms:
    """All term occurrences in a batch of texts. ``text`` holds each occurrence's text index."""

    terms: np.ndarray
    text: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Terms":
        lowered = [text.lower() for text in texts]
        code_points = to_code_points(" ".join(lowered))
        in_word = _IS_WORD_CHAR.take(code_points, mode="clip")
        starts, lengths = runs(in_word)
        n_words = np.diff(
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in lowered])
            )
        )
        # Hash each character with its position in the word, so prefix sums give the stem hashes.
        positions = ranges(0 * lengths, lengths).view(np.uint64)
        sums = np.append(
            np.uint64(0),
            np.cumsum(splitmix64(code_points[in_word] + positions * _HASH_MULTIPLIER)),
        )
        word_offsets = lengths_to_offsets(lengths)[:-1]
        all_text_ids = np.arange(len(texts), dtype=np.int32)

        def iter_families() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            offsets, text_ids, sizes = (
                word_offsets,
                all_text_ids.repeat(n_words),
                lengths,
            )
            yield _make_term_ids(sums[offsets + lengths] - sums[offsets], 0), text_ids
            for length in STEM_LENGTHS:
                offsets, text_ids, sizes = (
                    column[sizes >= length] for column in (offsets, text_ids, sizes)
                )
                yield _make_term_ids(
                    sums[offsets + length] - sums[offsets], length
                ), text_ids

        return cls(*map(np.concatenate, zip(*iter_families())), n_words)

    def counts(
        self, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(text index, term index, count)`` arrays for the sorted ``vocabulary``."""
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        shift = np.uint64(64 - _PREFILTER_BITS)
        prefilter[vocabulary >> shift] = True
        candidates = np.flatnonzero(prefilter[(self.terms >> shift).view(np.int64)])
        term_indices = np.minimum(
            np.searchsorted(vocabulary, self.terms[candidates]), len(vocabulary) - 1
        )
        is_match = vocabulary[term_indices] == self.terms[candidates]
        flat_indices = (
            self.text[candidates][is_match].astype(np.int64) * len(vocabulary)
            + term_indices[is_match]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        return *np.divmod(flat_indices, max(len(vocabulary), 1)), counts


def find_word_boundaries(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offset of each word, in code points."""
    starts, lengths = runs(_IS_WORD_CHAR.take(to_code_points(text), mode="clip"))
    return starts, starts + lengths


def whole_word_terms(words: str) -> np.ndarray:
    """Return the sorted, distinct term ids of the given words, excluding stems."""
    terms = Terms.of([words]).terms
    return np.unique(terms[get_term_family(terms) == 0])

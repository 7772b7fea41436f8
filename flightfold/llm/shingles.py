"""Word shingle hashing and exact Jaccard comparison of shingle sets within a single task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flightfold.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    ranges,
    runs,
    splitmix64,
    to_utf8_bytes,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_BATCH_SIZE = 4096


def _hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and hash, computed in eight-byte blocks."""
    data = np.frombuffer(text + b" " * 8, np.uint8)
    starts, lengths = runs((data != 0x20) & (data - np.uint8(0x09) > 4))
    n_blocks = (lengths + 7) // 8
    block_offsets = 8 * ranges(0 * n_blocks, n_blocks)
    remaining = lengths.repeat(n_blocks) - block_offsets
    blocks = np.ndarray(len(text) + 1, "<u8", data, strides=1)[
        starts.repeat(n_blocks) + block_offsets
    ]
    blocks = splitmix64(blocks & _BYTE_MASKS[np.minimum(remaining, 8)])
    positional_hashes = splitmix64(
        blocks + remaining.astype(np.uint64) * _HASH_MULTIPLIER
    )
    return starts, np.add.reduceat(positional_hashes, lengths_to_offsets(n_blocks)[:-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words has one shingle, and a text without words has none. Shingles are
    compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and a percentage from 1 to 100"
            )

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle hashes in order, including duplicates."""
        width = self.shingle_words
        for batch_slice in bounded_slices(texts):
            values = to_utf8_bytes(texts[batch_slice])
            starts, word_hashes = _hash_words(b" ".join(values).lower())
            n_words = np.diff(
                np.searchsorted(
                    starts, lengths_to_offsets([len(v) + 1 for v in values])
                )
            )
            # Zero-pad each text so that a short one still forms one full shingle.
            offsets = lengths_to_offsets(n_words + width)
            padded = np.zeros(offsets[-1] + width, np.uint64)
            padded[ranges(offsets[:-1], n_words)] = word_hashes
            hashes = padded[:-width]
            for i in range(1, width):
                hashes = hashes * _HASH_MULTIPLIER + padded[i : i - width]
            hashes = splitmix64(hashes)
            sizes = np.maximum(n_words - width + 1, n_words > 0)
            for offset, size in zip(offsets.tolist(), sizes.tolist()):
                yield hashes[offset : offset + size]

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return map(sorted_distinct, self.shingles(texts))

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap between a set of this size and any similar set."""
        return -(-self.percent * size // 100)

    def signature_size(self, size: int) -> int:
        """Return the length of the prefix used as a set's signature in prefix filtering.

        This is the maximum number of shingles a similar set can lack, plus a margin. Any shingle
        ordering works, provided all sets use the same one.
        """
        return size - self.least_overlap(size) + self._margin(size)

    def least_hits(self, size: int) -> int:
        """Return the minimum signature overlap between a set of this size and any similar set.

        Both signatures contain the first k shared shingles, where k is the smaller margin.
        """
        return self._margin(self.least_overlap(size))

    @staticmethod
    def _margin(size: int) -> int:
        return 1 + size // 32

    def links(
        self,
        queries: Sequence[np.ndarray],
        members: Sequence[np.ndarray],
        candidate_mask: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidate query-member pairs that meet the similarity threshold.

        A query's overlap with the union of the members is an upper bound on its overlap with each
        one, so individual members are only compared when that bound is high enough.
        """
        sizes = np.array([len(member) for member in members])
        union, shingle_ids = np.unique(np.concatenate(members), return_inverse=True)
        member_ids = np.arange(len(members)).repeat(sizes)
        bitmap = np.zeros((len(union), -(-len(members) // 8)), np.uint8)
        bits = (0x80 >> member_ids % 8).astype(np.uint8)
        np.add.at(bitmap.ravel(), shingle_ids * bitmap.shape[1] + member_ids // 8, bits)

        is_similar = np.zeros_like(candidate_mask)
        for i in np.flatnonzero(candidate_mask.any(axis=1)):
            query = queries[i]
            rows = np.minimum(np.searchsorted(union, query), len(union) - 1)
            rows = rows[union[rows] == query]
            if len(rows) < max(self.least_overlap(len(query)), 1):
                continue
            overlap = np.zeros_like(sizes)
            for start in range(0, len(rows), _BATCH_SIZE):
                membership = np.unpackbits(
                    bitmap[rows[start : start + _BATCH_SIZE]], 1, len(members)
                )
                overlap += membership.sum(axis=0, dtype=np.uint16)
            is_similar[i] = 100 * overlap >= self.percent * (
                len(query) + sizes - overlap
            )
        return is_similar & candidate_mask

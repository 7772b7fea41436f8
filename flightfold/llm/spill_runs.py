"""Sorted, compressed runs of pair-document records, and their k-way merge.

A *pair* packs two token ids into one integer, with side A in the high bits, so pairs sort by A id
first. A run has two independently readable sections. The *tally* stores each distinct pair with
its document count. The *records* are posting lists: for each pair, the documents that contain it
and its link count in each. Tallies can be merged on their own, so counting never reads the records.
"""

import heapq
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from zstandard import compress, decompress

TOKEN_ID_BITS = 20
DOCUMENT_BITS = 64 - 2 * TOKEN_ID_BITS
_ENTRIES_AT_ONCE = 1024


def pack_columns(*columns: np.ndarray) -> bytes:
    """Byte-shuffle and compress equal-length columns of mostly small integers."""
    byte_planes = np.array(columns, "<u8").reshape(-1, 1).view(np.uint8).T
    return compress(byte_planes.tobytes(), level=1)


def unpack_columns(packed: bytes, columns: int = 2) -> np.ndarray:
    byte_planes = np.frombuffer(decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.copy().view("<i8").reshape(columns, -1)


def _pack_pair_counts(pairs: np.ndarray, doc_counts: np.ndarray) -> bytes:
    return pack_columns(np.diff(pairs, prepend=pairs.dtype.type(0)), doc_counts)


def unpack_pair_counts(tally: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a tally into its sorted pairs and their document counts."""
    deltas, doc_counts = unpack_columns(tally)
    return np.cumsum(deltas), doc_counts


def _run_lengths(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))[
        : len(sorted_values)
    ]
    return starts, np.diff(starts, append=len(sorted_values))


class SpillBuffer:
    """Buffers the records of consecutive documents, partitioned by the low bits of their A id."""

    def __init__(self, radix_bits: int):
        self.documents = self.records = 0
        self._parts = [[] for _ in range(2**radix_bits)]

    def add(self, link_a: np.ndarray, link_b: np.ndarray, n_links: np.ndarray) -> None:
        """Buffer a batch of links, where ``n_links`` gives the number of links per document."""
        if max(link_a.max(initial=0), link_b.max(initial=0)) >> TOKEN_ID_BITS:
            raise ValueError(f"token ids must be below {2**TOKEN_ID_BITS}")
        doc_indices = np.arange(
            self.documents, self.documents + len(n_links), dtype=np.uint64
        )
        pairs = link_a.astype(np.uint64) << TOKEN_ID_BITS | link_b
        links = np.sort(pairs << DOCUMENT_BITS | doc_indices.repeat(n_links))
        starts, link_counts = _run_lengths(links)
        records = links[starts]
        link_counts = link_counts.astype(np.uint32)
        partition_ids = (
            records >> TOKEN_ID_BITS + DOCUMENT_BITS & len(self._parts) - 1
        ).astype(np.uint16)
        order = np.argsort(partition_ids, kind="stable")
        for start, size in zip(*_run_lengths(partition_ids[order])):
            indices = order[start : start + size]
            self._parts[partition_ids[indices[0]]].append(
                (records[indices], link_counts[indices])
            )
        self.documents += len(n_links)
        self.records += len(records)

    def runs(self) -> Iterator[tuple[int, bytes, bytes]]:
        """Yield ``(partition_id, tally, records)`` for each non-empty partition."""
        for partition_id, chunks in enumerate(self._parts):
            if chunks:
                records, link_counts = map(np.concatenate, zip(*chunks))
                order = np.argsort(records, kind="stable")
                pairs, doc_indices = np.divmod(
                    records[order], np.uint64(2**DOCUMENT_BITS)
                )
                starts, doc_counts = _run_lengths(pairs)
                deltas = np.diff(doc_indices, prepend=np.uint64(0))
                deltas[starts] = doc_indices[starts]
                yield partition_id, _pack_pair_counts(
                    pairs[starts], doc_counts
                ), pack_columns(deltas, link_counts[order])


def _iter_pair_counts(tally: bytes) -> Iterator[tuple[int, int]]:
    pairs, doc_counts = unpack_pair_counts(tally)
    for start in range(0, len(pairs), _ENTRIES_AT_ONCE):
        batch_slice = slice(start, start + _ENTRIES_AT_ONCE)
        yield from zip(pairs[batch_slice].tolist(), doc_counts[batch_slice].tolist())


def merge_pair_counts(tallies: Iterable[bytes]) -> bytes:
    """Combine tallies with a heap-based k-way merge, summing the document counts of each pair."""
    pairs, doc_counts = array("q"), array("q")
    for pair, entries in groupby(
        heapq.merge(*map(_iter_pair_counts, tallies)), itemgetter(0)
    ):
        pairs.append(pair)
        doc_counts.append(sum(count for _, count in entries))
    return _pack_pair_counts(np.array(pairs), np.array(doc_counts))


class PairCounts:
    """Corpus-wide document counts for the pairs in one partition.

    Pairs with the same A id are adjacent, and ``is_best`` flags those with its highest count.
    """

    def __init__(self, tally: bytes):
        self.pairs, self.documents = unpack_pair_counts(tally)
        starts, sizes = _run_lengths(self.pairs >> TOKEN_ID_BITS)
        self.is_best = self.documents == np.maximum.reduceat(
            self.documents, starts
        ).repeat(sizes)

    def contributions(self, tally: bytes, records: bytes) -> np.ndarray:
        """Return a run's partial aggregates for each document.

        Row 0 counts the ``is_best`` links; row 1 sums the corpus-wide document counts of all links.
        """
        pairs, doc_counts = unpack_pair_counts(tally)
        deltas, link_counts = unpack_columns(records)
        prefix_sums = np.cumsum(deltas)
        starts = np.cumsum(doc_counts) - doc_counts
        doc_indices = prefix_sums - (prefix_sums - deltas)[starts].repeat(doc_counts)
        pair_indices = np.searchsorted(self.pairs, pairs).repeat(doc_counts)
        totals = np.zeros((2, doc_indices.max() + 1), np.int64)
        np.add.at(totals[0], doc_indices, link_counts * self.is_best[pair_indices])
        np.add.at(totals[1], doc_indices, link_counts * self.documents[pair_indices])
        return totals

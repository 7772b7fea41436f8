"""Test that sequence packing preserves the reference tokenizer's ids and leaves little padding."""

import os
from itertools import groupby
from operator import itemgetter
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightfold.llm.differencing import partition_balanced, pack_windows, reduce_padding
from flightfold.llm.packing import SequencePacker, assemble_sequences
from flightfold.llm.queries import packed_pieces
from flightfold.llm.tokenizing import Encoder, Vocabulary
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, read, stored


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(
    texts: list[str | None], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def group_into_sequences(pieces: list[dict], capacity: int) -> dict[int, list[dict]]:
    ordered = sorted(pieces, key=itemgetter("sequence_id", "offset"))
    sequences = {
        key: list(group) for key, group in groupby(ordered, itemgetter("sequence_id"))
    }
    for group in sequences.values():
        ends = np.cumsum([piece["length"] for piece in group]).tolist()
        assert [piece["offset"] for piece in group] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_tokenizers_library(name):
    rng = Random(0)
    fragments = [*"    \n\t\r\x0b\x1c\x85  　'.1aé中😀\x00", "'s", "'ll", "the", "The"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    texts += ["a <|endoftext|> b", ""]
    actual = Encoder(Vocabulary.load(tokenizer_file(name))).encode(texts)
    assert [ids.tolist() for ids in actual] == encode_texts(texts, name)


def test_differencing_outperforms_greedy_partitioning():
    assert sorted(total for total, _ in partition_balanced([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(
        total for total, _ in partition_balanced([5, 5, 5, 4, 4, 3, 3, 1], 3)
    ) == [9, 10, 11]
    assert len(pack_windows([6, 6, 6], 10)) == 3


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_assigns_each_item_to_one_window_within_capacity(lengths):
    windows = pack_windows(lengths, 20)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in window) <= 20 for window in windows)


def reference_differencing(lengths: list[int], num_windows: int) -> list[int]:
    """Compute window totals with Karmarkar-Karp differencing on fully materialized partitions."""
    partitions = [
        (item, [0] * (num_windows - 1) + [length])
        for item, length in enumerate(lengths)
    ]
    while len(partitions) > 1:
        partitions.sort(key=lambda entry: (entry[1][0] - entry[1][-1], entry[0]))
        (item, left), (_, right), *partitions = partitions
        partitions.append((item, sorted(a + b for a, b in zip(left, reversed(right)))))
    return [total for total in partitions[0][1] if total]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 99), min_size=1, max_size=40), st.integers(2, 9))
def test_differencing_matches_reference(lengths, count):
    totals = sorted(total for total, _ in partition_balanced(lengths, count))
    assert totals == reference_differencing(lengths, count)


@pytest.mark.parametrize("lengths", [[700], [1025], [1100], range(800, 1400)])
def test_splits_poorly_fitting_items_to_reduce_padding(lengths):
    lengths = Random(0).choices(lengths, k=2700)
    windows = reduce_padding(
        pack_windows(lengths, 2048), lengths, 2048, max_padding=0.01
    )
    assert sum(lengths) >= 0.99 * 2048 * len(windows)
    assert max(sum(length for *_, length in window) for window in windows) <= 2048
    covered = [0] * len(lengths)
    for item, start, length in sorted(piece for window in windows for piece in window):
        assert start == covered[item] and length > 0
        covered[item] += length
    assert covered == lengths


def test_does_not_split_items_that_fit_well():
    assert reduce_padding([[0, 1], [2]], [6, 4, 9], 10, 0.01) == [
        [(2, 0, 9)],
        [(0, 0, 6), (1, 0, 4)],
    ]


@pytest.mark.parametrize(
    "texts",
    [None, [" the" * 1099] * 200, ["\n" * 1_000_000, f"a{' ' * 1_200_000}b"]],
    ids=["sample", "just over half", "endless white space"],
)
def test_packs_all_document_tokens_with_little_padding(spark, sample, tmp_path, texts):
    location = stored(tmp_path, "documents", [*enumerate(texts)]) if texts else sample
    doc_ids, texts, *_ = zip(*read(location, "documents"))
    expected = {doc_id: [*ids, 1] for doc_id, ids in zip(doc_ids, encode_texts(texts))}
    pieces = rows(packed_pieces(spark, location))
    token_counts = dict.fromkeys(doc_ids, 0)
    for doc_id, start, length, checksum, total, *_ in sorted(
        tuple(p.values()) for p in pieces
    ):
        assert (start, total) == (token_counts[doc_id], len(expected[doc_id]))
        assert checksum == crc32(as_bytes(expected[doc_id][start : start + length]))
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert sum(token_counts.values()) >= 0.99 * 2048 * len(
        group_into_sequences(pieces, 2048)
    )


def test_edge_case_and_duplicate_rows_across_multiple_pools(scattered):
    records = [*enumerate(EDGE_CASE_TEXTS), *[(None, "the same again")] * 300]
    packer = SequencePacker(tokenizer_file(), end_id=7, capacity=64, pool_pieces=200)
    packed = packer.pack(create_df(scattered, "documents", records))
    pieces = rows(packed)
    for doc_id, ids in enumerate(encode_texts(EDGE_CASE_TEXTS)):
        doc_pieces = sorted(
            (p["start"], p["ids"]) for p in pieces if p["doc_id"] == doc_id
        )
        assert b"".join(part for _, part in doc_pieces) == as_bytes([*ids, 7])
    pool_ids = [
        piece["sequence_id"] >> 24 for piece in pieces if piece["doc_id"] is None
    ]
    assert len(pool_ids) == 300 and len(set(pool_ids)) > 3
    sequences = group_into_sequences(pieces, 64)
    assert {
        row["sequence_id"]: row["ids"] for row in rows(assemble_sequences(packed))
    } == {
        key: b"".join(piece["ids"] for piece in group)
        for key, group in sequences.items()
    }
    assert packer.pack(create_df(scattered, "documents", [])).isEmpty()

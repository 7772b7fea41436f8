"""Aligns two tokenizations of the same texts by byte offset, within a single task.

Side A is a byte-level BPE and side B is a SentencePiece model. Token boundaries shared by both
sides split a text into *groups*, and each pair of tokens with overlapping bytes is a *link*. The
texts in a batch are concatenated, which is safe because each ends at a shared token boundary.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from flightfold.llm.batches import lengths_to_offsets
from flightfold.llm.tokenizing import Encoder, Vocabulary, token_to_bytes


class _VocabularyLookup:
    """Maps each token id to the token's bytes and to the id's decimal digits."""

    def __init__(self, spellings: Sequence[bytes]):
        self._bytes = np.array(spellings, object)
        self.sizes = np.array([len(token) for token in spellings])
        # Digits are padded with null bytes, with one extra byte reserved for a separator.
        width = len(str(len(spellings))) + 1
        self.digits = (
            np.arange(len(spellings)).astype(f"S{width}")[:, None].view(np.uint8)
        )

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(self._bytes[ids].tolist())


@dataclass(frozen=True)
class _Side:
    """One tokenizer's output for a batch: token ids, end offsets and token counts per text."""

    ids: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    spellings: _VocabularyLookup

    @classmethod
    def of(cls, encoded: Sequence[np.ndarray], spellings: _VocabularyLookup) -> "_Side":
        ids, counts = np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        return cls(ids, np.cumsum(spellings.sizes[ids]), counts, spellings)

    def written(self, is_group_end: np.ndarray, terminator: str) -> np.ndarray:
        chars = self.spellings.digits[self.ids]
        chars[:, -1] = np.where(is_group_end, ord(terminator), ord(","))
        return chars


@dataclass(frozen=True)
class Alignment:
    """Per-text counts and ``groups`` (as ``a1,a2|b1;a3|b2,b3``), and the token ids of each link."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[bytes]
    link_a: np.ndarray
    link_b: np.ndarray

    @property
    def n_links(self) -> np.ndarray:
        return self.n_a + self.n_b - self.n_groups

    def digests(self) -> list[str]:
        return [sha256(groups).hexdigest() if groups else "" for groups in self.groups]


def _align_tokens(a: _Side, b: _Side) -> Alignment:
    """Align both sides, with one link per span between consecutive boundaries of either side."""
    end_flags = np.zeros(a.ends.max(initial=0) + 1, np.uint8)
    end_flags[a.ends] = 1
    end_flags[b.ends] |= 2
    boundaries = end_flags[end_flags > 0]
    token_a, token_b = (
        np.cumsum(is_end) - is_end for is_end in (boundaries != 2, boundaries != 1)
    )

    is_group_end_a = end_flags[a.ends] == 3
    is_group_end_b = end_flags[b.ends] == 3
    groups_before = lengths_to_offsets(is_group_end_a)
    group_b = lengths_to_offsets(is_group_end_b)[:-1]
    group_ends_a = np.flatnonzero(is_group_end_a) + 1
    group_ends_b = np.flatnonzero(is_group_end_b) + 1
    chars_a = a.written(is_group_end_a, "|")
    chars_b = b.written(is_group_end_b, ";")
    chars = np.zeros(
        (len(a.ids) + len(b.ids), max(chars_a.shape[1], chars_b.shape[1])), np.uint8
    )
    b_tokens_before = np.append(0, group_ends_b)[groups_before[:-1]]
    chars[np.arange(len(a.ids)) + b_tokens_before, : chars_a.shape[1]] = chars_a
    chars[np.arange(len(b.ids)) + group_ends_a[group_b], : chars_b.shape[1]] = chars_b
    groups = [
        chars[start:stop].tobytes().translate(None, b"\0")[:-1]
        for start, stop in pairwise(lengths_to_offsets(a.counts + b.counts).tolist())
    ]
    n_groups = np.diff(groups_before[lengths_to_offsets(a.counts)])
    return Alignment(
        a.counts, b.counts, n_groups, groups, a.ids[token_a], b.ids[token_b]
    )


class Aligner:
    """Aligns the output of two tokenizers, each built from the contents of its model file."""

    def __init__(self, vocabulary: Vocabulary, sentencepiece_model: bytes):
        self._a = Encoder(vocabulary, specials_as_text=True)
        self._b = SentencePieceProcessor(model_proto=sentencepiece_model)
        token_to_id = json.loads(vocabulary.definition)["model"]["vocab"]
        id_to_token = {i: token for token, i in token_to_id.items()}
        self._spellings = (
            _VocabularyLookup(
                [
                    token_to_bytes(id_to_token.get(i, ""))
                    for i in range(max(id_to_token) + 1)
                ]
            ),
            _VocabularyLookup([self._piece_bytes(i) for i in range(len(self._b))]),
        )

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self._b.id_to_piece(piece_id)
        if self._b.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace("▁", " ").encode()

    def align(self, texts: Sequence[bytes]) -> Alignment:
        """Tokenize and align a batch of texts.

        A text yields no tokens if it is empty, or if either side does not decode back to the text
        with a leading space.
        """
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = []
        for raw, text, ids in zip(
            texts, decoded, self._a.encode([f" {s}" for s in decoded])
        ):
            pair = ids, np.array(self._b.encode(text), np.uint32)
            round_trips = {
                vocab.spell(ids) for vocab, ids in zip(self._spellings, pair)
            }
            encodings.append(
                pair if raw and round_trips == {b" " + raw} else (ids[:0], ids[:0])
            )
        return _align_tokens(*map(_Side.of, zip(*encodings), self._spellings))

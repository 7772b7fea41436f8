"""Batch tokenization that produces exactly the same ids as the ``tokenizers`` library.

Plain byte-level BPE never merges across the start of a word, so each distinct word in a batch is
encoded once and its ids are reused for every occurrence. Other tokenizer types, and texts that
contain an added token or a very long word, fall back to the library.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from flightfold.llm.batches import deduplicate_ragged_rows, lengths_to_offsets, ranges

# The split pattern used by the byte-level pre-tokenizer.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that never start a whitespace character in UTF-8.
_IS_NON_SPACE_START = np.array(
    [b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)]
)
# The pre-tokenizer regex backtracks over whitespace and fails on very long runs of it.
_MAX_WORD_BYTES = 2**14

# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
]
_UNICODE_TO_BYTE = {256 + i: byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)}


def token_to_bytes(token: str) -> bytes:
    """Convert a token from a byte-level vocabulary to its raw bytes."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1", errors="replace")


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by non-whitespace, covering all but the last byte."""
    return (data[:-1] == 0x20) & _IS_NON_SPACE_START[data[1:]]


def _has_long_word(text: str) -> bool:
    if 4 * len(text) <= _MAX_WORD_BYTES:
        return False
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.flatnonzero(_word_start_mask(data))
    return np.diff(starts, prepend=0, append=len(data)).max() > _MAX_WORD_BYTES


def _merge_ranks(definition: dict) -> dict[bytes, int]:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return {}."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(definition.get(step) for step in ("normalizer", "truncation", "padding"))
        or any(model.get(option) for option in unsupported_options)
        or "merges" not in model
    ):
        return {}
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return {}
    return {
        token_to_bytes(token): token_id
        for token, token_id in model["vocab"].items()
        if token_id < 256 + len(merge_ids)
    }


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, shipped to executors that may not have access to it."""

    definition: str
    ranks: dict[bytes, int]
    added_tokens: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        text = Path(path).read_text(encoding="utf-8")
        definition = json.loads(text)
        added_tokens = tuple(
            token["content"] for token in definition.get("added_tokens", [])
        )
        return cls(text, _merge_ranks(definition), added_tokens)


class Encoder:
    """Encodes texts within a single task, without adding special tokens.

    With ``specials_as_text``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, vocabulary: Vocabulary, specials_as_text: bool = False):
        self._vocabulary = vocabulary
        self._specials_as_text = specials_as_text
        self._library = None
        if ranks := vocabulary.ranks:
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(len(ranks), np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        plain_mask = list(map(self._is_plain, texts))
        plain_ids = iter(
            self._by_word(
                [text for text, is_plain in zip(texts, plain_mask) if is_plain]
            )
        )
        return [
            next(plain_ids) if is_plain else self._by_library(text)
            for text, is_plain in zip(texts, plain_mask)
        ]

    def _is_plain(self, text: str) -> bool:
        has_added_token = any(token in text for token in self._vocabulary.added_tokens)
        return (
            bool(self._vocabulary.ranks)
            and not has_added_token
            and not _has_long_word(text)
        )

    def _by_library(self, text: str) -> np.ndarray:
        if not self._library:
            self._library = Tokenizer.from_str(self._vocabulary.definition)
            self._library.encode_special_tokens = self._specials_as_text
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _by_word(self, texts: list[str]) -> list[np.ndarray]:
        encoded = [text.encode() for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        if not len(data):
            return [np.zeros(0, np.uint32)] * len(texts)
        text_offsets = lengths_to_offsets([len(text) for text in encoded])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _word_start_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_idx, *unique_words = deduplicate_ragged_rows(data, word_offsets)
        ids, starts, lengths = self._encode_words(*unique_words)
        token_counts = lengths[word_idx]
        text_ends = lengths_to_offsets(token_counts)[
            np.searchsorted(word_offsets, text_offsets[1:-1])
        ]
        return np.split(ids[ranges(starts[word_idx], token_counts)], text_ends)

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ``(ids, starts, lengths)``: all token ids, and each word's range within them.

        The pre-tokenizer always splits before a space followed by non-whitespace, so words that
        start this way can be encoded in a single call.
        """
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        forced_splits = starts[
            (data[starts] != 0x20) | ~_IS_NON_SPACE_START[second_bytes]
        ]
        splits = [0, *forced_splits.tolist(), len(data)]
        raw = data.tobytes()
        chunks = [
            raw[start:end].decode()
            for start, end in zip(splits, splits[1:])
            if start < end
        ]
        ids = np.concatenate(
            [
                self._merger.encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
            ]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return ids, token_offsets[:-1], np.diff(token_offsets)

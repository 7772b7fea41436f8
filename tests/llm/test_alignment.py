"""Test alignment groups, links and corpus counts against both tokenizers and a Python reference."""

from collections import Counter
from dataclasses import replace
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flightfold.llm.queries import default_tokenizer_pair, token_alignments
from flightfold.llm.spill_runs import (
    TOKEN_ID_BITS,
    PairCounts,
    SpillBuffer,
    merge_pair_counts,
)
from tests.compare import assert_same_rows, rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, read


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    pair = default_tokenizer_pair()
    byte_bpe = Tokenizer.from_file(pair.byte_bpe_file)
    byte_bpe.encode_special_tokens = True
    return byte_bpe, SentencePieceProcessor(model_file=pair.piece_model_file)


def get_token_spans(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Return ``(id, start, end)`` spans per tokenizer. Byte-level tokens use one char per byte."""
    byte_bpe, sp = tokenizers()
    a = byte_bpe.encode(f" {text}", add_special_tokens=False)
    b = sp.encode(text or "")
    piece_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp.is_byte(n)
            else piece.replace("▁", " ").encode()
        )
        for n, piece in zip(b, map(sp.id_to_piece, b))
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [[], []]
    return [
        [
            (n, *span)
            for n, span in zip(ids, pairwise(accumulate(map(len, tokens), initial=0)))
        ]
        for ids, tokens in ((a.ids, a.tokens), (b, piece_bytes))
    ]


def reference_alignment(text: str | None) -> tuple[list[dict], list[tuple[int, int]]]:
    """Return the alignment groups and links (token pairs with overlapping byte spans)."""
    a, b = get_token_spans(text)
    boundaries = {end for *_, end in a} & {end for *_, end in b}
    groups = [{"a": [], "b": []} for _ in boundaries]
    for name, side in (("a", a), ("b", b)):
        group_index = 0
        for token_id, _, end in side:
            groups[group_index][name].append(token_id)
            group_index += end in boundaries
    tokens_by_byte = (
        [token for token in side for _ in range(*token[1:])] for side in (a, b)
    )
    return groups, [
        (left[0], right[0]) for left, right in set(zip(*tokens_by_byte, strict=True))
    ]


def reference_alignment_counts(records: list[tuple]) -> tuple[list[dict], list[tuple]]:
    alignments = [reference_alignment(row[1]) for row in records]
    counts = Counter(pair for _, links in alignments for pair in set(links))
    max_counts = {a: count for (a, _), count in reversed(counts.most_common())}

    def summarize(doc_id: int, groups: list[dict], links: list[tuple]) -> dict:
        sides = ([",".join(map(str, group[side])) for side in "ab"] for group in groups)
        serialized = ";".join(map("|".join, sides))
        return dict(
            doc_id=doc_id,
            n_a=sum(len(group["a"]) for group in groups),
            n_b=sum(len(group["b"]) for group in groups),
            n_groups=len(groups),
            n_links=len(links),
            n_best=sum(counts[pair] == max_counts[pair[0]] for pair in links),
            count_sum=sum(counts[pair] for pair in links),
            groups_sha256=serialized and sha256(serialized.encode()).hexdigest(),
        )

    pairs = sorted(
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    )
    return [
        summarize(row[0], *alignment) for row, alignment in zip(records, alignments)
    ], pairs


def make_edge_case_documents() -> list[tuple]:
    rng = Random(0)
    fragments = [
        *"   \n\t\x85　'.1aé中😀\x00",
        "'s",
        "the",
        "<s>",
        "<|endoftext|>",
        "<0x41>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a ▁ b",
        " " * 30_000,
        *(generate_text(rng, 50, "cc") for _ in range(60)),
    ]
    return [
        *enumerate(texts),
        *[(7, "the same again")] * 200,
        (None, "nameless"),
        (None, None),
    ]


def test_sample_matches_python_reference(spark, data_folder):
    sample = str(data_folder / "sf0.001")
    expected, _ = reference_alignment_counts(read(sample, "documents"))
    actual = token_alignments(spark, sample)
    assert actual.columns == list(expected[0])
    assert_same_rows(actual, expected)


def test_edge_cases_with_multiple_spills_and_merge_passes(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    pair = replace(default_tokenizer_pair(), spill_records=200, radix_bits=2, fan_in=3)
    corpus = pair.count_links(
        create_df(session, "documents", make_edge_case_documents())
    )
    expected_documents, expected_pairs = reference_alignment_counts(
        make_edge_case_documents()
    )
    assert corpus.shards > pair.fan_in
    assert_same_rows(corpus.documents(), expected_documents)
    assert values(corpus.pair_counts()) == expected_pairs


def test_merged_batch_counts_match_full_corpus(spark, tmp_path):
    records = make_edge_case_documents()
    pair = replace(default_tokenizer_pair(), radix_bits=2, fan_in=2)
    batches = {
        f"{tmp_path}/[{n}]": batch
        for n, batch in enumerate([records[::2], [], records[1::2]])
    }
    for folder, batch in batches.items():
        pair.write_links(create_df(spark, "documents", batch), folder)
    corpus, (expected_documents, expected_pairs) = pair.read_links(
        spark, list(batches)
    ), reference_alignment_counts(records)
    assert_same_rows(corpus.documents(), expected_documents)
    assert values(corpus.pair_counts()) == expected_pairs
    with pytest.raises(ValueError, match="radix"):
        replace(pair, radix_bits=3).read_links(spark, list(batches))


def test_groups_contain_token_ids_from_both_tokenizers(spark):
    records = make_edge_case_documents()[:312]
    actual = rows(
        default_tokenizer_pair().groups(create_df(spark, "documents", records))
    )
    expected = {doc_id: reference_alignment(text)[0] for doc_id, text in records}
    assert {row["doc_id"]: row["groups"] for row in actual} == expected


def test_tied_pairs_are_both_best_and_counted_once_per_document():
    buffers = [SpillBuffer(radix_bits=0), SpillBuffer(radix_bits=0)]
    buffers[0].add(
        np.uint32([5, 5, 5, 5]), np.uint32([1, 1, 2, 3]), np.array([3, 0, 1])
    )
    buffers[1].add(np.uint32([5, 5]), np.uint32([2, 1]), np.array([2]))
    runs = [run for buffer in buffers for _, *run in buffer.runs()]
    counts = PairCounts(merge_pair_counts(run_counts for run_counts, _ in runs))
    assert (counts.documents.tolist(), counts.is_best.tolist()) == (
        [2, 2, 1],
        [True, True, False],
    )
    assert counts.contributions(*runs[0]).tolist() == [[3, 0, 0], [6, 0, 1]]
    with pytest.raises(ValueError):
        buffers[0].add(np.uint32([2**TOKEN_ID_BITS]), np.uint32([0]), np.array([1]))


@pytest.mark.parametrize("listed", [[], [(1, None), (2, "")]])
def test_no_documents_or_no_tokens(spark, listed):
    corpus = default_tokenizer_pair().count_links(create_df(spark, "documents", listed))
    assert values(corpus.documents()) == [
        (doc_id, *[0] * 6, "") for doc_id, _ in listed
    ]
    assert corpus.pair_counts().isEmpty()

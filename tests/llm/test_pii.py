"""Test PII patterns against reference regexes and evaluate the tagger on held-out spans.

All addresses and numbers are synthetic.
"""

import re
from hashlib import sha256
from random import Random

import pytest

from flightfold.llm import queries, span_tagger
from flightfold.llm.pii import fit_tagger, mask_documents, detect_pii_spans
from flightfold.llm.pii_examples import generate_synthetic_examples
from flightfold.llm.pii_patterns import Span, pattern_spans
from flightfold.llm.span_tagger import SpanTagger
from tests.compare import rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, read, stored

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def spans_by_hand(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_digits = "".join(
            str(digit << i % 2) for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, sample) -> SpanTagger:
    return fit_tagger(queries.read_table(spark, sample, "documents"))


def test_pattern_spans_match_reference():
    rng = Random(0)
    fragments = [
        *"a1.@_+- (é",
        "a@b.c",
        "0255.",
        "256.",
        "10.",
        "+1555",
        "4111 1111 1111 1111",
        "55501",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(8000)]
    expected = list(map(spans_by_hand, texts))
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_PATTERNS)
    assert list(map(pattern_spans, texts)) == expected


def test_patterns_scan_long_inputs_in_linear_time():
    assert pattern_spans("a" * 500_000 + "@ " + "1" * 500_000 + ".1.1.1") == []


def test_tagger_detects_held_out_spans(tagger):
    texts, expected = zip(
        *generate_synthetic_examples([generate_text(Random(1), 3000)], count=40, seed=9)
    )
    predicted = tagger.tag(texts)
    true_positives = sum(
        len(set(spans) & set(truth)) for spans, truth in zip(predicted, expected)
    )
    assert true_positives >= 0.95 * sum(
        map(len, expected)
    ) and true_positives >= 0.9 * sum(map(len, predicted))


# PII formats excluded from the tagger's training data.
UNSEEN_PII_FORMATS = {
    "email": ("W(at)W(dot)T", "W_W [at] W-W [dot] T", "W.W (at) W.T", "W##[at]W.T"),
    "ip": ("2HHH:HHHH::H", "2HHH:HH:HHH:H:HHHH:HHH:HH:HHHH", "B.B.B[.]B"),
    "card": ("N###-######-#####", "N### #### #### #### ###", "N####### ########"),
    "phone": (
        "(N##)N##-####",
        "1 (N##) N##-####",
        "0N### ######",
        "0N-##-##-##-##",
        "N##/N##-####",
    ),
}


def test_detection_generalizes_to_unseen_formats(spark, tagger):
    examples = generate_synthetic_examples(
        [generate_text(Random(1), 3000)], 40, seed=9, spellings=UNSEEN_PII_FORMATS
    )
    documents_df = create_df(
        spark, "documents", [(n, text) for n, (text, _) in enumerate(examples)]
    )
    tagged_df = documents_df.select(
        "doc_id", detect_pii_spans(documents_df.text, tagger).alias("spans")
    )
    predicted = set(
        values(
            tagged_df.selectExpr("doc_id", "inline(spans)"), "doc_id", "start", "end"
        )
    )
    expected = {
        (n, *span[1:]) for n, (_, spans) in enumerate(examples) for span in spans
    }
    precision, recall = (
        len(predicted & expected) / len(spans) for spans in (predicted, expected)
    )
    assert precision > 0.95 and recall > 0.8


def test_pruned_decoding_closely_matches_full_decoding(tagger, monkeypatch):
    texts = [
        text
        for text, _ in generate_synthetic_examples(
            [generate_text(Random(3), 3000)], count=20, seed=4
        )
    ]
    pruned = {(n, span) for n, spans in enumerate(tagger.tag(texts)) for span in spans}
    monkeypatch.setattr(span_tagger, "_SURELY_OUTSIDE", float("-inf"))
    unpruned = {
        (n, span) for n, spans in enumerate(tagger.tag(texts)) for span in spans
    }
    assert len(pruned ^ unpruned) <= 0.01 * len(unpruned)


def test_tagger_trained_on_names_masks_short_names(spark):
    rng, examples = Random(0), []
    for name in ("Alice", "Robert", "Jo") * 100:
        prefix = f"{generate_text(rng, rng.randint(1, 4))} "
        examples.append(
            (f"{prefix}{name} kato", [Span("name", len(prefix), len(prefix + name))])
        )
    documents_df = create_df(
        spark, "documents", [(1, "kato Alice muki Robert rano Jo kato")]
    )
    masked_df = mask_documents(documents_df, SpanTagger.fit(examples, steps=300))
    assert values(masked_df, "text") == [("kato <NAME> muki <NAME> rano <NAME> kato",)]


def test_span_is_detected_once_across_window_boundaries(tagger):
    email = "kemi [at] postbox [dot] org"
    filler = generate_text(Random(2), 200)
    texts = [f"{filler[:length]} {email} {filler}" for length in range(220, 260)]
    assert tagger.tag(texts) == [
        [Span("email", n, n + len(email))] for n in range(221, 261)
    ]


def test_report_includes_all_pattern_spans_with_few_extra_detections(
    spark, sample, tagger, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "fit_tagger", lambda _: tagger)
    documents = read(sample, "documents") + [
        (-1, None),
        (-2, "😀 a@b.c +37828224631 0005"),
    ]
    report_rows = rows(
        queries.personal_data(spark, stored(tmp_path, "documents", documents))
    )
    texts = {row[0]: row[1] for row in documents}
    docs_with_extra_spans = 0
    assert len(report_rows) == len(texts)
    for row in report_rows:
        spans = spans_by_hand(texts[row["doc_id"]] or "")
        serialized = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(",".join(serialized).encode()).hexdigest()
        assert all(
            row[f"n_{k}"] == [span[0] for span in spans].count(k)
            for k in REFERENCE_PATTERNS
        )
        assert set(serialized) <= set(row["spans"].split(","))
        docs_with_extra_spans += row["spans"] != ",".join(serialized)
    assert docs_with_extra_spans <= 2


def test_masks_pii_and_preserves_other_text(spark, tagger):
    expected = {
        "kato ann@example.org, 10.0.0.1 muki": "kato <EMAIL>, <IP> muki",
        "kato (415) 555-0132 muki": "kato <PHONE> muki",
        "kato 2001:db8:85a3::8a2e:370:7334 muki": "kato <IP> muki",
        "kato 4111.1111.1111.1111 muki": "kato <CARD> muki",
        "kato +37828224631 0005": "kato <PHONE>",
    }
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "on 2024-03-15 10:30:00 v2.10.4 cost $19.99",
        "no 4111111111111112",
    ]
    expected |= {text: text for text in non_pii_texts}
    documents_df = create_df(
        spark, "documents", [*enumerate(expected), (None, None), (None, None)]
    )
    masked_df = mask_documents(documents_df, tagger)
    assert masked_df.columns == documents_df.columns
    assert dict(values(masked_df, "doc_id", "text")) == dict(
        enumerate(expected.values())
    ) | {None: None}
    assert mask_documents(documents_df.limit(0), tagger).isEmpty()

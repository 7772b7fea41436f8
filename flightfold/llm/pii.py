"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level tagger also scans each text in full to
catch what they miss, such as national phone numbers, IPv6 and ``name [at] host [dot] org``. The
tagger is only a few kilobytes and is serialized with the tasks, so no shuffle is needed.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import from_arrow_type

from flightfold.llm.batches import bounded_slices, to_strings
from flightfold.llm.pii_examples import generate_synthetic_examples
from flightfold.llm.pii_patterns import Span, is_valid, pattern_spans
from flightfold.llm.sampling import bounded_sample, middle_excerpt
from flightfold.llm.span_tagger import SpanTagger

_SPANS_TYPE = pa.list_(
    pa.struct(
        dict(kind=pa.string(), start=pa.int64(), end=pa.int64(), by_pattern=pa.bool_())
    )
)


def fit_tagger(
    documents: DataFrame, sample_documents: int = 500, sample_chars: int = 500
) -> SpanTagger:
    """Train a tagger on synthetic PII injected into excerpts of ``(doc_id, text)`` rows.

    Samples ``sample_chars`` characters from each of up to ``sample_documents`` documents, falling
    back to random words if there is no text. Use ``SpanTagger.fit`` to train on hand-labelled
    spans of any kind.
    """
    excerpts = documents.select(
        "doc_id", middle_excerpt("text", sample_chars).alias("text")
    )
    sample = bounded_sample(excerpts, "doc_id", documents.count(), sample_documents)
    return SpanTagger.fit(
        generate_synthetic_examples([row.text for row in sample.collect()])
    )


def _snap_to_word_boundaries(text: str, span: Span) -> Span:
    """Trim punctuation from both ends of the span, then expand it to word boundaries."""
    kind, start, end = span
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    if start < end:
        while (
            start and (pair := text[start - 1 : start + 1]).isalnum() and pair.isascii()
        ):
            start -= 1
        while end < len(text) and text[end].isalnum() and text[end].isascii():
            end += 1
    return Span(kind, start, end)


def _merged(text: str, tagged_spans: list[Span]) -> list[tuple]:
    """Return all pattern spans, plus the tagger spans that are valid and overlap no other span."""
    spans = [(*span, True) for span in pattern_spans(text)]
    is_covered = bytearray(len(text))
    for _, start, end, _ in spans:
        is_covered[start:end] = b"\1" * (end - start)
    prev_end = 0
    for span in tagged_spans:
        if span.start < prev_end:
            continue
        kind, start, end = _snap_to_word_boundaries(text, span)
        is_disjoint = start >= prev_end and 1 not in is_covered[start:end]
        if is_disjoint and start < end and is_valid(kind, text[start:end]):
            spans.append((kind, start, end, False))
        prev_end = end
    return sorted(spans, key=lambda span: span[1])


def _iter_texts_with_spans(
    texts: pa.Array, tagger: SpanTagger
) -> Iterator[tuple[str, list[tuple]]]:
    for row_slice in bounded_slices(texts):
        values = to_strings(texts[row_slice])
        for text, tagged_spans in zip(values, tagger.tag(values)):
            yield text, _merged(text, tagged_spans)


def detect_pii_spans(text: Column, tagger: SpanTagger) -> Column:
    """Return an array of ``(kind, start, end, by_pattern)`` PII spans, sorted by start.

    Offsets are in code points and ``end`` is exclusive. Null text has no spans. Pattern spans of
    different kinds may overlap, and ties on start are ordered email, ip, card, phone.
    """

    def detect(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _iter_texts_with_spans(texts, tagger)], _SPANS_TYPE
        )

    return arrow_udf(detect, from_arrow_type(_SPANS_TYPE))(text.cast("string"))


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_documents(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each PII span in the ``text`` column with a placeholder such as ``<EMAIL>``.

    Overlapping spans share the first span's placeholder. Null texts and texts without PII are left
    unchanged, as are all other columns regardless of their names. Long texts are scanned in full,
    duplicate rows are masked identically, and empty input returns no rows.
    """

    def mask(texts: pa.Array) -> pa.Array:
        detections = _iter_texts_with_spans(texts, tagger)
        return pa.array(
            [_mask_spans(*pair) if pair[1] else None for pair in detections],
            pa.string(),
        )

    text = col("text").cast("string")
    return documents.withColumn("text", coalesce(arrow_udf(mask, "string")(text), text))

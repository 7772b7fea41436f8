"""End-to-end pipeline tests on synthetic documents, with a targeted case for each stage."""

from collections import Counter
from random import Random

import corpus_pipeline
from tests.compare import rows, values
from tests.llm.corpus import COLUMNS, create_df, generate_text, stored


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    rng = Random(0)
    clean_docs = [
        (n, generate_text(rng, 150, lang), lang, source)
        for n, (lang, source) in enumerate(
            [("aa", "big"), ("bb", "big"), ("cc", None)] * 30
        )
    ]
    edge_case_docs = [
        (100, "12 345 !!", "aa", "big"),
        (101, None, None, None),
        (102, clean_docs[0][1], "aa", "big"),
        (103, f"{clean_docs[1][1]} schung", "bb", "big"),
        clean_docs[2],
        (104, f"{generate_text(rng, 9000)} ann@example.org", None, "big"),
    ]
    stage_outputs = []
    materialize = corpus_pipeline.materialize

    def materialize_and_record(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_record)
    corpus_pipeline.run(
        spark, stored(tmp_path, "documents", clean_docs + edge_case_docs)
    )
    assert all(df.columns == list(COLUMNS["documents"]) for df in stage_outputs[:-1])
    identified, deduplicated, masked, mixed, packed = map(rows, stage_outputs)

    def get_doc_ids(records: list[dict]) -> list[int]:
        return sorted(row["doc_id"] for row in records)

    assert get_doc_ids(identified) == sorted([*range(90), 2, 102, 103, 104])
    assert get_doc_ids(deduplicated) == get_doc_ids(masked) == [*range(90), 104]
    texts = {row[0]: row[1] for row in clean_docs + edge_case_docs}
    for row in masked:
        assert row["text"] == texts[row["doc_id"]].replace("ann@example.org", "<EMAIL>")
        assert row["n_chars"] == len(row["text"])
    n_words, n_mixed_words = (
        sum(len(r["text"].split()) for r in records) for records in (masked, mixed)
    )
    assert (
        abs(n_mixed_words - 1.5 * n_words) <= 9200 / 2
        and max(Counter(get_doc_ids(mixed)).values()) == 2
    )
    assert get_doc_ids(
        [chunk for chunk in packed if chunk["start"] == 0]
    ) == get_doc_ids(mixed)


def test_stages_handle_column_name_collisions_and_long_whitespace_runs(spark):
    rng = Random(0)
    records = [(n, generate_text(rng, 40), "aa", "one") for n in range(6)]
    padded_text = generate_text(rng, 20) + "\n" * 1_000_000 + generate_text(rng, 20)
    df = input_df = create_df(
        spark, "documents", [*records, (6, padded_text, "aa", "one")]
    )
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == input_df.columns
        assert set(values(df.drop(*COLUMNS["documents"]))[0]) == {"extra"}
        df = corpus_pipeline.materialize(stage(spark, df, ""))
    token_counts = dict(values(df, "doc_id", "doc_tokens"))
    assert list(token_counts) == list(range(7)) and token_counts[6] > 500_000


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(tmp_path, "documents", [])).isEmpty()

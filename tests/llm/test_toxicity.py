"""Test the label model on simulated labelling functions and the classifier on held-out labels.

All abusive texts are synthetic test data.
"""

import re
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pytest

from flightfold.llm.label_model import LabelModel
from flightfold.llm.queries import toxicity_scores
from flightfold.llm.terms import TERM_FAMILIES, Terms, whole_word_terms
from flightfold.llm.toxicity import (
    SupervisionOptions,
    fit_toxicity,
    score_toxicity,
    find_toxic_passages,
)
from flightfold.llm.toxicity_voters import DEFAULT_LABELLING_FUNCTIONS
from tests.compare import rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, read, stored


def test_term_counts_match_word_and_stem_counts():
    rng = Random(0)
    texts = [
        "",
        "İ Ab-AB, ba 😀abc",
        *(generate_text(rng, 200, lang) for lang in ("aa", "bb", "cc")),
    ]
    words = [re.findall(r"[\w\u0307]+", text.lower()) for text in texts]
    expected_counts = [
        Counter(
            (n, word[: n or None])
            for word in doc_words
            for n in TERM_FAMILIES
            if len(word) >= n
        )
        for doc_words in words
    ]
    actual = Terms.of(texts)
    vocabulary = np.unique(actual.terms)
    doc_indices, _, counts = actual.counts(vocabulary)
    assert actual.n_words.tolist() == list(map(len, words))
    assert len(vocabulary) == len(set().union(*expected_counts))
    for i, expected in enumerate(expected_counts):
        assert sorted(counts[doc_indices == i]) == sorted(expected.values())
    assert [column.tolist() for column in actual.counts(whole_word_terms("AB"))] == [
        [1],
        [0],
        [2],
    ]


@pytest.mark.parametrize(
    "text, fired",
    [
        ("What an IDIOT.", {"insults", "dense abuse"}),
        ("You are such garbage", {"name calling", "dehumanising"}),
        ("Shut up or I hurt you", {"dismissal", "threat"}),
        ("f**k THAT!", {"masked word", "shouting"}),
        ("The idiomatic skill you shut upstairs, 2 * 3!", set()),
    ],
)
def test_default_labelling_functions(text, fired):
    assert {
        lf.name
        for lf in DEFAULT_LABELLING_FUNCTIONS
        if lf.votes([text], Terms.of([text]))[0]
    } == fired


def test_label_model_recovers_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.01, 0.04, 0.15, 0.3], [0.7, 0.6, 0.5, 0.8, 0.5, 0.3]]
    )
    votes = rng.random((len(y_true), 6)) < vote_rates[y_true.astype(int)]
    correlated_votes = votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)
    votes = np.column_stack([votes, correlated_votes, np.zeros_like(correlated_votes)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies[:7] == pytest.approx(
        [y_true[v].mean() for v in votes.T[:7]], abs=0.02
    )
    assert [(parent, n) for n, parent in enumerate(model.parents) if parent != n] == [
        (4, 6)
    ]
    assert model.correlations[4, 6] > 0.9 and abs(model.correlations[0, 3]) < 0.03
    one_hot = np.eye(8, dtype=bool)
    assert (
        model.posterior(np.stack([one_hot[4] | one_hot[6], one_hot[7]])) < 0.1
    ).all()
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        (votes.sum(1) > 2) == y_true
    ).mean()


def test_precision_and_recall_on_held_out_documents(spark, data_folder):
    location = str(data_folder / "sf0.1")
    labels = {doc_id: label for doc_id, _, label in read(location, "labels")}
    predictions = rows(toxicity_scores(spark, location))
    assert len(predictions) == len(read(location, "documents"))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predictions
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in predictions
    )
    confusion = Counter(
        (labels.get(r["doc_id"]), r["predicted"]) for r in predictions if r["held_out"]
    )
    assert confusion[1, 1] > 0.95 * (confusion[1, 1] + confusion[0, 1])
    assert confusion[1, 1] > 0.88 * (confusion[1, 1] + confusion[1, 0])


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    flipped_labels = [
        (doc_id, quality, 1 - toxic if crc32(b"%d" % doc_id) % 5 == 0 else toxic)
        for doc_id, quality, toxic in read(sample, "labels")
    ]
    stored(tmp_path, "documents", read(sample, "documents"))
    baseline_scores, flipped_scores = (
        [
            score
            for _, score in values(toxicity_scores(spark, location), "doc_id", "score")
        ]
        for location in (sample, stored(tmp_path, "labels", flipped_labels))
    )
    assert baseline_scores == pytest.approx(flipped_scores)


def make_toxic_corpus() -> list[tuple]:
    """Build a corpus where every fifth text has known abusive terms and an out-of-lexicon stem."""
    rng = Random(0)

    def generate_toxic_text() -> str:
        known_terms = rng.sample(["idiot", "stupid", "scum", "crap", "shut up"], 3)
        return " ".join([*known_terms, "zorg" + generate_text(rng, 1)])

    return [
        (n, f"{generate_text(rng, 60)} {'' if n % 5 else generate_toxic_text()}")
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(create_df(spark, "documents", make_toxic_corpus()))


def test_classifier_learns_out_of_lexicon_stem_without_labels(model):
    clean_text = generate_text(Random(1), 12)
    toxic_score, clean_score = model.scores(
        [f"{clean_text} zorgish zorgling", clean_text]
    )
    assert toxic_score > 0.5 > clean_score
    assert {name: accuracy for name, accuracy, *_ in model.report()}["insults"] > 0.95


def reference_passages(model, text: str, stride: int) -> list[tuple]:
    word_spans = [match.span() for match in re.finditer(r"\w+", text)]
    merged = []
    last_start = max(len(word_spans) - 2 * stride, 0)
    for start in sorted(
        {min(start, last_start) for start in range(0, len(word_spans), stride)}
    ):
        stop = min(start + 2 * stride, len(word_spans))
        [score] = model.scores([text[word_spans[start][0] : word_spans[stop - 1][1]]])
        if score >= 0.5 and merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], stop, max(score, merged[-1][2])
        elif score >= 0.5:
            merged.append((start, stop, score))
    return [
        (word_spans[start][0], word_spans[stop - 1][1], pytest.approx(max_score))
        for start, stop, max_score in merged
    ]


def test_detects_toxic_passages_in_long_low_scoring_document(spark, model):
    toxic_text = "stupid idiot, zorgish scum and zorgling crap"
    clean_text = generate_text(Random(2), 20_000)
    mixed_text = f"😀 {clean_text} {toxic_text} {clean_text} {toxic_text}"
    texts = [
        mixed_text,
        clean_text,
        toxic_text,
        f"{toxic_text} " * 50,
        *EDGE_CASE_TEXTS,
    ]
    records = [*enumerate(texts), (2, toxic_text)]
    documents_df = create_df(spark, "documents", records)
    actual = values(find_toxic_passages(documents_df, model))
    assert actual == [
        (doc_id, *passage)
        for doc_id, text in sorted(records)
        for passage in reference_passages(model, text or "", 30)
    ]
    assert model.scores([mixed_text])[0] < 0.5 and [
        doc_id for doc_id, *_ in actual
    ] == [0, 0, 2, 2, 3]
    assert all(
        toxic_text in mixed_text[start:end] and end - start < 1000
        for _, start, end, _ in actual[:2]
    )
    assert find_toxic_passages(documents_df.limit(0), model).isEmpty()


def test_handles_nulls_duplicates_and_conflicting_labels(scattered):
    corpus = make_toxic_corpus()
    records = [
        *corpus,
        *enumerate(EDGE_CASE_TEXTS, 1000),
        *[corpus[5]] * 200,
        (None, corpus[0][1]),
    ]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(200)]
    labels += [
        (1, 1, 1),
        (2, 1, 0),
        (None, 1, 1),
        (201, 1, None),
        (1000, 1, 0),
        (9999, 1, 1),
    ]
    documents_df = create_df(scattered, "documents", records)
    options = SupervisionOptions(training_sample=300)
    model = fit_toxicity(documents_df, create_df(scattered, "labels", labels), options)
    assert any(lf.name.startswith("drawn") for lf in model.voters)
    expected = [
        dict(doc_id=n, predicted=int(not n or n < 1000 and n % 5 == 0))
        for n, _ in records
    ]
    assert values(score_toxicity(documents_df, model), "doc_id", "predicted") == values(
        expected
    )


def test_model_fitted_on_empty_input_predicts_non_toxic(spark):
    empty_df = create_df(spark, "documents", [])
    model = fit_toxicity(empty_df, create_df(spark, "labels", []))
    assert (
        score_toxicity(empty_df, model).isEmpty()
        and (model.scores(["", "kato"]) < 0.5).all()
    )

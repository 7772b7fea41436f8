"""Scores toxicity using weak supervision (based on Ratner et al., "Data Programming", 2016).

1. Labelling functions vote on each text. They are hand-written word lists and patterns plus, if
   some documents are labelled, induced lexicons of terms that are far more frequent in toxic ones.
2. A generative label model estimates their accuracies and dependencies from the votes on all
   documents. Only a histogram of vote patterns is collected from the tasks.
3. A linear classifier over terms is trained on the label model's posteriors. It also learns from
   unlabelled documents, so it picks up terms that no labelling function covers.

The classifier is a few kilobytes and is shipped in the task closure, so scoring needs no shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, inline
from pyspark.sql.pandas.types import from_arrow_type

from flightfold.functions.sql import aliased_columns
from flightfold.llm.batches import bounded_slices, runs, to_strings
from flightfold.llm.crf import Adam
from flightfold.llm.label_model import LabelModel, sigmoid
from flightfold.llm.sampling import bounded_sample
from flightfold.llm.terms import (
    TERM_FAMILIES,
    Terms,
    get_term_family,
    find_word_boundaries,
)
from flightfold.llm.toxicity_voters import (
    DEFAULT_LABELLING_FUNCTIONS,
    Lexicon,
    LabellingFunction,
)
from flightfold.operators.joins import broadcast_if_small, lookup
from flightfold.session import get_parallelism
from flightfold.storage.scratch import materialize

_SLICE_BYTES = 2**19
# Bounds the size of the histogram, which has up to three rows per vote pattern.
_MAX_LABELLING_FUNCTIONS = 20
# Minimum toxic-to-clean frequency ratios for lexicon terms and for classifier features.
_LEXICON_RATIO, _FEATURE_RATIO = 8, 3
# Minimum log-likelihood ratio and toxic text count for a frequency ratio to be significant.
_LEAST_EVIDENCE, _LEAST_TEXTS = 8, 1.5
_TRAINING_STEPS = 400
_WEIGHT_DECAY = 0.3
_WINDOW_BATCH_SIZE = 1024
_PASSAGES_TYPE = pa.list_(
    pa.struct(dict(start=pa.int64(), end=pa.int64(), score=pa.float64()))
)


@dataclass(frozen=True)
class SupervisionOptions:
    """Lexicons are induced from up to ``labelled_sample`` full texts, and the classifier is trained
    on up to ``training_sample`` texts, labelled or not. Each step selects up to ``max_terms``.
    """

    voters: Sequence[LabellingFunction] = DEFAULT_LABELLING_FUNCTIONS
    labelled_sample: int = 10_000
    training_sample: int = 20_000
    max_terms: int = 2000


def _apply_text_udf(
    batch_fn: Callable[[list[str]], np.ndarray], return_type: str, text: Column
) -> Column:
    def apply(texts: pa.Array) -> pa.Array:
        slices = (
            to_strings(texts[rows]) for rows in bounded_slices(texts, _SLICE_BYTES)
        )
        return pa.array(np.concatenate([*map(batch_fn, slices)]).tolist())

    return arrow_udf(apply, return_type)(text.cast("string"))


def _build_label_matrix(
    labelling_fns: Sequence[LabellingFunction], texts: Sequence[str]
) -> np.ndarray:
    terms = Terms.of(texts)
    return np.stack([lf.votes(texts, terms) for lf in labelling_fns], axis=1)


def _extract_features(
    texts: Sequence[str], vocabulary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sparse ``(text_idx, term_idx, value)``, where value is sqrt(count per 100 words)."""
    terms = Terms.of(texts)
    text_idx, term_idx, counts = terms.counts(vocabulary)
    return text_idx, term_idx, np.sqrt(100 * counts / terms.n_words[text_idx])


@dataclass(frozen=True)
class ToxicityModel:
    """The labelling functions, their label model, and the classifier trained on its posteriors."""

    voters: tuple[LabellingFunction, ...]
    labels: LabelModel
    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        text_idx, term_idx, values = _extract_features(texts, self.terms)
        return sigmoid(
            self.bias
            + np.bincount(text_idx, self.weights[term_idx] * values, len(texts))
        )

    def passages(self, text: str, stride: int) -> list[tuple[int, int, float]]:
        """Return ``(start, end, score)`` for each span covered by toxic windows. Windows are
        ``2 * stride`` words long and slide by ``stride``; the last shifts back to stay full size.
        """
        starts, ends = find_word_boundaries(text)
        window_size = min(2 * stride, len(starts))
        if not window_size:
            return []
        window_starts = [
            *range(0, len(starts) - window_size, stride),
            len(starts) - window_size,
        ]
        max_scores = np.zeros(len(starts))
        for batch in batched(window_starts, _WINDOW_BATCH_SIZE):
            windows = [text[starts[i] : ends[i + window_size - 1]] for i in batch]
            for i, score in zip(batch, self.scores(windows)):
                max_scores[i : i + window_size] = np.maximum(
                    max_scores[i : i + window_size], score
                )
        return [
            (
                int(starts[i]),
                int(ends[i + n_words - 1]),
                float(max_scores[i:][:n_words].max()),
            )
            for i, n_words in zip(*runs(max_scores >= 0.5))
        ]

    def report(self) -> list[tuple[str, float, str | None, float]]:
        """Return each labelling function's name, accuracy, parent and correlation with it."""
        accuracies = self.labels.accuracies
        correlations = self.labels.correlations
        return [
            (
                (lf.name, float(accuracies[i]), None, 0.0)
                if parent == i
                else (
                    lf.name,
                    float(accuracies[i]),
                    self.voters[parent].name,
                    float(correlations[i, parent]),
                )
            )
            for i, (lf, parent) in enumerate(zip(self.voters, self.labels.parents))
        ]


def _sample_texts(texts: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows of ``ids`` and join one full text to each.

    Only the ids, not the texts, are gathered into a single task.
    """
    sampled_ids = materialize(
        bounded_sample(ids, "doc_id", ids.count(), limit).distinct()
    )
    return (
        texts.join(broadcast_if_small(sampled_ids), "doc_id")
        .groupBy(*ids.columns)
        .agg(*aliased_columns(text="min(text)"))
        .repartition(get_parallelism(texts.sparkSession), "doc_id", "text")
    )


def _select_discriminative_terms(
    examples: DataFrame, min_ratio: float, limit: int
) -> np.ndarray:
    """Return the most significant terms at least ``min_ratio`` times as frequent in toxic texts.

    The result is sorted by term. ``toxic`` is a soft label. Term 0 holds the totals over all words.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch["text"]):
                extracted = Terms.of(to_strings(batch["text"][rows]))
                toxic = batch["toxic"][rows]
                terms = np.unique(extracted.terms)
                toxic = toxic.to_numpy()
                text_idx, term_idx, counts = extracted.counts(terms)
                columns = {
                    "term": (terms.view(np.int64), 0),
                    "uses": (
                        np.bincount(term_idx, counts),
                        extracted.n_words.sum() + 0.0,
                    ),
                    "toxic_uses": (
                        np.bincount(term_idx, counts * toxic[text_idx]),
                        extracted.n_words @ toxic,
                    ),
                    "toxic_texts": (np.bincount(term_idx, toxic[text_idx]), 0.0),
                }
                yield pa.record_batch(
                    {name: np.append(*parts) for name, parts in columns.items()}
                )

    sum_exprs = {name: f"sum({name})" for name in ("uses", "toxic_uses", "toxic_texts")}
    partial_counts = examples.mapInArrow(
        count_terms, ", ".join(["term long", *(f"{n} double" for n in sum_exprs)])
    )
    aggregated = partial_counts.groupBy("term").agg(*aliased_columns(**sum_exprs))
    term_counts = materialize(
        aggregated.where(f"term = 0 OR toxic_texts > {_LEAST_TEXTS}")
    )
    totals = term_counts.where(
        "term = 0 AND toxic_uses > 0 AND toxic_uses < uses"
    ).collect()
    if not totals:
        return np.zeros(0, np.uint64)
    toxic_share = totals[0].toxic_uses / totals[0].uses
    clean_count = "(uses - toxic_uses)"
    llr_expr = f"""round(toxic_uses * ln(toxic_uses / uses / {toxic_share}D)
        + coalesce({clean_count} * ln({clean_count} / uses / {1 - toxic_share}D), 0), 3)"""
    top_terms = (
        term_counts.where(
            f"toxic_uses / {toxic_share}D >= {min_ratio} * {clean_count} / {1 - toxic_share}D"
        )
        .where(f"{llr_expr} >= {_LEAST_EVIDENCE}")
        .orderBy(expr(llr_expr).desc(), "term")
        .limit(limit)
    )
    return np.sort(
        np.array([row.term for row in top_terms.collect()], np.int64).view(np.uint64)
    )


def _best_share_threshold(shares: np.ndarray, toxic: np.ndarray) -> float:
    """Return the threshold on the share of matching words that maximises a lexicon's accuracy."""
    thresholds, threshold_idx = np.unique(np.append(shares, 0), return_inverse=True)
    costs = np.cumsum(np.bincount(threshold_idx[:-1], 2 * toxic - 1, len(thresholds)))
    best_idx = int(np.argmin(costs))
    return float(np.sqrt(thresholds[best_idx : best_idx + 2]).mean() ** 2)


def _induce_lexicons(examples: DataFrame, limit: int) -> list[Lexicon]:
    """Induce up to one lexicon per term family from labelled examples."""
    terms = _select_discriminative_terms(examples, _LEXICON_RATIO, limit)
    lexicons = [
        Lexicon(f"drawn stems of {family}" if family else "drawn words", family_terms)
        for family in TERM_FAMILIES
        if len(family_terms := terms[get_term_family(terms) == family])
    ]
    if not lexicons:
        return []

    def compute_shares(texts: list[str]) -> np.ndarray:
        extracted = Terms.of(texts)
        return np.stack([lexicon.shares(extracted) for lexicon in lexicons], axis=1)

    shares_df = examples.select(
        _apply_text_udf(compute_shares, "array<double>", F.col("text")), "toxic"
    )
    shares, toxic = map(np.array, zip(*shares_df.collect()))
    return [
        replace(lex, share=_best_share_threshold(col, toxic))
        for lex, col in zip(lexicons, shares.T)
    ]


def _fit_label_model(
    texts: DataFrame, gold_labels: DataFrame, labelling_fns: Sequence[LabellingFunction]
) -> LabelModel:
    bits = 1 << np.arange(len(labelling_fns))
    pattern = _apply_text_udf(
        lambda batch: _build_label_matrix(labelling_fns, batch) @ bits,
        "long",
        F.col("text"),
    )
    votes = lookup(
        texts.select("doc_id", pattern.alias("pattern")), gold_labels, ["doc_id"]
    )
    histogram = votes.groupBy("pattern", "toxic").count().toArrow()
    histogram = histogram.sort_by([("pattern", "ascending"), ("toxic", "ascending")])
    patterns, labels, counts = (column.to_numpy() for column in histogram.columns)
    return LabelModel.fit(patterns[:, None] & bits > 0, counts, labels)


def _fit_classifier(examples: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on the soft labels in ``toxic``. An empty text is added as a
    negative example, so that a model with no training data predicts non-toxic."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch["text"], _SLICE_BYTES):
                feature_batch = batch[rows].select(["doc_id", "toxic"])
                text_idx, *features = _extract_features(
                    to_strings(batch["text"][rows]), terms
                )
                offsets = np.searchsorted(
                    text_idx, np.arange(len(feature_batch) + 1)
                ).astype(np.int32)
                for name, column in zip(("places", "values"), features):
                    list_array = pa.ListArray.from_arrays(offsets, column)
                    feature_batch = feature_batch.append_column(name, list_array)
                yield feature_batch

    schema = "doc_id long, toxic double, places array<long>, values array<double>"
    table = examples.mapInArrow(featurise, schema).toArrow().sort_by("doc_id")
    indices, values = (table[name].combine_chunks() for name in ("places", "values"))
    text_idx = indices.value_parent_indices().to_numpy()
    term_idx = indices.flatten().to_numpy()
    values = values.flatten().to_numpy()
    toxic = np.append(table["toxic"].to_numpy(), 0)

    weights, bias = np.zeros(len(terms)), np.zeros(1)
    optimiser = Adam([weights, bias])
    for step in range(_TRAINING_STEPS):
        errors = (
            sigmoid(
                bias + np.bincount(text_idx, weights[term_idx] * values, len(toxic))
            )
            - toxic
        )
        weight_grad = (
            np.bincount(term_idx, errors[text_idx] * values, len(terms))
            + _WEIGHT_DECAY * weights
        )
        optimiser.step(
            [weight_grad, errors.sum(keepdims=True)], 0.1 * (1 - step / _TRAINING_STEPS)
        )
    return weights, float(bias[0])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    options: SupervisionOptions = SupervisionOptions(),
) -> ToxicityModel:
    """Train a model on ``(doc_id, text)`` documents and optional ``(doc_id, toxic)`` labels.

    Labels that are null, have a null id or conflict for the same id are dropped. The label model
    uses every row, while the samples contain one text per id and exclude null ids. Empty input
    produces a model that always predicts non-toxic.
    """
    if not 0 < len(options.voters) <= _MAX_LABELLING_FUNCTIONS - len(TERM_FAMILIES):
        raise ValueError(
            f"give from 1 to {_MAX_LABELLING_FUNCTIONS - len(TERM_FAMILIES)} voters"
        )
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    if labels is None:
        labels = texts.selectExpr("doc_id", "0 AS toxic").where("false")
    gold_labels = materialize(
        labels.selectExpr(
            "bigint(doc_id) AS doc_id", "double(int(toxic) != 0) AS label"
        )
        .dropna()
        .groupBy("doc_id")
        .agg(*aliased_columns(toxic="IF(min(label) = max(label), min(label), NULL)"))
        .dropna()
    )
    labelled_texts = materialize(
        _sample_texts(texts, gold_labels, options.labelled_sample)
    )
    labelling_fns = (
        *options.voters,
        *_induce_lexicons(labelled_texts, options.max_terms),
    )
    label_model = _fit_label_model(texts, gold_labels, labelling_fns)

    def compute_posteriors(batch: list[str]) -> np.ndarray:
        return label_model.posterior(_build_label_matrix(labelling_fns, batch))

    sample = _sample_texts(
        texts, texts.select("doc_id").dropna(), options.training_sample
    )
    examples = materialize(
        sample.withColumn(
            "toxic", _apply_text_udf(compute_posteriors, "double", sample.text)
        )
    )
    terms = _select_discriminative_terms(examples, _FEATURE_RATIO, options.max_terms)
    return ToxicityModel(
        labelling_fns, label_model, terms, *_fit_classifier(examples, terms)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` per row, with the probability that ``text`` is toxic.

    ``predicted`` is 1 if the score is at least 0.5. The score depends only on the text, which is
    never truncated, so identical texts get identical scores. A null or empty text scores the same
    as one with no model terms. Other columns are not read, and empty input returns no rows.
    """
    score = _apply_text_udf(model.scores, "double", F.col("text")).alias("score")
    return documents.select("doc_id", score).selectExpr(
        "*", "int(score >= 0.5) AS predicted"
    )


def find_toxic_passages(
    documents: DataFrame, model: ToxicityModel, stride_words: int = 30
) -> DataFrame:
    """Return ``(doc_id, start, end, score)`` for each span of ``text`` that is toxic on its own.

    Document scores depend on term density, so a long, mostly clean document can hide an abusive
    paragraph. This applies the same classifier to sliding windows of ``2 * stride_words`` words
    with 50% overlap, so any ``stride_words`` consecutive words fall within one window. Adjacent or
    overlapping windows that score at least 0.5 are merged and take their maximum score. Offsets
    are in code points and ``end`` is exclusive. Texts are never truncated, texts with no words
    yield no passages, and duplicate rows yield duplicate passages. Other columns are not read.
    """
    if stride_words < 1:
        raise ValueError("a step is one word or more")

    def find_passages(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.passages(text, stride_words) for text in to_strings(texts)],
            _PASSAGES_TYPE,
        )

    passages = arrow_udf(find_passages, from_arrow_type(_PASSAGES_TYPE))(
        F.col("text").cast("string")
    )
    return documents.select("doc_id", inline(passages))

"""Word-level language identification for documents, including mixed-language text.

The model is fitted on a bounded sample and serialized with the tasks, so inference needs no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, map_from_arrays
from pyspark.sql.pandas.types import from_arrow_type

from flightfold.llm.batches import SLICE_BYTES, bounded_slices, to_strings
from flightfold.llm.language_model import LanguageModel
from flightfold.llm.sampling import middle_excerpt, take_lowest_ranked, uniform_hash

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
_SEGMENTS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
)


def fit_language_model(
    documents: DataFrame, sample_documents: int = 1600, sample_chars: int = 500
) -> LanguageModel:
    """Fit a model to the ``(doc_id, text, lang)`` rows with a non-null language.

    Trains on excerpts of ``sample_chars`` characters from at most ``sample_documents`` documents.
    The sample is roughly balanced across languages so that rare ones are not underrepresented.
    ``doc_id`` is used only for sampling.
    """
    labelled = documents.select("doc_id", "text", "lang").where("lang IS NOT NULL")
    counts = (
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow().to_pydict()
    )
    if len(counts["lang"]) > MAX_LANGUAGES:
        raise ValueError(f"a model tells at most {MAX_LANGUAGES} languages apart")
    if not counts["lang"]:
        return LanguageModel.fit([])
    stratum_size = map_from_arrays(lit(counts["lang"]), lit(counts["count"]))[
        col("lang")
    ]
    sample = take_lowest_ranked(
        labelled.withColumn("text", middle_excerpt("text", sample_chars)),
        rank=uniform_hash("doc_id") * stratum_size,
        expected_below=sample_documents / len(counts["lang"]),
        limit=sample_documents,
    )
    return LanguageModel.fit([(row.text, row.lang) for row in sample.collect()])


def _iter_text_batches(texts: pa.Array, model: LanguageModel) -> Iterator[list[str]]:
    """Yield text batches, sized inversely to the number of languages to bound memory use."""
    for rows in bounded_slices(texts, SLICE_BYTES * 4 // max(len(model.languages), 4)):
        yield to_strings(texts[rows])


def prediction(text: Column, model: LanguageModel) -> Column:
    """Return ``(lang_pred, score)``: the dominant language and its expected fraction of the words.

    Returns ``('und', 0)`` if the text is null or has no letters, or if the model has no languages.
    Ties are broken in favour of the language that sorts first.
    """

    def predict(texts: pa.Array) -> pa.Array:
        predictions = []
        for batch in _iter_text_batches(texts, model):
            scores = np.column_stack([np.zeros(len(batch)), model.shares(batch)])
            languages = np.array([UNDETERMINED, *model.languages], object)[
                scores.argmax(axis=1)
            ]
            predictions += zip(languages, scores.max(axis=1))
        return pa.array(predictions, _PREDICTION_TYPE)

    return arrow_udf(predict, from_arrow_type(_PREDICTION_TYPE))(text.cast("string"))


def segments(text: Column, model: LanguageModel) -> Column:
    """Return ``(start, end, lang)`` for each single-language span, with offsets in code points."""

    def split(texts: pa.Array) -> pa.Array:
        batches = _iter_text_batches(texts, model)
        return pa.array(
            [spans for batch in batches for spans in model.segments(batch)],
            _SEGMENTS_TYPE,
        )

    return arrow_udf(split, from_arrow_type(_SEGMENTS_TYPE))(text.cast("string"))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, including null or duplicate ids.

    Long texts are not truncated, other columns are not read, and empty input produces empty output.
    """
    predictions = documents.select(
        "doc_id", prediction(col("text"), model).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows where one language accounts for at least ``min_score`` of the words.

    Texts without letters are always dropped. If the model has no languages, all other rows are kept.
    All columns are preserved regardless of name, and empty input produces empty output.
    """
    with_letters = documents.where(col("text").cast("string").rlike(r"\p{L}"))
    if not model.languages:
        return with_letters
    return with_letters.where(prediction(col("text"), model).score >= min_score)

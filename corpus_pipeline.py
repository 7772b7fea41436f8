"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in shared
storage, so losing an executor only requires recomputing part of one stage.

All stages process very long texts without truncation and return empty output for empty input.
Extra columns, regardless of name, do not affect results and pass through all but the last stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from flightfold.llm.jaccard import drop_near_duplicates
from flightfold.llm.language import fit_language_model, filter_by_language_score
from flightfold.llm.memory import limit_arrow_batches
from flightfold.llm.pii import fit_tagger, mask_documents
from flightfold.llm.queries import MIX_BUDGET, read_table, default_mix, default_packer
from flightfold.llm.shingles import JaccardSimilarity
from flightfold.storage.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering half their words.

    The model is trained on the documents' language labels, but labels are not used for scoring.
    If no document is labelled, only texts without letters are dropped.
    """
    limit_arrow_batches(spark)
    return filter_by_language_score(docs, fit_language_model(docs), min_score=0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% Jaccard on five-word shingles).

    Blank and null texts never count as near-duplicates. Repeated rows are deduplicated.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, JaccardSimilarity(shingle_words=5, percent=80))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    limit_arrow_batches(spark)
    masked = mask_documents(docs, fit_tagger(docs))
    return masked.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the default source mix. Each row appears zero to two times."""
    return default_mix(docs).documents(MIX_BUDGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks with their token IDs."""
    limit_arrow_batches(spark)
    return default_packer().pack(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", drop_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return packed chunks for the ``documents`` table in ``sf_dir``, or no rows if it is empty."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

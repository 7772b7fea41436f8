"""Queries that run the operators with production settings on the tables in a folder."""

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from flightfold import defaults
from flightfold.llm.alignment import TokenizerPair
from flightfold.llm.embeddings import cluster_embeddings
from flightfold.llm.jaccard import cluster_by_jaccard
from flightfold.llm.language import fit_language_model, identify_languages
from flightfold.llm.memory import limit_arrow_batches
from flightfold.llm.mixing import SourceMixture, cyclic_weights
from flightfold.llm.packing import SequencePacker
from flightfold.llm.pii import fit_tagger, detect_pii_spans
from flightfold.llm.pii_patterns import PII_TYPES
from flightfold.llm.shingles import JaccardSimilarity
from flightfold.llm.toxicity import fit_toxicity, score_toxicity
from flightfold.llm.url_filter import classify_urls, create_rules_df
from flightfold.llm.warc import read_archives, write_archives
from flightfold.storage.scratch import new_scratch_path

MIX_BUDGET = 1.5
URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a Parquet table, limiting the session's Arrow batch size for document-sized rows."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{location}/{name}.parquet")


def default_mix(documents: DataFrame) -> SourceMixture:
    """Build a mixture with cyclic source weights 3, 1, 2, a 150% word budget and up to 2 passes."""
    return SourceMixture(
        documents, cyclic_weights(3, 1, 2), budgets=[MIX_BUDGET], max_passes=2
    )


def _tokenizer_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def default_packer(tokenizer_folder: str | None = None) -> SequencePacker:
    """Build a 2048-token byte-level BPE packer. The folder defaults to ``$TOKENIZER_DIR``."""
    return SequencePacker(
        _tokenizer_path(tokenizer_folder, "byte_bpe_50k.json"), end_id=1, capacity=2048
    )


def default_tokenizer_pair(tokenizer_folder: str | None = None) -> TokenizerPair:
    """Pair a byte-level BPE with a SentencePiece BPE. The folder defaults to ``$TOKENIZER_DIR``."""
    names = "byte_bpe_50k.json", "piece_bpe_32k.model"
    return TokenizerPair(*(_tokenizer_path(tokenizer_folder, name) for name in names))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents for evaluation."""
    documents = read_table(spark, location, "documents")
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    documents = read_table(spark, location, "documents")
    return cluster_by_jaccard(
        documents, JaccardSimilarity(shingle_words=3, percent=90), count_links=False
    )


def embedding_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Cluster embeddings with the same label and a cosine similarity of at least 0.98."""
    return cluster_embeddings(read_table(spark, location, "embeddings"), threshold=0.98)


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_pattern_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    documents = read_table(spark, location, "documents")
    spans = detect_pii_spans(col("text"), fit_tagger(documents))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return documents.select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *(count_pattern_spans(kind).alias(f"n_{kind}") for kind in PII_TYPES),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's sampled word count and its source's target in the default mixture."""
    return default_mix(read_table(spark, location, "documents")).decisions(MIX_BUDGET)


def archived_pages(
    spark: SparkSession, location: str, captured_at: datetime = defaults.NOW
) -> DataFrame:
    """Write all pages to WARC archives in scratch storage and read back the record metadata."""
    folder = new_scratch_path(spark)
    write_archives(read_table(spark, location, "pages"), folder, captured_at)
    return read_archives(spark, folder).drop("record_id", "url", "payload")


def packed_pieces(
    spark: SparkSession, location: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    chunks = default_packer(tokenizer_folder).pack(
        read_table(spark, location, "documents")
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report which default rule matched."""
    return classify_urls(
        read_table(spark, location, "pages"), create_rules_df(spark, URL_RULES)
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the documents for evaluation."""
    documents, labels = (
        read_table(spark, location, name) for name in ("documents", "labels")
    )
    held_out = expr("crc32(string(doc_id)) % 5 <=> 0")
    model = fit_toxicity(documents.filter(~held_out), labels.filter(~held_out))
    predictions = score_toxicity(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_alignments(
    spark: SparkSession, location: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return per-document alignment and link frequency statistics for the default tokenizers."""
    pair = default_tokenizer_pair(tokenizer_folder)
    return pair.count_links(read_table(spark, location, "documents")).documents()

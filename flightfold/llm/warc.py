"""Writes pages as dictionary-compressed WARC archives (``.warc.zst``), and reads them back.

Each record is a separate Zstandard frame, which allows random access. A shared dictionary, trained
on the records and embedded in every archive, recovers the compression ratio lost to small frames.
Archives go through Spark's own writer and reader, so they work on any file system that Spark
supports, and task retries do not leave duplicate files.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, substring
from pyspark.sql.pandas.types import from_arrow_schema

from flightfold.functions.sql import aliased_columns
from flightfold.llm.batches import SLICE_BYTES, bounded_slices
from flightfold.llm.sampling import bounded_sample
from flightfold.llm.warc_format import (
    format_record,
    pack_archives,
    train_dictionary,
    unpack_archive,
)
from flightfold.operators.joins import broadcast_if_small
from flightfold.session import get_parallelism
from flightfold.storage.paths import SharedPath
from flightfold.storage.scratch import materialize

ARCHIVE_SUFFIX = ".warc.zst"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveOptions:
    """The dictionary is trained on ``sample_records`` pages, each truncated to ``sample_bytes``."""

    min_revisit_bytes: int = 100
    archive_bytes: int = 16 * 2**20
    level: int = 3
    dictionary_bytes: int = 110 * 2**10
    sample_records: int = 1000
    sample_bytes: int = 16 * 2**10


def _mark_duplicate_payloads(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` page that each row duplicates, if any. Salts the join to avoid skew."""
    num_salts = 4 * get_parallelism(payloads.sparkSession)
    salted = payloads.select(
        "*",
        *aliased_columns(
            page="struct(page_id IS NULL AS unnamed, page_id, url)",
            salt=f"pmod(xxhash64(page_id, url), {num_salts})",
        ),
    )
    duplicates = (
        salted.where(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(
            *aliased_columns(
                first="min(page)", pages="count(1)", salts="collect_set(salt)"
            )
        )
        .where("pages > 1")
        .selectExpr("digest", "first", "explode(salts) AS salt")
    )
    joined = salted.join(
        broadcast_if_small(materialize(duplicates)), ["digest", "salt"], "left"
    )
    return joined.selectExpr(
        *payloads.columns, "IF(first < page, first, NULL) AS original"
    )


def _build_compression_dictionary(
    payloads: DataFrame, date: str, options: ArchiveOptions
) -> bytes:
    truncated = payloads.withColumn(
        "payload", substring("payload", 1, options.sample_bytes)
    )
    sample = bounded_sample(
        truncated, "page_id", payloads.count(), options.sample_records
    )
    records = [
        format_record(row.asDict() | {"original": None}, date)
        for row in sample.collect()
    ]
    return train_dictionary(records, options.dictionary_bytes) if records else b""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    options: ArchiveOptions = ArchiveOptions(),
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``output_dir``, which must not exist.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last, ties broken
    by URL) and its exact duplicates become response records, and the rest become revisit records.
    Invalid URI characters are percent-encoded, and a missing URL becomes ``about:blank``. Large
    pages are never split across records, other columns are not read, and empty input writes no
    archives. Archives keep Spark's default file names.
    """
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = pages.selectExpr(
        "page_id",
        "make_valid_utf8(url) AS url",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    ).withColumn("digest", sha2("payload", 256))
    dictionary = _build_compression_dictionary(payloads, date, options)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            format_record(page, date)
            for batch in batches
            for rows in bounded_slices(batch["payload"])
            for page in batch[rows].to_pylist()
        )
        for archive in pack_archives(
            records, dictionary, options.level, options.archive_bytes
        ):
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    records = _mark_duplicate_payloads(payloads, options.min_revisit_bytes)
    archives = records.mapInArrow(compress, "archive binary").selectExpr(
        "string(archive)"
    )
    archives.write.options(maxRecordsPerFile=1, compression="none").text(output_dir)


def add_suffixes(spark: SparkSession, archive_dir: str) -> None:
    """Rename the archives in a directory to ``.warc.zst``, for tools that rely on the extension.

    This step is optional and costs one file system call per archive.
    """
    archives = SharedPath(spark, archive_dir)
    for name in archives.names():
        if (
            name.startswith("part-")
            and name.endswith(".txt")
            and (archives / name).size()
        ):
            if not (archives / name).rename(
                archives / (name.removesuffix(".txt") + ARCHIVE_SUFFIX)
            ):
                raise OSError(f"could not rename {archives / name}")


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archives written by ``write_archives``, returning one row per record.

    Columns: ``page_id, payload_bytes, payload_digest, record_type, refers_to, record_id, url,
    payload``. Size and digest describe the full payload, which revisit records omit. Every
    payload is verified against its digest, and a corrupt archive fails the job.
    """

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (content for batch in batches for content in batch["content"]):
            records, buffered_bytes = [], 0
            for record in unpack_archive(archive.as_py()):
                records.append(record)
                buffered_bytes += record["payload_bytes"] + len(record["record_id"])
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .load(archive_dir)
    )
    return files.select("content").mapInArrow(
        decompress, from_arrow_schema(_RECORD_SCHEMA)
    )

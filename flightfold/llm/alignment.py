"""Aligns two tokenizers over a corpus and computes the document frequency of each linked id pair.

These counts map one vocabulary onto another for distillation and embedding transfer. A corpus has
more links than words, so links are counted by external aggregation rather than expanded into rows:

1. Tasks tokenize each text once and *spill* their pair-document records whenever the buffer fills
   up, writing one sorted, Zstandard-compressed run per radix partition (``part``) of the A ids.
2. Each partition's pair counts (``tally``) are heap-merged with bounded fan-in until one remains.
3. The merged counts are ordered by side A first, which gives the maximum count for each A id. The
   partition's runs are then streamed against them, again a bounded number per task, to compute
   each run's contribution to its documents.

A frequent token therefore costs each spill one count entry per linked token. A task holds at most
one buffer, a few runs and one partition's counts, whose size is bounded by the two vocabularies.
Runs and counts can be persisted, so a growing corpus can be recounted incrementally by merging,
without tokenizing any text twice.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    lit,
    pmod,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flightfold.functions.sql import union_all
from flightfold.llm.batches import bounded_slices, to_utf8_bytes
from flightfold.llm.memory import release_memory
from flightfold.llm.spill_runs import (
    TOKEN_ID_BITS,
    PairCounts,
    SpillBuffer,
    merge_pair_counts,
    pack_columns,
    unpack_columns,
)
from flightfold.llm.token_links import Aligner, Alignment
from flightfold.llm.tokenizing import Vocabulary
from flightfold.session import get_parallelism
from flightfold.storage.paths import SharedPath, escape_glob
from flightfold.storage.scratch import materialize, new_scratch_path

_SLICE_BYTES = 2**19
_SPILL_DOCUMENTS = 2**17

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SUM_COLUMNS = ("n_best", "count_sum")
_DIGEST_FIELD = {"groups_sha256": pa.string()}
_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", *_COUNT_COLUMNS), pa.int64()) | _DIGEST_FIELD
)
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", *_COUNT_COLUMNS, *_SUM_COLUMNS), pa.int64())
    | _DIGEST_FIELD
)
_RUN_SCHEMA = pa.schema(
    {"part": pa.int32(), "tally": pa.binary(), "records": pa.binary()}
)
# A spill has one row per run and one per document; ``place`` is the document's index in the spill.
_SPILL_SCHEMA = pa.schema(
    [("spill", pa.int64()), ("place", pa.int64()), *_SUMMARY_SCHEMA, *_RUN_SCHEMA]
)
_STORED_SCHEMAS = {
    "spilled": from_arrow_schema(_SPILL_SCHEMA),
    "tallies": "part int, tally binary",
}
_SETTINGS_FILE = "links.json"


def _align_slices(
    batches: Iterator[pa.RecordBatch], aligner: Aligner
) -> Iterator[tuple[pa.Array, Alignment]]:
    for batch in batches:
        for row_slice in bounded_slices(batch["text"], _SLICE_BYTES):
            yield batch["doc_id"][row_slice], aligner.align(
                to_utf8_bytes(batch["text"][row_slice])
            )


def _build_spill_batch(spill: int, size: int, **columns) -> pa.RecordBatch:
    columns["spill"] = np.full(size, spill)
    arrays = [
        columns.get(field.name, pa.nulls(size, field.type)) for field in _SPILL_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_SPILL_SCHEMA)


def _spread(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count so that partitions are not coalesced by size.

    Groups are more expensive to process than their compressed size suggests.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys).groupBy(*keys)


def _read_stored(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    return spark.read.schema(_STORED_SCHEMAS[dataset]).parquet(
        escape_glob(f"{folder}/{dataset}")
    )


@dataclass(frozen=True)
class CorpusAlignment:
    """A corpus's ``spilled`` runs and documents, and its per-partition counts (``tallies``)."""

    spilled: DataFrame
    tallies: DataFrame
    shards: int

    def pair_counts(self) -> DataFrame:
        """Return ``(a_id, b_id, documents, is_best)`` for every linked pair.

        ``is_best`` is true if no pair with the same A id occurs in more documents.
        """

        def decode_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for counts in (
                PairCounts(blob.as_py()) for batch in batches for blob in batch["tally"]
            ):
                columns = [
                    *np.divmod(counts.pairs, 2**TOKEN_ID_BITS),
                    counts.documents,
                    counts.is_best,
                ]
                yield pa.record_batch(columns, ["a_id", "b_id", "documents", "is_best"])

        schema = "a_id long, b_id long, documents long, is_best boolean"
        return self.tallies.select("tally").mapInArrow(decode_counts, schema)

    def documents(self) -> DataFrame:
        """Return ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``.

        There is one row per input row. ``n_best`` counts the links whose pair is the most frequent
        for its A id, including ties, and ``count_sum`` sums the corpus-wide counts of all links.
        A text with no tokens gets zero counts and an empty digest.
        """

        def compute_contributions(runs: pa.Table, merged_counts: pa.Table) -> pa.Table:
            counts = PairCounts(merged_counts["tally"][0].as_py())
            packed = [
                pack_columns(*counts.contributions(run_counts.as_py(), records.as_py()))
                for run_counts, records in zip(runs["tally"], runs["records"])
            ]
            return pa.table(
                {"spill": runs["spill"], "added": pa.array(packed, pa.binary())}
            )

        def sum_contributions(documents: pa.Table, contributions: pa.Table) -> pa.Table:
            totals = np.zeros((2, len(documents)), np.int64)
            for partial_sums in map(unpack_columns, contributions["added"].to_pylist()):
                totals[:, : partial_sums.shape[1]] += partial_sums
            sums = dict(zip(_SUM_COLUMNS, totals[:, documents["place"].to_numpy()]))
            return pa.table(
                {name: documents[name] for name in _SUMMARY_SCHEMA.names} | sums,
                _RESULT_SCHEMA,
            )

        runs_df = self.spilled.where("part IS NOT NULL").selectExpr(
            "spill",
            *_RUN_SCHEMA.names,
            f"pmod(xxhash64(spill), {self.shards}) AS shard",
        )
        replicated_counts_df = self.tallies.selectExpr(
            "*", f"explode(sequence(0L, {self.shards - 1})) AS shard"
        )
        contributions_df = (
            _spread(runs_df, "part", "shard")
            .cogroup(_spread(replicated_counts_df, "part", "shard"))
            .applyInArrow(compute_contributions, "spill long, added binary")
        )
        documents_df = self.spilled.where("part IS NULL").select(
            "spill", "place", *_SUMMARY_SCHEMA.names
        )
        return (
            documents_df.groupBy("spill")
            .cogroup(contributions_df.groupBy("spill"))
            .applyInArrow(sum_contributions, from_arrow_schema(_RESULT_SCHEMA))
        )


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE model in ``tokenizers`` format (side A) and a SentencePiece model (side B).

    Both tokenize ``(doc_id, text)`` rows without special tokens. A space is prepended for A to
    match the one B adds itself. A text has no tokens if it is null or empty, or if it does not
    round-trip byte for byte through both tokenizers. Long texts are not truncated. Every row counts
    as a document, including duplicates and rows with a null id. Other columns are ignored, and
    empty input produces empty output.

    The buffer spills into ``2 ** radix_bits`` runs once it reaches ``spill_records`` records, and
    each task processes ``fan_in`` runs on average. These settings do not affect the results.
    """

    byte_bpe_file: str
    piece_model_file: str
    spill_records: int = 2**22
    radix_bits: int = 4
    fan_in: int = 64

    def __post_init__(self):
        if self.fan_in < 2 or not 0 <= self.radix_bits <= 16:
            raise ValueError(
                "a merge needs two runs or more, and a radix of at most 16 bits"
            )

    def _map_aligned(
        self, documents: DataFrame, to_batches: Callable, schema: pa.Schema
    ) -> DataFrame:
        models = (
            Vocabulary.load(self.byte_bpe_file),
            Path(self.piece_model_file).read_bytes(),
        )

        def align_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from to_batches(_align_slices(batches, Aligner(*models)))
            release_memory()

        texts_df = documents.selectExpr(
            "bigint(doc_id) AS doc_id", "string(text) AS text"
        )
        return texts_df.mapInArrow(align_partition, from_arrow_schema(schema))

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, groups)``, with the alignment groups in text order.

        Each group holds the token ids ``a`` and ``b`` that cover the same bytes.
        """
        schema = pa.schema({"doc_id": pa.int64(), "groups": pa.string()})

        def to_batches(
            slices: Iterator[tuple[pa.Array, Alignment]],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, alignment in slices:
                yield pa.record_batch([doc_ids, alignment.groups], schema=schema)

        def parse_group(group: Column) -> Column:
            ids = (split(substring_index(group, "|", end), ",") for end in (1, -1))
            return struct(
                *(side.cast("array<int>").alias(name) for name, side in zip("ab", ids))
            )

        groups = transform(array_remove(split("groups", ";"), ""), parse_group)
        return self._map_aligned(documents, to_batches, schema).withColumn(
            "groups", groups
        )

    def count_links(self, documents: DataFrame) -> CorpusAlignment:
        """Tokenize, spill and merge. The result provides pair counts and per-document totals."""
        self.write_links(documents, folder := new_scratch_path(documents.sparkSession))
        return self.read_links(documents.sparkSession, [folder])

    def write_links(self, documents: DataFrame, folder: str) -> None:
        """Write the documents' runs and pair counts to a new folder for ``read_links``.

        The settings file is written last and acts as the completion marker.
        """
        spark = documents.sparkSession
        self._map_aligned(documents, self._spill, _SPILL_SCHEMA).write.parquet(
            f"{folder}/spilled"
        )
        spilled_df = _read_stored(spark, folder, "spilled")
        [(num_spills, max_spill_id)] = (
            spilled_df.where("place = 0").selectExpr("count(1)", "max(spill)").collect()
        )
        runs_df = spilled_df.where("part IS NOT NULL").withColumn(
            "shard", xxhash64("spill")
        )
        self._merged(runs_df, num_spills).write.parquet(f"{folder}/tallies")
        settings = dict(
            made_by=self._signature(),
            spills=num_spills,
            spill_ids=(max_spill_id or 0) + 1,
        )
        (SharedPath(spark, folder) / _SETTINGS_FILE).create(json.dumps(settings))

    def read_links(
        self, spark: SparkSession, folders: Sequence[str]
    ) -> CorpusAlignment:
        """Read and merge one or more folders; equivalent to ``count_links`` on all their documents.

        Raises ``ValueError`` unless all were written with these tokenizers and ``radix_bits``.
        """
        settings = [
            json.loads((SharedPath(spark, folder) / _SETTINGS_FILE).read_text())
            for folder in folders
        ]
        if {entry["made_by"] for entry in settings} != {self._signature()}:
            raise ValueError(
                "give folders that were written with these tokenizers and this radix"
            )
        spill_id_offsets = accumulate(
            (entry["spill_ids"] for entry in settings), initial=0
        )
        spilled_df = union_all(
            _read_stored(spark, folder, "spilled").withColumn(
                "spill", col("spill") + offset
            )
            for folder, offset in zip(folders, spill_id_offsets)
        )
        counts_df = union_all(
            _read_stored(spark, folder, "tallies").withColumn(
                "shard", lit(shard).cast("long")
            )
            for shard, folder in enumerate(folders)
        )
        if len(folders) > 1:
            counts_df = materialize(self._merged(counts_df, len(folders)))
        num_shards = self._shards_for(sum(entry["spills"] for entry in settings))
        return CorpusAlignment(spilled_df, counts_df.drop("shard"), num_shards)

    def _signature(self) -> str:
        contents = (
            Path(path).read_bytes()
            for path in (self.byte_bpe_file, self.piece_model_file)
        )
        return "/".join(
            [*(sha256(data).hexdigest() for data in contents), str(self.radix_bits)]
        )

    def _shards_for(self, num_runs: int) -> int:
        return max(-(-num_runs // self.fan_in), 1)

    def _merged(self, counts_df: DataFrame, num_runs: int) -> DataFrame:
        """Merge up to ``num_runs`` ``(part, shard, tally)`` rows per radix partition into one."""

        def merge_runs(runs: pa.Table) -> pa.Table:
            merged_counts = merge_pair_counts(runs["tally"].to_pylist())
            return runs.select(["part", "shard"])[:1].append_column(
                "tally", [[merged_counts]]
            )

        counts_df = counts_df.select("part", "shard", "tally")
        while num_runs > 1:
            num_runs = self._shards_for(num_runs)
            grouped = _spread(
                counts_df.withColumn("shard", pmod("shard", num_runs)), "part", "shard"
            )
            counts_df = grouped.applyInArrow(
                merge_runs, "part int, shard long, tally binary"
            )
        return counts_df.drop("shard")

    def _spill(
        self, slices: Iterator[tuple[pa.Array, Alignment]]
    ) -> Iterator[pa.RecordBatch]:
        for spill in count(TaskContext.get().partitionId() << 32):
            buffer = SpillBuffer(self.radix_bits)
            for doc_ids, alignment in slices:
                yield _build_spill_batch(
                    spill,
                    len(doc_ids),
                    place=buffer.documents + np.arange(len(doc_ids)),
                    doc_id=doc_ids,
                    groups_sha256=alignment.digests(),
                    **{name: getattr(alignment, name) for name in _COUNT_COLUMNS},
                )
                buffer.add(alignment.link_a, alignment.link_b, alignment.n_links)
                if (
                    buffer.records >= self.spill_records
                    or buffer.documents >= _SPILL_DOCUMENTS
                ):
                    break
            if not buffer.documents:
                return
            for partition, counts, records in buffer.runs():
                yield _build_spill_batch(
                    spill, 1, part=[partition], tally=[counts], records=[records]
                )

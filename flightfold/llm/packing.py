"""Pack tokenized documents into training sequences of bounded length, with little padding.

Documents longer than a sequence are split first. The pieces are hash-partitioned into pools of a
few thousand, and each pool is balanced independently by Karmarkar-Karp differencing. If too much
padding remains, a few more pieces are split to fill it. This takes one tokenizer pass and one
shuffle, and no task holds more than one pool in memory.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import batched
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from flightfold.functions.sql import aliased_columns
from flightfold.llm.batches import bounded_slices, to_strings
from flightfold.llm.differencing import pack_windows, reduce_padding
from flightfold.llm.memory import release_memory
from flightfold.llm.tokenizing import Encoder, Vocabulary

_PIECE_FIELDS = {
    "doc_id": pa.int64(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids": pa.binary(),
    "doc_tokens": pa.int64(),
}
_PIECES_SCHEMA = pa.schema(_PIECE_FIELDS | {"repeat": pa.int64()})
_PLACED_PIECES_SCHEMA = pa.schema(
    _PIECE_FIELDS | {"sequence_id": pa.int64(), "offset": pa.int64()}
)
_PIECE_ORDER = [(name, "ascending") for name in ("doc_id", "start", "length")]
_PIECES_PER_BATCH = 512
_SEQUENCE_BITS = 24


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` library's format. ``pool_pieces`` caps
    the average number of pieces per pool. A document that fits in a sequence is split only while
    its pool's padding ratio would otherwise exceed ``max_padding``.
    """

    tokenizer_file: str
    end_id: int
    capacity: int = 2048
    pool_pieces: int = 8192
    max_padding: float = 0.01

    def pack(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)`` for each piece.

        Reads only ``(doc_id, text)``. ``ids`` holds little-endian uint32 token ids. ``start`` is
        the piece's token position in its document, and ``offset`` its position in the sequence.
        Null or empty text yields just the end token, and long text spans as many sequences as
        needed. Every row is packed, even if its id is null or duplicated. Sequence ids are unique
        but not consecutive. Empty input returns no rows.
        """
        pools = self._cut(documents).groupBy("pool")

        def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batched(
                self._placed(pa.concat_batches(list(batches))), _PIECES_PER_BATCH
            ):
                yield pa.record_batch(
                    list(map(list, zip(*rows))), schema=_PLACED_PIECES_SCHEMA
                )
            release_memory()

        return pools.applyInArrow(pack_pool, from_arrow_schema(_PLACED_PIECES_SCHEMA))

    def _cut(self, documents: DataFrame) -> DataFrame:
        """Tokenize documents, split them into pieces and assign each piece a ``pool``.

        Token ids are stored as uint16 where possible to reduce shuffle size.
        """
        vocabulary = Vocabulary.load(self.tokenizer_file)
        capacity = self.capacity

        def split_document(
            doc_id: int, ids: np.ndarray, occurrence: int
        ) -> Iterator[tuple]:
            ids = np.append(ids, np.uint32(self.end_id))
            ids = ids.astype("<u2" if ids.max() < 2**16 else "<u4")
            for start in range(0, len(ids), capacity):
                piece = ids[start : start + capacity]
                yield doc_id, start, len(piece), piece.tobytes(), len(ids), occurrence

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            release_memory()
            encoder = Encoder(vocabulary)
            for batch in batches:
                occurrences = Counter()
                for row_slice in bounded_slices(batch["text"]):
                    pieces = []
                    encoded = encoder.encode(to_strings(batch["text"][row_slice]))
                    for doc_id, ids in zip(
                        batch["doc_id"][row_slice].to_pylist(), encoded
                    ):
                        pieces += split_document(doc_id, ids, occurrences[doc_id])
                        occurrences[doc_id] += 1
                    yield pa.record_batch(
                        list(map(list, zip(*pieces))), schema=_PIECES_SCHEMA
                    )

        texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        # Each token is at least one byte, which bounds the piece count without tokenizing twice.
        max_pieces = texts.selectExpr(
            f"sum(1 + coalesce(octet_length(text), 0) DIV {capacity})"
        ).first()
        num_pools = -(-(max_pieces[0] or 1) // self.pool_pieces)
        # Salt duplicate rows with their occurrence number so they also spread across pools.
        pool_hash = (
            "xxhash64(doc_id, start, repeat, IF(repeat > 0, spark_partition_id(), 0))"
        )
        pieces = texts.mapInArrow(tokenize, from_arrow_schema(_PIECES_SCHEMA))
        return pieces.withColumn("pool", expr(f"pmod({pool_hash}, {num_pools})")).drop(
            "repeat"
        )

    def _placed(self, pool: pa.RecordBatch) -> Iterator[tuple]:
        order = pc.sort_indices(pool, _PIECE_ORDER)
        doc_ids, starts, lengths, doc_lengths = (
            pool[name].take(order).to_pylist()
            for name in _PIECE_FIELDS
            if name != "ids"
        )
        windows = pack_windows(lengths, self.capacity)
        sequences = reduce_padding(windows, lengths, self.capacity, self.max_padding)
        for sequence_id, segments in enumerate(
            sequences, pool["pool"][0].as_py() << _SEQUENCE_BITS
        ):
            offset = 0
            for index, start, length in segments:
                id_bytes = pool["ids"][order[index].as_py()].as_py()
                ids = np.frombuffer(id_bytes, f"<u{len(id_bytes) // lengths[index]}")
                piece = (
                    starts[index] + start,
                    length,
                    ids[start:][:length].astype("<u4").tobytes(),
                )
                yield doc_ids[index], *piece, doc_lengths[index], sequence_id, offset
                offset += length


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one ``(sequence_id, ids, piece_offsets)`` row per sequence."""
    sorted_pieces = pieces.groupBy("sequence_id").agg(
        *aliased_columns(pieces="sort_array(collect_list(struct(offset, ids)))")
    )
    return sorted_pieces.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        "pieces.offset AS piece_offsets",
    )

"""Test that Arrow batches sent to Python stay small and that batch size does not affect results."""

from random import Random

import pyarrow as pa

from flightfold.llm.memory import limit_arrow_batches
from flightfold.llm.queries import default_packer
from tests.compare import values
from tests.llm.corpus import create_df, generate_text

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_batch_bytes_without_dropping_wide_rows(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes], "texts": [len(batch)]})

    session = spark.newSession()
    limit_arrow_batches(session)
    texts = session.range(0, 2000, 1, 1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    batch_stats = texts.mapInArrow(measure_batches, "size long, texts long")
    max_batch_bytes, row_count = batch_stats.selectExpr(
        "max(size)", "sum(texts)"
    ).first()
    assert max_batch_bytes <= 4 * 2**20 and row_count == 2000


def test_preserves_existing_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "1000")
    limit_arrow_batches(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1000"


def test_packing_is_independent_of_batch_size(spark):
    rng = Random(0)
    records = [
        (doc_id, generate_text(rng, rng.randrange(1, 90))) for doc_id in range(1500)
    ]

    def pack(batch_bytes: int) -> list[tuple]:
        session = spark.newSession()
        session.conf.set(MAX_BATCH_BYTES_KEY, str(batch_bytes))
        pieces = default_packer().pack(create_df(session, "documents", records))
        return values(pieces, "doc_id", "start", "length", "sequence_id", "offset")

    baseline = pack(2**26)
    assert (
        sum(start == 0 for _, start, *_ in baseline) == len(records)
        and pack(2**13) == baseline
    )

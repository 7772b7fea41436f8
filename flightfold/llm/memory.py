"""Limit tasks' off-heap memory use, which counts towards the executor's memory limit on a cluster."""

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch includes the row that crosses this limit, so leave headroom to fit a 4 MiB buffer.
_MAX_BATCH_BYTES = 7 * 2**19


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    With Spark's defaults, a batch of documents takes tens of megabytes and is held twice in JVM
    direct memory and once more in the Python worker. Batch size does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_MAX_BATCH_BYTES))


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

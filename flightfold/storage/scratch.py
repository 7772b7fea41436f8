"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet there. Such a result survives the loss of any executor, can be
read column by column, and tells the planner its true size.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from flightfold.functions.sql import aliased_columns
from flightfold.session import get_checkpoint_dir
from flightfold.storage.paths import SharedPath

_scratch_folders: dict[tuple[str, str], str] = {}
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "passing scratch folder", default=None
)


@dataclass(frozen=True)
class WriteResult:
    """A DataFrame backed by the written files, with metrics observed during the write."""

    rows: DataFrame
    count: int
    totals: dict[str, Any]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, deleted when the application or ``passing_scratch`` exits."""
    if scoped_folder := _scoped_scratch_folder.get():
        return f"{scoped_folder}/{uuid4().hex}"
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _scratch_folders:
        folder = SharedPath(spark, f"{checkpoint_dir}/flightfold-scratch-{uuid4().hex}")
        folder.create_temporary_folder()
        _scratch_folders[cache_key] = str(folder)
    return f"{_scratch_folders[cache_key]}/{uuid4().hex}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope scratch data to this context and delete it on exit.

    Streams run for months, so each micro-batch cleans up its own scratch data. Work started with
    ``run_concurrently`` inherits the scope; other threads do not.
    """
    with SharedPath(spark, new_scratch_path(spark)).passing_folder() as folder:
        token = _scoped_scratch_folder.set(str(folder))
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def save(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    *sort_columns: str,
    **aggregates: str,
) -> WriteResult:
    """Write ``rows`` to a new Parquet directory, computing ``aggregates`` during the write.

    The first of ``sort_columns`` partitions the output, and the rest sort rows within each file.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *aliased_columns(_rows="count(1)", **aggregates)
    )
    writer = (
        observed_df.sortWithinPartitions(*sort_columns).write
        if sort_columns
        else observed_df.write
    )
    writer.parquet(path, partitionBy=sort_columns[0] if sort_columns else None)
    metrics = observation.get
    row_count = metrics.pop("_rows")
    written_df = spark.read.schema(rows.schema).parquet(path)
    # An always-false filter marks the result as empty, so the optimiser can drop downstream joins.
    return WriteResult(
        written_df if row_count else written_df.filter("false"), row_count, metrics
    )


def save_to_scratch(
    rows: DataFrame, spark: SparkSession | None = None, /, **aggregates: str
) -> WriteResult:
    """Write ``rows`` to a new scratch path using ``save``.

    ``spark`` is the session used to read the data back, and defaults to the DataFrame's session.
    """
    spark = spark or rows.sparkSession
    return save(spark, rows, new_scratch_path(spark), **aggregates)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to avoid recomputing a result that is reused or built iteratively."""
    return save_to_scratch(rows).rows

"""Read row counts and expiry bounds for a table's folders using only Parquet footer statistics."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from flightfold.functions.sql import aliased_columns
from flightfold.storage.layouts import EXPIRY_COLUMN, PARTITION, SEGMENT
from flightfold.storage.tables import partition_of


@dataclass(frozen=True)
class ExpiryBounds:
    rows: int
    first_day: int
    last_day: int


@cache
def _get_pushdown_session(spark: SparkSession) -> SparkSession:
    """Return a session with Parquet aggregate pushdown enabled, which requires DataSource V2."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def read_footer_stats(
    spark: SparkSession, table_root: str, folders: Sequence[str]
) -> DataFrame:
    """Return one stats row per folder. Grouping by partition columns allows aggregate pushdown."""
    schema = f"{EXPIRY_COLUMN} int, {SEGMENT} string, {PARTITION} string"
    reader = (
        _get_pushdown_session(spark).read.schema(schema).option("basePath", table_root)
    )
    aggregates = aliased_columns(
        stored="count(1)",
        first_day=f"min({EXPIRY_COLUMN})",
        last_day=f"max({EXPIRY_COLUMN})",
    )
    return reader.parquet(*folders).groupBy(SEGMENT, PARTITION).agg(*aggregates)


def read_expiry_bounds(
    spark: SparkSession, folders: Sequence[str]
) -> dict[str, ExpiryBounds]:
    """Return the expiry bounds of each folder, skipping tables that are not yet partitioned."""
    folders_by_root = defaultdict(list)
    for folder in filter(partition_of, folders):
        folders_by_root[folder.rsplit("/", 2)[0]].append(folder)
    return {
        f"{root}/{SEGMENT}={segment}/{PARTITION}={partition}": ExpiryBounds(*stats)
        for root, table_folders in folders_by_root.items()
        for segment, partition, *stats in read_footer_stats(
            spark, root, table_folders
        ).collect()
    }

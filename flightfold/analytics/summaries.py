"""Persisted HyperLogLog sketches and Bloom filters, queryable without the source data."""

from pyspark.sql import DataFrame, SparkSession

from flightfold.feeds import STATUS
from flightfold.functions.sql import aliased_columns, all_not_null, records
from flightfold.functions.times import utc_date, week_start
from flightfold.operators.bloom import (
    VALUES_PER_WORD,
    build_filter,
    merge_filters,
    might_contain,
)
from flightfold.plans.downloads import ledger_entries
from flightfold.plans.inbox import get_loaded_file_names
from flightfold.storage.tables import Snapshot
from flightfold.storage.warehouse import Warehouse, trial_warehouse

DAILY_SKETCHES_TABLE = "daily_voyage_sketches"
BLOOM_FILTER_TABLE = "loaded_name_filter"

# 2^14 registers per sketch give a standard error of 0.8%.
_HLL_PRECISION = 14

# Bits set per word in a filter at capacity: about eight per value, minus collisions.
_FULL_WORD_BITS = 7 * VALUES_PER_WORD


def build_daily_sketches(warehouse: Warehouse) -> DataFrame:
    """Store a HyperLogLog sketch of the voyages updated per airport and UTC day."""
    with warehouse.transaction(DAILY_SKETCHES_TABLE) as tables:
        daily_sketches = (
            tables.read("schedule_log")
            .filter(all_not_null("voyageid", "airport_iata"))
            .groupBy("airport_iata", *aliased_columns(day=utc_date("lastupdated")))
            .agg(
                *aliased_columns(
                    log_rows="count(1)",
                    sketch=f"hll_sketch_agg(xxhash64(voyageid), {_HLL_PRECISION})",
                )
            )
        )
        return tables.overwrite(DAILY_SKETCHES_TABLE, daily_sketches).rows


def estimate_voyages_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct voyages per day, week and overall from the daily sketches alone."""
    periods = [
        dict(period="'day'", start="day"),
        dict(period="'week'", start=week_start("day")),
        dict(period="'all'", start="date(NULL)"),
    ]
    return (
        daily_sketches.selectExpr("*", f"inline({records(periods)})")
        .groupBy("airport_iata", "period", "start")
        .agg(
            *aliased_columns(
                period_start="coalesce(start, min(day))",
                log_rows="sum(log_rows)",
                voyages="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .drop("start")
    )


def _count_set_bits(tables: Snapshot) -> dict[int, int]:
    """Count set bits per stored filter size. Sizes double, so there are few rows to collect."""
    if not tables.has(BLOOM_FILTER_TABLE):
        return {}
    bit_counts = (
        tables.read(BLOOM_FILTER_TABLE)
        .groupBy("words")
        .agg(*aliased_columns(used="sum(bit_count(bits))"))
    )
    return dict(bit_counts.collect())


def add_to_bloom_filter(warehouse: Warehouse, file_names: DataFrame) -> None:
    """Add each ``file_name`` to the stored Bloom filter of loaded file names.

    When the largest filter would reach capacity, a larger one is added alongside it. This keeps
    the false positive rate low without rebuilding from previously added names.
    """
    words_needed = -(-file_names.count() // VALUES_PER_WORD)
    with warehouse.transaction(BLOOM_FILTER_TABLE) as tables:
        bit_counts = _count_set_bits(tables)
        num_words = max(bit_counts, default=0)
        if bit_counts.get(num_words, 0) / _FULL_WORD_BITS + words_needed >= num_words:
            num_words = 2 * max(num_words, words_needed, 512)
        bloom_filter = build_filter(file_names, "file_name", num_words)
        if bit_counts:
            bloom_filter = merge_filters(
                bloom_filter.unionByName(tables.read(BLOOM_FILTER_TABLE))
            )
        tables.overwrite(BLOOM_FILTER_TABLE, bloom_filter)


def probe_bloom_filter(warehouse: Warehouse, file_names: DataFrame) -> DataFrame:
    """Flag each distinct ``file_name`` with ``maybe_loaded``. There are no false negatives."""
    tables = warehouse.snapshot()
    membership = might_contain(
        file_names,
        "file_name",
        tables.read(BLOOM_FILTER_TABLE),
        list(_count_set_bits(tables)),
    )
    return membership.toDF("file_name", "maybe_loaded")


def approx_changed_voyages(spark: SparkSession, location: str) -> DataFrame:
    """Estimate changed voyages per airport by day, by week and overall, for sizing exports."""
    return estimate_voyages_per_period(
        build_daily_sketches(trial_warehouse(spark, location))
    )


def loaded_name_filter(spark: SparkSession, location: str) -> DataFrame:
    """Check downloaded status file names against a Bloom filter of those already loaded."""
    warehouse = trial_warehouse(spark, location)
    tables = warehouse.snapshot()
    add_to_bloom_filter(warehouse, get_loaded_file_names(tables, STATUS))
    return probe_bloom_filter(
        warehouse, ledger_entries(tables.read("file_ledger"), STATUS.download_ledger)
    )

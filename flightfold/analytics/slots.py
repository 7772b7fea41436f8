"""Reports on allocated slots: daily changes, turnarounds, adherence and capacity."""

from pyspark.sql import DataFrame, SparkSession

from flightfold.analytics.punctuality import ON_TIME_MINUTES
from flightfold.feeds import SLOT, STATUS
from flightfold.functions.identifiers import normalise_flight_number
from flightfold.functions.sql import aliased_columns, all_not_null
from flightfold.functions.times import (
    MINUTES_PER_DAY,
    combine_date_and_time,
    minutes_between,
    week_start,
)
from flightfold.operators.ordered import asof_join
from flightfold.plans.schedule import SCHEDULED_FILE_TYPE
from flightfold.plans.voyages import fold_voyages
from flightfold.storage.warehouse import read_table

# Natural key that identifies a slot.
SLOT_KEY = (
    "airport",
    "arrdep",
    "operator_code",
    "flightnumber",
    "last_next_iata",
    "slot_date",
)

MATCH_WINDOW_MINUTES = 12 * 60


def diff_slot_listings(slot_rows: DataFrame) -> DataFrame:
    """Find slots added, removed or changed from an airport's three-day listing to the next day's.

    Each row is exploded into two: the new side of its own day's comparison and the old side of
    the next day's. A single aggregation can then align both sides.
    """
    scheduled_slots = slot_rows.filter(f"file_type = {SCHEDULED_FILE_TYPE}").select(
        *SLOT_KEY, "slot_id", "slot_time", "aircraft_iata", "file_date"
    )

    def explode_diff_sides(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr("*", "explode(array(true, false)) AS is_new")
        return exploded.selectExpr(
            "* EXCEPT (file_date)", "file_date + IF(is_new, 0, 1) AS file_date"
        )

    comparable_dates = (
        explode_diff_sides(scheduled_slots.select("airport", "file_date").distinct())
        .groupBy("airport", "file_date")
        .count()
        .filter("count = 2")
    )
    latest_values = "max_by(struct(slot_time, aircraft_iata), slot_id)"
    return (
        explode_diff_sides(scheduled_slots.filter(all_not_null(*SLOT_KEY)))
        .filter("slot_date BETWEEN file_date AND file_date + 1")
        .groupBy("file_date", *SLOT_KEY)
        .agg(
            *aliased_columns(
                old=f"{latest_values} FILTER (WHERE NOT is_new)",
                new=f"{latest_values} FILTER (WHERE is_new)",
            )
        )
        .filter("NOT (old <=> new)")
        .join(comparable_dates, ["airport", "file_date"], "left_semi")
        .select(
            "file_date",
            *SLOT_KEY,
            *aliased_columns(
                change_kind="nvl2(old, nvl2(new, 'changed', 'removed'), 'added')",
                old_time="old.slot_time",
                new_time="new.slot_time",
                old_aircraft="old.aircraft_iata",
                new_aircraft="new.aircraft_iata",
            ),
        )
    )


def match_turnaround_slots(slot_rows: DataFrame) -> DataFrame:
    """Match each arrival with a turnaround flight to that flight's next departure within a day."""
    join_keys = ["file_name", "airport", "operator_code", "flightnumber"]
    timestamped_slots = slot_rows.selectExpr(
        "*", f"{combine_date_and_time('slot_date', 'slot_time')} AS moment"
    )
    arrivals = timestamped_slots.filter(
        f"arrdep = 'A' AND {all_not_null('moment', 'turn_operator_code', 'turn_flightnumber')}"
    ).selectExpr(
        "slot_id AS arrival_slot_id",
        "file_name",
        "airport",
        "turn_operator_code AS operator_code",
        "turn_flightnumber AS flightnumber",
        "moment",
    )
    departures = timestamped_slots.filter("arrdep = 'D' AND moment IS NOT NULL").select(
        *join_keys, "moment", "slot_id"
    )
    ground_minutes = minutes_between("moment", "following.moment")
    return asof_join(arrivals, departures, join_keys, "moment").select(
        "arrival_slot_id",
        *aliased_columns(
            departure_slot_id=f"IF({ground_minutes} <= {MINUTES_PER_DAY}, following.slot_id, NULL)",
            ground_minutes=f"IF({ground_minutes} <= {MINUTES_PER_DAY}, {ground_minutes}, NULL)",
        ),
    )


def compute_slot_adherence(schedule_log: DataFrame) -> DataFrame:
    """Match each slot to its flight's nearest actual movement and classify its adherence.

    The join uses route, airline and normalised flight number rather than the voyage key, which
    changes with flight number padding or a retiming past midnight.
    """
    route_cols = ["origin_iata", "destination_iata", "arr_dep", "airline_iata"]

    def get_movement_times(
        feed: str, departure_col: str, arrival_col: str
    ) -> DataFrame:
        time_expr = f"CASE arr_dep WHEN 'D' THEN {departure_col} WHEN 'A' THEN {arrival_col} END"
        feed_rows = schedule_log.filter(f"feed = '{feed}'")
        return (
            fold_voyages(
                feed_rows, [*route_cols, "flightnumber", departure_col, arrival_col]
            )
            .select(
                "voyageid",
                *route_cols,
                *aliased_columns(
                    number=normalise_flight_number("flightnumber"), time=time_expr
                ),
            )
            .filter("time IS NOT NULL")
        )

    def build_candidate_expr(neighbour: str) -> str:
        distance = f"abs({minutes_between('time', f'{neighbour}.time')})"
        candidate = f"struct({distance} AS distance, {neighbour}.time AS time)"
        return f"IF({distance} <= {MATCH_WINDOW_MINUTES}, {candidate}, NULL)"

    slots = get_movement_times(SLOT.code, "std", "sta")
    movements = get_movement_times(STATUS.code, "atd", "ata").drop("voyageid")
    outcome = f"""CASE
        WHEN actual_at IS NULL THEN 'unmatched'
        WHEN abs(offset_minutes) <= {ON_TIME_MINUTES} THEN 'on_slot'
        ELSE 'off_slot'
    END"""
    return asof_join(
        slots, movements, [*route_cols, "number"], "time", both_ways=True
    ).select(
        "voyageid",
        *aliased_columns(
            slot_at="time",
            actual_at=f"least({build_candidate_expr('previous')}, {build_candidate_expr('following')}).time",
            offset_minutes=minutes_between("time", "actual_at"),
            outcome=outcome,
        ),
    )


def rank_origins_by_seats(slot_rows: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the top origins by planned seats per airport and week, using each slot's latest row."""
    window_spec = (
        "PARTITION BY airport, week_start ORDER BY total_seats DESC, last_next_iata"
    )
    measures = dict(
        flights="count(1)",
        total_seats="sum(seats)",
        expected_pax="sum(seats * loadfactor) FILTER (WHERE loadfactor BETWEEN 0 AND 1)",
    )
    return (
        slot_rows.filter(f"arrdep = 'A' AND {all_not_null(*SLOT_KEY)}")
        .groupBy(*SLOT_KEY)
        .agg(
            *aliased_columns(
                line="max_by(struct(seats, loadfactor), struct(file_date, slot_id))"
            )
        )
        .select(*SLOT_KEY, "line.*")
        .filter("seats > 0")
        .groupBy(
            "airport",
            *aliased_columns(week_start=week_start("slot_date")),
            "last_next_iata",
        )
        .agg(*aliased_columns(**measures))
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
        .filter(f"place <= {top_n}")
        .select("airport", "week_start", "place", "last_next_iata", *measures)
    )


def slot_file_changes(spark: SparkSession, location: str) -> DataFrame:
    """Report the slots added, removed or changed in each day's rolling slot listing."""
    return diff_slot_listings(read_table(spark, location, "slot_rows"))


def slot_turn_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Pair arrival slots with their turnaround departure slots and report planned ground time."""
    return match_turnaround_slots(read_table(spark, location, "slot_rows"))


def slot_adherence(spark: SparkSession, location: str) -> DataFrame:
    """Compare allocated slots with actual movements and flag off-slot flights."""
    return compute_slot_adherence(read_table(spark, location, "schedule_log"))


def inbound_capacity_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Report each airport's top five origins by weekly seats, with expected passenger counts."""
    return rank_origins_by_seats(read_table(spark, location, "slot_rows"))

"""Flight ID ranges used to co-partition the flight, carrier and leg tables.

Loads assign sequential IDs, so fixed-width ranges give evenly sized partitions. Pre-existing IDs
in the input tables can have any distribution, so they are split at each day's first flight ID.
Those bounds are computed once, when the tables are first partitioned. Any other ID has no range
and goes to the default partition, which every lookup scans.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flightfold.functions.sql import aliased_columns

ID_RANGE_SIZE = 2**22

# Counter keys for the lower (exclusive) and upper (inclusive) bounds of load-assigned status IDs.
LAST_GIVEN_ID = "last given status id"
LAST_LOADED_ID = "last status id"

INPUT_BOUNDS_KEY = "given flight id bounds"
_MAX_INPUT_RANGES = 256


def compute_input_bounds(flights_df: DataFrame) -> dict[str, int]:
    """Compute the ID range bounds of the input flights and return them as counters."""
    by_day = flights_df.groupBy(*aliased_columns(day="date(flight_sent_datetime)"))
    daily_ranges = by_day.agg(
        *aliased_columns(first="min(flight_id)", last="max(flight_id)")
    ).collect()
    starts = sorted({row.first for row in daily_ranges})[
        :: len(daily_ranges) // _MAX_INPUT_RANGES + 1
    ]
    bounds = [*starts, max(row.last for row in daily_ranges)] if daily_ranges else []
    return {INPUT_BOUNDS_KEY: len(bounds)} | {
        f"{INPUT_BOUNDS_KEY} {i}": bound for i, bound in enumerate(bounds)
    }


@dataclass(frozen=True)
class FlightRanges:
    """Mapping from flight IDs to range partitions.

    ``bounds`` holds the first ID of each input range, followed by the last ID of the final range.
    Ranges are numbered in ID order: input ranges are negative and loaded ranges are non-negative.
    """

    bounds: Sequence[int]
    loaded: range

    @classmethod
    def of(cls, counters: Mapping[str, int]) -> "FlightRanges":
        bounds = [
            counters[f"{INPUT_BOUNDS_KEY} {i}"]
            for i in range(counters.get(INPUT_BOUNDS_KEY, 0))
        ]
        last_id = counters.get(LAST_LOADED_ID, 0)
        return cls(bounds, range(counters.get(LAST_GIVEN_ID, last_id) + 1, last_id + 1))

    def of_id(self, column: str) -> str:
        """Return a SQL expression for an ID's range number as a string, or null if it has none."""
        starts = self.bounds[:-1]

        def build_binary_search_expr(low: int, high: int) -> str:
            if (middle := (low + high) // 2) == low:
                return f"'{low - len(starts)}'"
            left_expr = build_binary_search_expr(low, middle)
            right_expr = build_binary_search_expr(middle, high)
            return f"IF({column} < {starts[middle]}L, {left_expr}, {right_expr})"

        input_range_expr = "NULL"
        if starts:
            is_input_id = f"{column} BETWEEN {starts[0]}L AND {self.bounds[-1]}L"
            input_range_expr = (
                f"IF({is_input_id}, {build_binary_search_expr(0, len(starts))}, NULL)"
            )
        is_loaded_id = (
            f"{column} BETWEEN {self.loaded.start}L AND {self.loaded.stop - 1}L"
        )
        return f"IF({is_loaded_id}, string({column} DIV {ID_RANGE_SIZE}), {input_range_expr})"

    def first_from(self, flight_id: int) -> int:
        """Return a lower bound on the range numbers that can contain IDs >= ``flight_id``."""
        if self.loaded and flight_id >= self.loaded.start:
            return flight_id // ID_RANGE_SIZE
        return bisect_right(self.bounds[:-1], flight_id) - len(self.bounds)

"""Airline, airport and type code lookup tables, prepared for equi-joins."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from flightfold.functions.sql import aliased_columns, is_in
from flightfold.operators.joins import broadcast_if_small
from flightfold.storage.tables import Snapshot

# JVM time zone ids differ from the IANA list: the JVM also accepts plain offsets, and a few
# legacy names are resolved by Spark instead.
_NON_IANA_ZONE_PATTERN = r"\A(Z|UT|(UTC?|GMT)?[+-].*|SystemV/.*)\z"
_EXTRA_IANA_ZONES = ("EST", "HST", "MST", "GMT+0", "GMT-0")


def _iana_zone_or_null(zone_col: str) -> str:
    """Build SQL that nulls non-IANA time zones, since converting with an unknown zone fails."""
    is_resolvable = (
        f"try_reflect('java.time.ZoneId', 'of', coalesce({zone_col}, '')) IS NOT NULL"
    )
    is_iana = f"({is_resolvable} AND {zone_col} NOT RLIKE r'{_NON_IANA_ZONE_PATTERN}') OR {is_in(zone_col, _EXTRA_IANA_ZONES)}"
    return f"IF({is_iana}, {zone_col}, NULL)"


@dataclass(frozen=True)
class CodeLists:
    """Lookups over the three code tables. Each is broadcast if a size check shows it is small.

    The tables may contain duplicate codes. Lookups preserve duplicates unless stated otherwise,
    since every match yields a schedule row.
    """

    airlines: DataFrame
    airports: DataFrame
    type_codes: DataFrame

    @classmethod
    def read(cls, tables: Snapshot) -> "CodeLists":
        return cls(
            tables.read("airlines"), tables.read("airports"), tables.read("type_codes")
        )

    def active_airlines(self) -> DataFrame:
        active = self.airlines.filter("airline_active = 'Y'")
        return broadcast_if_small(active.select("airline_iata", "airline_icao"))

    def operators(self) -> DataFrame:
        """Return one row per airline and ``operator_code``: its ICAO code, plus IATA if active.

        Exploding the codes allows a hash join; an OR condition would require a nested loop join.
        """
        codes = "array(airline_icao, IF(airline_active = 'Y', airline_iata, NULL))"
        return broadcast_if_small(
            self.airlines.selectExpr(
                f"explode(array_distinct(array_compact({codes}))) AS operator_code",
                "airline_iata",
                "airline_icao",
            )
        )

    def airport_details(self, join_key: str, prefix: str) -> DataFrame:
        """Return ``<prefix>_icao`` and ``<prefix>_zone`` by IATA code; unknown zones are null."""
        return broadcast_if_small(
            self.airports.selectExpr(
                f"airport_iata AS {join_key}",
                f"airport_icao AS {prefix}_icao",
                f"{_iana_zone_or_null('airport_timezone_name')} AS {prefix}_zone",
            )
        )

    def airport_zone(self, join_key: str, prefix: str) -> DataFrame:
        """Return one ``<prefix>_zone`` per IATA code, taken from the lowest ``airport_id``."""
        zones = self.airports.groupBy("airport_iata").agg(
            *aliased_columns(zone="min_by(airport_timezone_name, airport_id)")
        )
        return broadcast_if_small(
            zones.selectExpr(
                f"airport_iata AS {join_key}",
                f"{_iana_zone_or_null('zone')} AS {prefix}_zone",
            )
        )

    def airports_of_interest(self, join_key: str) -> DataFrame:
        """Return the distinct IATA codes flagged ``of_interest`` in any row."""
        flagged = self.airports.filter("of_interest AND airport_iata IS NOT NULL")
        return broadcast_if_small(
            flagged.selectExpr(f"airport_iata AS {join_key}").distinct()
        )

    def service_types(self, join_key: str) -> DataFrame:
        services = self.type_codes.filter("code_kind = 'service'")
        return broadcast_if_small(
            services.selectExpr(f"type_code AS {join_key}", "servicetype_pax")
        )

    def excluded_types(self) -> DataFrame:
        """Return each distinct ``flight_type`` that triggers no export, flagged ``excluded``."""
        excluded = self.type_codes.filter(
            "code_kind = 'service' AND service_type_exclude IS NOT NULL"
        )
        types = excluded.selectExpr(
            "type_code AS flight_type", "true AS excluded"
        ).distinct()
        return broadcast_if_small(types)

    def aircraft_types(self, join_key: str, icao_col: str) -> DataFrame:
        aircraft = self.type_codes.filter("code_kind = 'aircraft'")
        return broadcast_if_small(
            aircraft.selectExpr(
                f"type_code AS {join_key}", f"aircraft_icao AS {icao_col}"
            )
        )

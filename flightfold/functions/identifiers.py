"""SQL expressions for flight numbers, voyage keys and the voyage GUIDs used downstream."""

import uuid

from flightfold.functions.times import format_yyyymmdd


def pad_flight_number(number: str) -> str:
    """Left-pad a flight number with zeros, or truncate it, to four characters."""
    return f"lpad({number}, 4, '0')"


def normalise_flight_number(number: str) -> str:
    """Trim surrounding spaces and leading zeros so that flight numbers match across both feeds."""
    return f"trim(LEADING '0' FROM trim({number}))"


def flight_designator(airline: str, number: str) -> str:
    """Build a seven-character designator: three for the airline and four for the flight number."""
    return f"concat(rpad({airline}, 3, ' '), {pad_flight_number(number)})"


def voyage_key(
    origin: str, destination: str, day: str, airline: str, number: str, direction: str
) -> str:
    """Build the key for a carrier's dated leg, per departure or arrival; null if any part is null."""
    date_digits = format_yyyymmdd(day)
    return f"concat({origin}, {destination}, {date_digits}, trim({airline}), trim({number}), {direction})"


def uuid5(name: str, namespace: uuid.UUID = uuid.NAMESPACE_DNS) -> str:
    """Generate an RFC 4122 name-based (version 5) UUID, in lower case with hyphens."""
    digest = f"sha1(concat(X'{namespace.hex}', binary({name})))"
    variant = (
        f"translate(substr({digest}, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab')"
    )
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return f"regexp_replace({digest}, '{pattern}', concat('$1-$2-5$3-', {variant}, '$4-$5'))"

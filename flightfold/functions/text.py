"""Strict string parsers. Malformed input returns null instead of raising an error."""

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def strip(text: str) -> str:
    """Remove leading and trailing ASCII whitespace, including tabs."""
    return rf"regexp_replace({text}, r'\A\s+|\s+\z', '')"


def parse_int(text: str) -> str:
    return f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS int), NULL)"


def parse_decimal(text: str) -> str:
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"


def _date_pattern(separator: str) -> str:
    return separator.join(["([0-9]{4})", "([0-9]{2})", "([0-9]{2})"])


def parse_date(text: str, separator: str = "-") -> str:
    """Parse a fixed-width year, month and day. Year 0000 is rejected."""
    pattern = rf"r'\A(?!0000){_date_pattern(separator)}\z'"
    iso_date = (
        text if separator == "-" else f"regexp_replace({text}, {pattern}, '$1-$2-$3')"
    )
    return f"IF({text} RLIKE {pattern}, try_cast({iso_date} AS date), NULL)"


def extract_date_digits(text: str) -> str:
    """Extract the digits of the first ``YYYYMMDD`` match, else ``YYYY-MM-DD``, else ``YYYY_MM_DD``."""
    matches = ", ".join(
        f"regexp_substr({text}, '{_date_pattern(sep)}')" for sep in ("", "-", "_")
    )
    return f"translate(coalesce({matches}), '-_', '')"


def split_lines(text: str) -> str:
    """Split text on LF or CRLF. A trailing newline does not produce an extra line."""
    return rf"split(regexp_replace({text}, r'\r?\n\z', ''), r'\r?\n', -1)"


def split_csv_fields(line: str) -> str:
    """Split a CSV line into an array with one element per field.

    An empty field is null unless it is quoted. A doubled quote inside a quoted field is unescaped,
    and an unterminated quoted field extends to the end of the line.
    """
    raw_fields = f"""IF(
        contains({line}, '"'),
        regexp_extract_all(concat(',', {line}), r',((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)', 1),
        split({line}, ',', -1)
    )"""
    quoted, suffix = (
        rf"regexp_extract(field, r'\A{_QUOTED_FIELD_PATTERN}([^,]*)', {group})"
        for group in (1, 2)
    )
    return f"""transform({raw_fields}, field -> CASE
        WHEN startswith(field, '"') THEN concat(replace({quoted}, '""', '"'), {suffix})
        WHEN field != '' THEN field
    END)"""


def quote_csv_field(text: str) -> str:
    return f"""concat('"', replace({text}, '"', '""'), '"')"""

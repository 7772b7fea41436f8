"""Read an archive of CSV exports back into typed rows.

An export is a ``<name>.csv`` file, or a directory of that name containing part files. It is
considered sent once a ``<name>.trg`` trigger file exists in the same directory.
"""

from pyspark.sql import DataFrame, SparkSession

from flightfold.functions.sql import literal, aliased_columns
from flightfold.functions.times import from_utc_ntz
from flightfold.schemas import VOYAGE_FACTS, to_ddl
from flightfold.storage.paths import SharedPath, escape_glob
from flightfold.storage.real_files import SCANNED_PATH_EXPR

_RUN_TIME_PATTERN = (
    r"_output_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})-([0-9]{2})-([0-9]{2})"
)
_GUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"

# An explicit lineSep makes the reader preserve line endings inside quoted fields.
_CSV_OPTIONS = dict(
    header=True,
    multiLine=True,
    lineSep="\n",
    escape='"',
    columnNameOfCorruptRecord="damaged",
)


def list_exports(listing_df: DataFrame) -> DataFrame:
    """Return ``(export_name, sent_at)`` for each export in a directory listing.

    ``sent_at`` is the run time in the export name, falling back to the trigger file's modification
    time for backdated exports, whose names have no run time. It is null without a trigger file.
    """
    run_time_match = f"regexp_substr(export_name, {literal(_RUN_TIME_PATTERN)})"
    run_time = (
        f"regexp_replace({run_time_match}, {literal(_RUN_TIME_PATTERN)}, '$1 $2:$3:$4')"
    )
    sent_at = f"coalesce({from_utc_ntz(f'try_cast({run_time} AS timestamp_ntz)')}, triggered_at)"
    return (
        listing_df.groupBy(
            *aliased_columns(export_name="left(file_name, length(file_name) - 4)")
        )
        .agg(
            *aliased_columns(
                has_data="bool_or(endswith(file_name, '.csv'))",
                triggered_at="max(modified_at) FILTER (WHERE endswith(file_name, '.trg'))",
            )
        )
        .filter("has_data")
        .selectExpr(
            "export_name", f"IF(triggered_at IS NULL, NULL, {sent_at}) AS sent_at"
        )
    )


def read_export_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the rows of all exports in a directory, adding their ``export_name``.

    The directory must contain at least one export. Empty values become null. Records with the
    wrong field count or a value that fails to parse are returned as text in ``unreadable``.
    """
    raw_schema = dict.fromkeys([*VOYAGE_FACTS, "voyage_guid", "damaged"], "string")
    export_glob = f"{escape_glob(str(SharedPath(spark, archive_dir)))}/*.csv"
    typed_exprs = {
        name: f"try_cast(nullif({name}, '') AS {dtype})"
        for name, dtype in VOYAGE_FACTS.items()
    }
    typed_exprs["voyage_guid"] = (
        rf"regexp_substr(rtrim('\r', voyage_guid), {literal(_GUID_PATTERN)})"
    )
    is_malformed = " OR ".join(
        f"({name} != '' AND {expr} IS NULL)" for name, expr in typed_exprs.items()
    )
    raw_record = f"concat_ws(',', {', '.join(typed_exprs)})"
    malformed_record = f"IF(voyage_guid IS NULL OR {is_malformed}, {raw_record}, NULL)"
    name = rf"regexp_extract({SCANNED_PATH_EXPR}, r'([^/]+)\.csv(/part-[^/]*)?\z', 1)"
    return spark.read.csv(export_glob, to_ddl(raw_schema), **_CSV_OPTIONS).select(
        *aliased_columns(
            export_name=name,
            unreadable=f"coalesce(damaged, {malformed_record})",
            **typed_exprs,
        )
    )

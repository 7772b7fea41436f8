"""Read retention rules: ``action|pattern|days|method|source folder|target folder|active``."""

import re

from pyspark.sql import DataFrame, SparkSession

from flightfold.functions.sql import literal, create_local_df, aliased_columns
from flightfold.functions.text import parse_int, strip
from flightfold.schemas import TABLES
from flightfold.storage.paths import SharedPath
from flightfold.storage.warehouse import read_table

RULE_FIELDS = ("action", "pattern", "days", "method", "source_folder", "target_folder")


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-blank lines of a hand-written rule file using the ``retention_rules`` schema."""
    lines = enumerate(re.split(r"\r?\n", SharedPath(spark, path).read_text()), start=1)
    return create_local_df(
        spark, TABLES["retention_rules"], [row for row in lines if row[1].strip()]
    )


def parse_rules(lines_df: DataFrame, delimiter: str = "|") -> DataFrame:
    """Parse each line into typed fields and add a ``rule_state``.

    A rule is ``malformed`` if a field is missing or its days or pattern cannot be parsed; its
    fields are then null. Otherwise its last field determines if it is ``active`` or ``inactive``.
    """
    split_expr = f"transform(split(rule_text, {literal(re.escape(delimiter))}, -1), f -> {strip('f')})"
    field_exprs = {
        name: f"get(fields, {index})"
        for index, name in enumerate([*RULE_FIELDS, "flag"])
    }
    field_exprs["days"] = parse_int(field_exprs["days"])
    state_expr = """CASE
        WHEN flag IS NULL OR days IS NULL THEN 'malformed'
        WHEN try_reflect('java.util.regex.Pattern', 'compile', pattern) IS NULL THEN 'malformed'
        WHEN flag IN ('Y', 'y') THEN 'active'
        ELSE 'inactive'
    END"""
    output_exprs = {
        name: f"IF(rule_state = 'malformed', NULL, {name})" for name in RULE_FIELDS
    }
    return (
        lines_df.selectExpr("line_no", f"{split_expr} AS fields")
        .select("line_no", *aliased_columns(**field_exprs))
        .selectExpr("*", f"{state_expr} AS rule_state")
        .select("line_no", "rule_state", *aliased_columns(**output_exprs))
    )


def retention_rule_check(spark: SparkSession, location: str) -> DataFrame:
    """Return the stored retention rules as typed fields, flagging malformed and inactive rules."""
    return parse_rules(read_table(spark, location, "retention_rules"))

"""Load the reference ``.sql`` files stored alongside the queries.

Each file is a plain DuckDB SQL implementation of the function of the same name, called with its
default arguments. The files are not written to scale: they document the queries, and the tests
compare the two implementations. A ``-- uses: a, b as c`` directive exposes other files' results as
CTEs to the file itself and to any dependencies it lists later.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_plain_sql(name: str) -> str:
    """Return the query as one self-contained statement over views named after the tables."""
    sql = sql_files()[name].read_text(encoding="utf-8")
    dependencies = [
        entry.split(" as ")
        for line in _USES_DIRECTIVE.findall(sql)
        for entry in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{load_plain_sql(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"

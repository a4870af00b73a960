"""Reference implementations of each job and report in plain DuckDB SQL.

The `sql/` folder of each package holds one file per result. The SQL ignores streaming and scale, so it is
short enough to review manually, and the tests compare Spark output against it. It expects the landed tables
to be registered as views with the same names.

A `-- with: a, b` line declares the other files that a statement reads as tables. Macros such as `@amount(x)`
expand to the expressions below.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_MACROS = {
    "integer": r"TRY_CAST(regexp_extract({0}, '^-?\d+$') AS BIGINT)",
    "int32": r"TRY_CAST(regexp_extract({0}, '^-?\d+$') AS INTEGER)",
    "amount": r"TRY_CAST(regexp_extract({0}, '^-?\d+(\.\d+)?$') AS DECIMAL(16, 2))",
    "date_id": (
        r"strftime(try_strptime(regexp_extract({0}, '^(\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d)(\.\d+)?$', 1),"
        r" '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d')"
    ),
    "local_time": r"timezone('Asia/Shanghai', to_timestamp({0}))",
}


def load_sql_definitions() -> dict[str, str]:
    """Load the SQL statements keyed by name, with dependencies inlined as CTEs and macros expanded."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
    return {
        name: _expand_macros(_inline_dependencies(name, sql_by_name))
        for name in sorted(sql_by_name)
    }


def _inline_dependencies(name: str, sql_by_name: dict[str, str]) -> str:
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        headers = re.findall(r"^-- with: (.*)", sql_by_name[current], re.MULTILINE)
        dependencies[current] = [
            table for header in headers for table in header.split(", ")
        ]
        pending += dependencies[current]
    ctes = ",\n".join(
        f"{table} AS (\n{sql_by_name[table]})"
        for table in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _expand_macros(sql: str) -> str:
    return re.sub(
        r"@(\w+)\(([^()]*)\)",
        lambda match: _SQL_MACROS[match.group(1)].format(match.group(2)),
        sql,
    )

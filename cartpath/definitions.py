"""Reference SQL definitions of the queries, stored in the `sql` folder next to each query's code.

They are written for DuckDB, favouring clarity over scalability, and the tests validate the Spark code
against them. A definition can reference the input tables, or other definitions by file name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:from|join)\s+(\w+)")

# A first-line directive such as "-- raw_log := event_feed" overrides a definition's default event source.
_SOURCE_DIRECTIVE_PATTERN = re.compile(r"\A-- (\w+) := (\w+)")


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> set[str]:
    return set(_load_sql_definitions())


def statement(name: str) -> str:
    """Return a self-contained SQL statement for the named definition."""
    return with_dependencies(_load_sql_definitions()[name])


def with_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as common table expressions."""
    sql_by_name = _load_sql_definitions() | {
        name: f"select * from {source}"
        for name, source in _SOURCE_DIRECTIVE_PATTERN.findall(sql)
    }
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(query):
            if name in sql_by_name and name not in ctes:
                collect_dependencies(sql_by_name[name])
                ctes[name] = f"{name} as (\n{sql_by_name[name].strip()}\n)"

    collect_dependencies(sql)
    return (
        "with " + ",\n".join(ctes.values()) + f"\nselect * from (\n{sql.strip()}\n)"
        if ctes
        else sql
    )

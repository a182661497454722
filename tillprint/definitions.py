"""Reference SQL definitions used to validate the output of the Spark jobs.

Each ``sql/<name>.sql`` file in a package defines one result in DuckDB's dialect, written for
simplicity rather than scale. A file may select from the input tables and from any other
definition by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN|UNPIVOT)\s+([a-z_]+)\b")


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def inline_dependencies(statement: str) -> str:
    """Return the statement with its transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in _load_statements() and name not in ctes:
                add_dependencies(_load_statements()[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{_load_statements()[name]}\n)"

    add_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement}\n)"


def get_definition_sql(name: str) -> str:
    """Return a self-contained query that computes the named result from the input tables."""
    return inline_dependencies(_load_statements()[name])

"""Reference SQL queries for validating plan results in DuckDB.

Each file in ``sql/`` is one query over the landed tables, written for clarity rather than scale.
A ``-- uses:`` line lists other files to include as CTEs, optionally under an alias.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Return the DuckDB query for a plan, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}
    query = _load(name, ctes)
    if not ctes:
        return query
    cte_definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"


def _load(name: str, ctes: dict[str, str]) -> str:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.*)", sql, re.MULTILINE):
        for dependency, alias in re.findall(r"(\w+)(?: AS (\w+))?", line):
            if (alias or dependency) not in ctes:
                ctes[alias or dependency] = _load(dependency, ctes)
    return sql

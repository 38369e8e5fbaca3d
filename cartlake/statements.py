"""Reference SQL queries that compute each job's expected output in DuckDB from the same tables.

The queries live in `sql/` next to the jobs, favor clarity over scalability, and serve as test
oracles. A `-- uses: a, b as c` directive includes other statements as common table expressions
(CTEs), with optional aliases.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, including shared CTEs."""
    return sorted(_find_sql_files())


def _read_with_dependencies(name: str, ctes: dict[str, str]) -> str:
    """Return a statement's SQL, adding its dependencies to `ctes` in topological order."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in directive.split(", "):
            source, _, alias = dependency.partition(" as ")
            if (alias or source) not in ctes:
                ctes[alias or source] = _read_with_dependencies(source, ctes)
    return sql


def build_statement(name: str) -> str:
    """Build a self-contained query with the statement's dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    sql = _read_with_dependencies(name, ctes)
    if not ctes:
        return sql
    definitions = ",\n".join(f"{alias} AS (\n{body})" for alias, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"

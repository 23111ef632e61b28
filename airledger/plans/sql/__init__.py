"""Simple, independent reference implementations of the jobs in DuckDB SQL.

Each file contains one query over the input tables and may reference another file by name as a
table. Tests compare each job with the query of the same name. The connection must be set to UTC.
"""

import re
from functools import cache
from importlib.resources import files

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_queries() -> dict[str, str]:
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def names() -> list[str]:
    """Return all query names in sorted order."""
    return sorted(_load_queries())


def build_statement(name: str) -> str:
    """Build a single SQL statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_queries()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in _TABLE_NAME.findall(_load_queries()[name])
        if table in _load_queries()
    ]
    all_deps = [dep for table in direct_deps for dep in _resolve_dependencies(table)]
    return list(dict.fromkeys([*all_deps, name]))

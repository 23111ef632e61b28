"""Brute-force DuckDB SQL reference queries for the corpus jobs with exactly defined results."""

from importlib.resources import files


def get_query(name: str) -> str:
    """Return the SQL text of the named query over the input tables."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

"""Reference SQL queries for cross-checking job results against a second engine.

Each query is a ``.sql`` file in the ``sql`` directory next to its job. The queries target DuckDB,
read from views named after the tables, and assume the jobs' default parameters. They prioritize
easily verified correctness over performance.
"""

from __future__ import annotations

from importlib.resources import files


def load_crosscheck_sql(package: str, query_name: str) -> str:
    """Load a reference query from a subpackage, e.g. ``("reports", "overview")``."""
    return (files("crewledger") / package / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )

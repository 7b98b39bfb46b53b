"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each SQL file is stored next to its query's code. They favour clarity over scale and serve as an independent check.
"""

from pathlib import Path


def list_statement_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def read_sql_statement(query_name: str) -> str:
    """Read the reference SQL for the given query."""
    return list_statement_files()[query_name].read_text(encoding="utf-8")

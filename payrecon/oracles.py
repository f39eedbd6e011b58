"""Independent SQL statements of what some jobs return.

Each ``<job>.sql`` file sits beside the job's module and is written against
the stored tables as views under their own names, in a dialect both DuckDB
and most SQL engines accept.  Tests run them on a second engine and compare.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def sql_for(name: str) -> str:
    return sql_files()[name].read_text()


def all_sql() -> dict[str, str]:
    return {name: path.read_text() for name, path in sql_files().items()}

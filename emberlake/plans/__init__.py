"""End-to-end jobs and reports.  Each ``(spark, data_dir)`` function runs one
job or report over the tables of a data folder and returns a DataFrame.

Some reports have a reference statement of their result in SQL, kept beside
this package as ``<report>.sql`` and readable with ``reference_sql(name)``;
the tests run it in DuckDB over the same tables and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    """The reference SQL of report ``name``, or None when it has none."""
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

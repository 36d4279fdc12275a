"""Query-level jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the Parquet tables ``ratings``, ``movies``,
``movie_lines``, ``rating_lines`` and ``rating_feed``.  Reference SQL for the
queries whose result can be stated exactly lives in ``plans/sql`` under the
query's name and is read with :func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL (DuckDB dialect, tables as views under their names) stating a query's result."""
    return resources.files("reelspark.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("reelspark.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

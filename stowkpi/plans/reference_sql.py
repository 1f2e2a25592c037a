"""Plain SQL statements of what some queries return.

Each ``sql/<query>.sql`` file states one query's result in portable SQL over
views named after the raw tables. The test suite runs them in DuckDB and
compares them with the Spark query, so a misreading shows up as a difference
between two independent formulations.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every statement shipped with the library."""
    folder = resources.files(__package__).joinpath("sql")
    return {entry.name[:-4]: entry.read_text()
            for entry in folder.iterdir() if entry.name.endswith(".sql")}

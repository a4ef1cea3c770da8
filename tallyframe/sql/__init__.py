"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named after the query it states and reads the tables as views
under their own names. The test suite runs them next to the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every file in this folder."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out

"""Table-level queries: each takes a session and a folder of tables.

``reference_sql`` returns DuckDB statements stating what some of these
queries return, over the same tables registered as views under their names;
the tests compare each query with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, from the ``.sql`` files beside the queries."""
    folder = resources.files(__package__) / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }

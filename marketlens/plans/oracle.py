"""Reference SQL for the queries, for checking them against DuckDB.

Each ``sql/<query>.sql`` file states what one query returns, written
directly from its definition over the landed tables (registered as views
under their table names). The test suite runs both and compares.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files("marketlens.plans") / "sql"
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in sorted(folder.iterdir(), key=lambda p: p.name)
        if f.name.endswith(".sql")
    }

"""SQL statements of what some queries return, for checking them with DuckDB.

Each ``<query>.sql`` file in the ``oracle`` folder beside this module states
one query's result over the stored tables (registered as views under their
table names). The tests run it and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

ORACLE_DIR = Path(__file__).with_name("oracle")


def oracle_queries() -> dict[str, str]:
    """Query name to its SQL text, for every statement in the folder."""
    if not ORACLE_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(ORACLE_DIR.glob("*.sql"))}

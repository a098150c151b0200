"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside this module is named for the job it checks and
runs over the raw tables registered as views under their own names, with the
default run parameters (latest month, default case).  The tests compare the
Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

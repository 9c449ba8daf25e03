"""Reference SQL of the jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the job modules is DuckDB SQL over views named after the
tables. The valuation time of jobs that take ``as_of`` is written as the latest quote
poll time, the same default the jobs use. The tests run every job against its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file of the plans package."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

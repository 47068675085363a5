"""Reference SQL of the jobs, written for DuckDB over the raw tables as views.

Each ``sql/<job>.sql`` file states, independently of the Spark code, what the job of
that name returns over a folder of raw tables registered as views under their table
names. The tests compare each job with its file; jobs whose result is not fully
determined by the data (approximate counts, ids among tied rows) have none.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

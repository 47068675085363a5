"""Compare a Spark result with DuckDB SQL over the same Parquet folder.

Used by the test suite: both sides are reduced to multisets of rows with normalised
values (decimals by value, timestamps in UTC), so row order and decimal scale do not
matter but every value and every repeated row does.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

TABLE_SUFFIX = ".parquet"


def duckdb_connection(data_dir: str):
    """A DuckDB connection with every Parquet table of ``data_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, f"*{TABLE_SUFFIX}"))):
        name = os.path.basename(path)[: -len(TABLE_SUFFIX)]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        v = v.normalize()
        return ("d", format(v, "f"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", str(v))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.date):
        return ("a", v.isoformat())
    if v is None:
        return ("n", "")
    return ("s", str(v))


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(spark_rows, duck_rows, max_report: int = 5) -> str | None:
    """None when equal as multisets, else a short description of the difference."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:max_report]
    only_b = list((cb - ca).elements())[:max_report]
    return (f"spark rows={len(a)} sql rows={len(b)}\n only in spark: {only_a}\n"
            f" only in sql: {only_b}")

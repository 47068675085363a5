"""Building small DataFrames with the declared raw schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starmart.sources.schemas import ALL_TABLES

T0 = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of table ``name``; columns missing from a row are null."""
    spec = ALL_TABLES[name]
    data = [tuple(r.get(c) for c in spec.column_names) for r in rows]
    return spark.createDataFrame(data, spec.schema)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))

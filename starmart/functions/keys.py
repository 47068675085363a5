"""Repeatable surrogate keys.

A key is the lower-case hex MD5 of the values written as text and joined by ``-``.
Integers are written as plain digits and dates as ``yyyy-MM-dd``; a null is written as
the marker below, so a null and an empty string give different keys. The same inputs
give the same key in every run and on every executor, so facts can carry dimension
keys without looking them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text written in place of a null value before hashing.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def _as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast(T.StringType()), F.lit(NULL_MARKER))


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 key of one or more columns (dates must already be DateType)."""
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [_as_text(c) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(text)


def with_surrogate_key(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Add column ``name`` holding the surrogate key of ``cols``."""
    return df.withColumn(name, surrogate_key(*cols))

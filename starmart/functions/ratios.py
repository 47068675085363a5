"""Percentages rounded half up to two places, computed in decimal arithmetic, JVM-side.

No ratio goes through floating point. Decimal division keeps at least 14 fractional
digits here, so the half-up rounding to 2 places is exact whenever the denominator is
below 10^12 (a ratio n/d can only sit closer than 1/(200 d) to a rounding boundary by
being on it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PCT = T.DecimalType(20, 2)
WHOLE = T.DecimalType(20, 0)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator * 100 / denominator`` for counts, rounded half up; null for a 0 or null denominator."""
    n = _c(numerator).cast(WHOLE)
    d = _c(denominator).cast(WHOLE)
    return F.when(d != 0, F.round(n * F.lit(100) / d, 2)).cast(PCT)


def money_pct(numerator: Column | str, denominator: Column | str,
              dtype: T.DecimalType = PCT) -> Column:
    """``numerator * 100 / denominator`` for decimals, rounded half up to 2 places.

    Null when the denominator is 0 or either side is null.
    """
    n = _c(numerator)
    d = _c(denominator)
    return F.when(d != 0, F.round(n * F.lit(100) / d, 2)).cast(dtype)

"""Calendar column expressions.

Day of week counts from Sunday = 1. The week of the year starts on Sunday and runs
0-53: days before the year's first Sunday are week 0 (the ISO week differs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_name(d: Column | str) -> Column:
    """Full English day name, such as 'Wednesday'."""
    return F.date_format(_c(d), "EEEE")


def month_name(d: Column | str) -> Column:
    """Full English month name, such as 'January'."""
    return F.date_format(_c(d), "MMMM")


def year_month(d: Column | str) -> Column:
    """Month label 'yyyy-MM'."""
    return F.date_format(_c(d), "yyyy-MM")


def year_quarter(d: Column | str) -> Column:
    """Quarter label such as '2020-Q1'."""
    return F.concat(F.year(_c(d)).cast("string"), F.lit("-Q"), F.quarter(_c(d)).cast("string"))


def week_of_year_sunday(d: Column | str) -> Column:
    """Week number 0-53 with weeks starting on Sunday; week 1 starts on the first Sunday."""
    return ((F.dayofyear(_c(d)) + 7 - F.dayofweek(_c(d))) / 7).cast("int")


def calendar_quarter_label(d: Column | str) -> Column:
    """'Q1'..'Q4' of the calendar year."""
    return F.concat(F.lit("Q"), F.quarter(_c(d)).cast("string"))


def calendar_half_label(d: Column | str) -> Column:
    """'H1' for January-June, else 'H2'."""
    return F.when(F.month(_c(d)) <= 6, F.lit("H1")).otherwise(F.lit("H2"))

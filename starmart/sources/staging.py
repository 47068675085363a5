"""Staging relations: the declared columns of each raw table, published as views.

Staging neither filters, casts nor cleans beyond the declared schema: it is a column
list over one source. Views are lazy, so Catalyst inlines them into every query that
reads them and prunes unused columns down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.sources.scan import conform
from starmart.sources.schemas import (RAW_CATEGORIES, RAW_COURSES, RAW_DEPARTMENTS,
                                      RAW_DIVISIONS, RAW_EMPLOYEES, RAW_REDEMPTIONS,
                                      RAW_STUDENTS, RAW_VOUCHERS)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as the temporary view ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def stg_vouchers(raw: DataFrame) -> DataFrame:
    """The thirteen voucher columns."""
    return conform(raw, RAW_VOUCHERS)


def stg_courses(raw: DataFrame) -> DataFrame:
    """The thirteen course columns plus the optional category, subcategory and instructor ids."""
    return conform(raw, RAW_COURSES)


def stg_students(raw: DataFrame) -> DataFrame:
    """The nine student columns."""
    return conform(raw, RAW_STUDENTS)


def stg_voucher_redemptions(raw: DataFrame) -> DataFrame:
    """The ten redemption columns; repeated deliveries stay repeated."""
    return conform(raw, RAW_REDEMPTIONS)


def stg_categories(raw: DataFrame) -> DataFrame:
    """The six category columns."""
    return conform(raw, RAW_CATEGORIES)


def stg_employees(raw: DataFrame) -> DataFrame:
    """The twelve employee columns."""
    return conform(raw, RAW_EMPLOYEES)


def stg_departments(raw: DataFrame) -> DataFrame:
    """The four department columns."""
    return conform(raw, RAW_DEPARTMENTS)


def stg_divisions(raw: DataFrame) -> DataFrame:
    """The three division columns."""
    return conform(raw, RAW_DIVISIONS)

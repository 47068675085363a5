"""Dimensions: vouchers, courses, students and the calendar.

Each dimension is one narrow projection of its staging relation (no join, no shuffle),
so it runs inside a single whole-stage-codegen span per scan task. Values that depend
on "today" take an explicit ``as_of`` date, so reruns and tests are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.functions.keys import surrogate_key
from starmart.operators.history import value_history
from starmart.sources.schemas import COURSE_VALUE_COLUMNS, DIFFICULTY_LEVELS, VOUCHER_VALUE_COLUMNS

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def _date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def voucher_status(is_active: Column, valid_until: Column, as_of: Column) -> Column:
    """'Active' / 'Expired' for active vouchers by end date; otherwise 'Inactive'."""
    return (F.when(is_active & (valid_until >= as_of), F.lit("Active"))
            .when(is_active & (valid_until < as_of), F.lit("Expired"))
            .otherwise(F.lit("Inactive")))


def dim_voucher(vouchers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per voucher: key, status, availability, validity span, expiry, remaining uses."""
    today = _date(as_of)
    v = vouchers
    return v.select(
        surrogate_key("voucher_id").alias("voucher_key"),
        "voucher_id", "voucher_code", "voucher_type", "discount_type", "discount_value",
        "max_uses", "current_uses", "min_order_value", "valid_from", "valid_until", "is_active",
        voucher_status(F.col("is_active"), F.col("valid_until"), today).alias("voucher_status"),
        F.when(F.col("max_uses").isNull(), F.lit("Unlimited"))
         .when(F.col("current_uses") < F.col("max_uses"), F.lit("Available"))
         .otherwise(F.lit("Fully Redeemed")).alias("availability_status"),
        F.datediff("valid_until", "valid_from").alias("validity_days"),
        F.datediff(F.col("valid_until"), today).alias("days_until_expiry"),
        (F.col("max_uses") - F.col("current_uses")).alias("remaining_uses"),
        F.col("updated_at").alias("dbt_updated_at"),
    )


def difficulty_rank(level: Column) -> Column:
    """1, 2, 3 for the exact declared difficulty spellings, otherwise 0."""
    rank = F.lit(0)
    for i, name in reversed(list(enumerate(DIFFICULTY_LEVELS, start=1))):
        rank = F.when(level == F.lit(name), F.lit(i)).otherwise(rank)
    return F.coalesce(rank, F.lit(0))


def course_status(is_published: Column) -> Column:
    return F.when(is_published, F.lit("Published")).otherwise(F.lit("Draft"))


def dim_course(courses: DataFrame) -> DataFrame:
    """One row per course: key, current price, publication status, difficulty rank."""
    return courses.select(
        surrogate_key("course_id").alias("course_key"),
        "course_id", "course_name", "course_code", "category", "subcategory",
        "instructor_name", F.col("price").alias("current_price"), "currency",
        "duration_hours", "difficulty_level", "is_published",
        course_status(F.col("is_published")).alias("course_status"),
        difficulty_rank(F.col("difficulty_level")).alias("difficulty_sort_order"),
        F.col("updated_at").alias("dbt_updated_at"),
    )


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; null when either part is null."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def dim_student(students: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per student: key, full name, registration year and month, status, tenure."""
    today = _date(as_of)
    return students.select(
        surrogate_key("student_id").alias("student_key"),
        "student_id", "email", "first_name", "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "country", "city", "registration_date", "is_active",
        F.year("registration_date").alias("registration_year"),
        F.month("registration_date").alias("registration_month"),
        F.when(F.col("is_active"), F.lit("Active")).otherwise(F.lit("Inactive"))
         .alias("student_status"),
        (F.year(today) - F.year("registration_date")).alias("tenure_years"),
        F.col("created_at").alias("dbt_updated_at"),
    )


def calendar_days(spark: SparkSession, start: dt.date = CALENDAR_START,
                  end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, as ``full_date``."""
    days = (end - start).days + 1
    return spark.range(0, days, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def dim_date(spark: SparkSession, as_of: dt.date | str, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar dimension: one row per day with calendar and relative-day attributes.

    The series comes from ``spark.range`` (no recursion); its size is fixed by the
    bounds (4,018 rows by default), which is why joins may broadcast it.
    """
    today = _date(as_of)
    d = F.col("full_date")
    return calendar_days(spark, start, end).select(
        surrogate_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("day_of_week"),
        cal.day_name(d).alias("day_name"),
        cal.month_name(d).alias("month_name"),
        cal.year_month(d).alias("year_month"),
        cal.year_quarter(d).alias("year_quarter"),
        cal.week_of_year_sunday(d).alias("week_of_year"),
        F.dayofyear(d).alias("day_of_year"),
        cal.calendar_quarter_label(d).alias("fiscal_quarter"),
        cal.calendar_half_label(d).alias("fiscal_half"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (d <= today).alias("is_past"),
        (d == today).alias("is_today"),
        (d == F.date_add(today, 1)).alias("is_tomorrow"),
        (d == F.date_sub(today, 1)).alias("is_yesterday"),
    )


def dim_voucher_history(vouchers: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per voucher and interval in which its values held (a type-2 dimension, see ``value_history``)."""
    versions = value_history(vouchers, changes, "voucher_id", [c for c, _ in VOUCHER_VALUE_COLUMNS])
    return versions.select(surrogate_key("voucher_id").alias("voucher_key"), "*")


def dim_course_history(courses: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per course and interval in which its values held (a type-2 dimension, see ``value_history``)."""
    versions = value_history(courses, changes, "course_id", [c for c, _ in COURSE_VALUE_COLUMNS])
    return versions.select(surrogate_key("course_id").alias("course_key"), "*")

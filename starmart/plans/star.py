"""Report jobs over stored marts.

``marts_dir`` is a folder that ``build_star_schema`` filled. Without one, the marts a report needs are
built from the data folder and stored first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import star
from starmart.plans.marts import build_star_schema
from starmart.session import bound_tasks, scratch_path

FACT = "fact_voucher_redemption"


def stored_marts(spark: SparkSession, data_dir: str, marts_dir: str | None, *names: str) -> list[DataFrame]:
    """The named marts as stored."""
    if marts_dir is None:
        marts_dir = scratch_path(spark, "star")
        build_star_schema(spark, data_dir, marts_dir, marts=names)
    paths = [f"{marts_dir.rstrip('/')}/{name}" for name in names]
    bound_tasks(spark, *paths)
    return [spark.read.parquet(path) for path in paths]


def star_voucher_utilization(spark: SparkSession, data_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Redemptions and total discount per voucher, from the stored marts."""
    return star.voucher_utilization(*stored_marts(spark, data_dir, marts_dir, FACT, "dim_voucher"))


def star_course_revenue_impact(spark: SparkSession, data_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Purchases, revenue and discounts per course, from the stored marts."""
    return star.course_revenue_impact(*stored_marts(spark, data_dir, marts_dir, FACT, "dim_course"))


def star_student_voucher_usage(spark: SparkSession, data_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Vouchers used and savings per student, from the stored marts."""
    return star.student_voucher_usage(*stored_marts(spark, data_dir, marts_dir, FACT, "dim_student"))


def star_sales_cube(spark: SparkSession, data_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Sales by year, course category, country and voucher type with all subtotals, from the stored marts."""
    return star.sales_cube(*stored_marts(spark, data_dir, marts_dir, FACT, "dim_voucher", "dim_student", "dim_course", "dim_date"))

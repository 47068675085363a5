"""Staging, dimension, fact and whole-build jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions as dims
from starmart.operators import facts
from starmart.operators import hierarchy as hier
from starmart.plans.common import REPORT_DATE, load, load_one
from starmart.session import scratch_path
from starmart.sources import staging
from starmart.sources.scan import read_raw, table_path
from starmart.sources.sinks import publish_table


def _stage(spark: SparkSession, data_dir: str, table: str, transform, view: str) -> DataFrame:
    raw = read_raw(spark, table_path(data_dir, table))
    return staging.publish_view(transform(raw), view)


def stg_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw vouchers with the declared schema, published as view ``stg_vouchers``."""
    return _stage(spark, data_dir, "raw_vouchers", staging.stg_vouchers, "stg_vouchers")


def stg_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw courses with the declared schema and optional ids, published as ``stg_courses``."""
    return _stage(spark, data_dir, "raw_courses", staging.stg_courses, "stg_courses")


def stg_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw students with the declared schema, published as ``stg_students``."""
    return _stage(spark, data_dir, "raw_students", staging.stg_students, "stg_students")


def stg_voucher_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw redemptions with the declared schema, published as ``stg_voucher_redemptions``."""
    return _stage(spark, data_dir, "raw_voucher_redemptions", staging.stg_voucher_redemptions,
                  "stg_voucher_redemptions")


def stg_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw categories with the declared schema, published as ``stg_categories``."""
    return _stage(spark, data_dir, "raw_categories", staging.stg_categories, "stg_categories")


def stg_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw employees with the declared schema, published as ``stg_employees``."""
    return _stage(spark, data_dir, "raw_employees", staging.stg_employees, "stg_employees")


def stg_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw departments with the declared schema, published as ``stg_departments``."""
    return _stage(spark, data_dir, "raw_departments", staging.stg_departments,
                  "stg_departments")


def stg_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw divisions with the declared schema, published as ``stg_divisions``."""
    return _stage(spark, data_dir, "raw_divisions", staging.stg_divisions, "stg_divisions")


def dim_voucher(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Voucher dimension as of ``as_of``."""
    return dims.dim_voucher(load_one(spark, data_dir, "raw_vouchers"), as_of)


def dim_voucher_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every voucher's values, with the time it held."""
    return dims.dim_voucher_history(*load(spark, data_dir, "raw_vouchers", "voucher_changes"))


def dim_course_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every course's values, with the time it held."""
    return dims.dim_course_history(*load(spark, data_dir, "raw_courses", "course_changes"))


def dim_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course dimension."""
    return dims.dim_course(load_one(spark, data_dir, "raw_courses"))


def dim_student(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Student dimension as of ``as_of``."""
    return dims.dim_student(load_one(spark, data_dir, "raw_students"), as_of)


def dim_date(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Calendar dimension 2020-01-01 to 2030-12-31 (reads no table)."""
    return dims.dim_date(spark, as_of)


def fact_voucher_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemption fact over every raw row, repeats included."""
    return facts.fact_voucher_redemption(load_one(spark, data_dir, "raw_voucher_redemptions"))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed keys of every distinct redemption."""
    r = facts.distinct_redemptions(load_one(spark, data_dir, "raw_voucher_redemptions"))
    return facts.surrogate_keys(r)


def dim_course_hierarchy_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses with their first three category levels and a primary category."""
    courses, categories = load(spark, data_dir, "raw_courses", "raw_categories")
    return hier.dim_course_hierarchy_flat(courses, categories)


def dim_employee_recursive(spark: SparkSession, data_dir: str,
                           as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Reachable employees with their reporting-tree attributes."""
    e, d, v = load(spark, data_dir, "raw_employees", "raw_departments", "raw_divisions")
    return hier.dim_employee_recursive(e, d, v, as_of)


def mart_builders(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                  distinct_fact: bool = True) -> dict[str, Callable[[], DataFrame]]:
    """A function per mart that builds it from the staged sources.

    Building is deferred because the two hierarchy marts run their tree walks when
    built; callers decide whether to build the marts one by one or concurrently.
    """
    (vouchers, courses, students, redemptions, categories, employees, departments,
     divisions) = load(spark, data_dir, "raw_vouchers", "raw_courses", "raw_students",
                       "raw_voucher_redemptions", "raw_categories", "raw_employees",
                       "raw_departments", "raw_divisions")

    def fact() -> DataFrame:
        source = (facts.distinct_redemptions_by_date(redemptions) if distinct_fact
                  else redemptions)
        return facts.fact_voucher_redemption(source)

    return {
        "dim_voucher": lambda: dims.dim_voucher(vouchers, as_of),
        "dim_course": lambda: dims.dim_course(courses),
        "dim_student": lambda: dims.dim_student(students, as_of),
        "dim_date": lambda: dims.dim_date(spark, as_of),
        "fact_voucher_redemption": fact,
        "dim_course_hierarchy_flat": lambda: hier.dim_course_hierarchy_flat(courses, categories),
        "dim_employee_recursive": lambda: hier.dim_employee_recursive(
            employees, departments, divisions, as_of),
    }


def build_marts(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                distinct_fact: bool = True, parallel: int = 4) -> dict[str, DataFrame]:
    """The seven marts as DataFrames, built from the staged sources.

    Up to ``parallel`` marts are built at once, so the two tree walks run side by side.
    """
    builders = mart_builders(spark, data_dir, as_of, distinct_fact)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        built = list(pool.map(lambda build: build(), builders.values()))
    return dict(zip(builders, built))


MART_LAYOUT = {
    "fact_voucher_redemption": (["load_id", "redemption_year"], None),  # its rows come sorted by year and date
}
# The stored fact keeps each load in a part of its own, so that later loads add to it and can be repeated. This is the first.
FIRST_LOAD = "build"


def build_star_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      as_of: dt.date = REPORT_DATE, parallel: int = 4,
                      marts: Sequence[str] | None = None) -> DataFrame:
    """Build and store the seven marts (or those named) under ``out_dir``; return stored row counts.

    The marts do not depend on each other, so up to ``parallel`` of them are built and
    written at once from separate threads; Spark runs their jobs side by side, so the
    small dimensions and the step-by-step tree walks overlap with the fact write. Each
    mart replaces its previous table in full, the fact partitioned by load and
    ``redemption_year``, so a rerun after an interrupted build leaves complete marts.
    ``out_dir`` defaults to a fresh folder under the shared checkpoint location.
    """
    base = (out_dir or scratch_path(spark, "star")).rstrip("/")
    builders = {name: build for name, build in mart_builders(spark, data_dir, as_of).items()
                if marts is None or name in marts}

    def publish(name: str) -> DataFrame:
        parts, sort = MART_LAYOUT.get(name, ([], []))
        mart = builders[name]()
        if "load_id" in parts:
            mart = mart.withColumn("load_id", F.lit(FIRST_LOAD))
        return publish_table(mart, f"{base}/{name}", partition_by=parts, sort_by=sort)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        stored = dict(zip(builders, pool.map(publish, builders)))
    counts = [stored[name].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("mart_name"), "row_count") for name in builders]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_fact_voucher_redemption(spark: SparkSession, data_dir: str,
                                    out_path: str | None = None) -> DataFrame:
    """Store the fact (over distinct redemptions) partitioned by year; return it read back."""
    target = out_path or scratch_path(spark, "fact")
    r = facts.distinct_redemptions_by_date(load_one(spark, data_dir, "raw_voucher_redemptions"))
    fact = facts.fact_voucher_redemption(r)
    return publish_table(fact, target, partition_by=["redemption_year"], sort_by=None)

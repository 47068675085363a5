"""Category and organisation hierarchy jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import hierarchy as hier
from starmart.operators import tree_ranges
from starmart.plans.common import load, load_one
from starmart.session import scratch_path
from starmart.sources.sinks import publish_table


def category_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category with its direct parent's name."""
    return hier.category_parents(load_one(spark, data_dir, "raw_categories"))


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached categories with computed level and name path."""
    return hier.category_tree(load_one(spark, data_dir, "raw_categories"))


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached categories with their first three level names."""
    return hier.category_levels(load_one(spark, data_dir, "raw_categories"))


def courses_in_category_subtree(spark: SparkSession, data_dir: str,
                                prefix: str = "/1/") -> DataFrame:
    """Courses filed under categories whose stored path starts with ``prefix``."""
    courses, categories = load(spark, data_dir, "raw_courses", "raw_categories")
    return hier.courses_in_category_subtree(courses, categories, prefix)


def category_course_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses directly under and anywhere below each reached category."""
    courses, categories = load(spark, data_dir, "raw_courses", "raw_categories")
    return hier.category_course_rollup(courses, categories)


def employee_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached employees with depth, paths and root."""
    return hier.employee_hierarchy(load_one(spark, data_dir, "raw_employees"))


def employee_descendants(spark: SparkSession, data_dir: str, node_id: int = 2) -> DataFrame:
    """Employee ``node_id`` and everyone reporting to them, directly or not."""
    return hier.employee_descendants(load_one(spark, data_dir, "raw_employees"), node_id)


def employee_ancestors(spark: SparkSession, data_dir: str, node_id: int = 40) -> DataFrame:
    """The management chain above employee ``node_id``."""
    return hier.employee_ancestors(load_one(spark, data_dir, "raw_employees"), node_id)


def employee_depth_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached employees per depth."""
    return hier.employee_depth_counts(load_one(spark, data_dir, "raw_employees"))


def org_salary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, active headcount and salary of each reached employee's subtree."""
    return hier.org_salary_rollup(load_one(spark, data_dir, "raw_employees"))


def manager_span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct reports per existing manager, as stored."""
    return hier.manager_span_of_control(load_one(spark, data_dir, "raw_employees"))


def headcount_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, active headcount and salary per division and level title."""
    e, d, v = load(spark, data_dir, "raw_employees", "raw_departments", "raw_divisions")
    return hier.headcount_by_division(e, d, v)


def check_category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreached categories with a reason."""
    return hier.check_category_hierarchy(load_one(spark, data_dir, "raw_categories"))


def check_employee_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreached employees with a reason."""
    return hier.check_employee_hierarchy(load_one(spark, data_dir, "raw_employees"))


def category_path_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached categories whose stored level or path disagree with the links."""
    return hier.category_path_consistency(load_one(spark, data_dir, "raw_categories"))


def employee_level_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached employees whose stored level differs from their depth."""
    return hier.employee_level_consistency(load_one(spark, data_dir, "raw_employees"))


def employee_subtree_ranges(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the reporting tree numbered by branches, so that everyone below a manager fills one range.

    The stored table is sorted by position: a branch is a few neighbouring row groups. ``tree_ranges.subtree`` and
    ``chain_above`` answer questions from it.
    """
    ranges = tree_ranges.subtree_ranges(load_one(spark, data_dir, "raw_employees"), "employee_id", "manager_id")
    return publish_table(ranges.repartitionByRange("position"), out_path or scratch_path(spark, "employee-ranges"), sort_by=["position"])

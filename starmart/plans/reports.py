"""Report jobs over the raw tables of one data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import history
from starmart.operators import hierarchy as hier
from starmart.operators import metrics
from starmart.operators.dimensions import CALENDAR_END, CALENDAR_START, dim_date, dim_voucher_history
from starmart.plans.common import REPORT_DATE, load, load_one

REDEMPTIONS = "raw_voucher_redemptions"


def voucher_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions and total discount per voucher code, type and discount type."""
    r, v = load(spark, data_dir, REDEMPTIONS, "raw_vouchers")
    return metrics.voucher_utilization(r, v)


def course_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, gross revenue and discounts per course name and category."""
    r, c = load(spark, data_dir, REDEMPTIONS, "raw_courses")
    return metrics.course_revenue_impact(r, c)


def student_voucher_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vouchers and total savings per student full name and country."""
    r, s = load(spark, data_dir, REDEMPTIONS, "raw_students")
    return metrics.student_voucher_usage(r, s)


def voucher_utilization_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every voucher's redemptions as a percentage of its use cap."""
    r, v = load(spark, data_dir, REDEMPTIONS, "raw_vouchers")
    return metrics.voucher_utilization_rate(r, v)


def discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category's courses with a discounted redemption."""
    r, c = load(spark, data_dir, REDEMPTIONS, "raw_courses")
    return metrics.discount_effectiveness(r, c)


def course_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions per voucher type and course with a dense rank within the type."""
    r, v, c = load(spark, data_dir, REDEMPTIONS, "raw_vouchers", "raw_courses")
    return metrics.course_popularity(r, v, c)


def student_acquisition(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Per registration month: students and those acquired within ``days`` of registering."""
    r, s = load(spark, data_dir, REDEMPTIONS, "raw_students")
    return metrics.student_acquisition(r, s, days)


def voucher_expiry(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Vouchers and remaining uses per status and days-to-expiry band."""
    return metrics.voucher_expiry(load_one(spark, data_dir, "raw_vouchers"), as_of)


def voucher_revenue_impact(spark: SparkSession, data_dir: str,
                           as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Monthly gross, discount, net revenue and discount share, through the calendar."""
    r = load_one(spark, data_dir, REDEMPTIONS)
    return metrics.voucher_revenue_impact(r, dim_date(spark, as_of),
                                          bounds=(CALENDAR_START, CALENDAR_END))


def redemptions_by_weekday(spark: SparkSession, data_dir: str,
                           as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Redemptions, gross revenue and discounts per day of the week, through the calendar."""
    r = load_one(spark, data_dir, REDEMPTIONS)
    return metrics.redemptions_by_weekday(r, dim_date(spark, as_of),
                                          bounds=(CALENDAR_START, CALENDAR_END))


def monthly_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions, gross revenue and discounts per month and student country."""
    r, s = load(spark, data_dir, REDEMPTIONS, "raw_students")
    return metrics.monthly_revenue_by_country(r, s)


def revenue_by_category_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions, gross revenue and discounts by the first two category levels."""
    r, c, k = load(spark, data_dir, REDEMPTIONS, "raw_courses", "raw_categories")
    return metrics.revenue_by_category_level(r, c, k)


def category_subtree_revenue(spark: SparkSession, data_dir: str, prefix: str = "/1/") -> DataFrame:
    """Monthly redemptions and revenue of courses under the categories at path ``prefix``."""
    r, c, k = load(spark, data_dir, REDEMPTIONS, "raw_courses", "raw_categories")
    return metrics.category_subtree_revenue(r, hier.courses_in_category_subtree(c, k, prefix))


def approx_students_per_voucher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per voucher: exact redemptions and an estimated number of distinct students."""
    return metrics.approx_students_per_voucher(load_one(spark, data_dir, REDEMPTIONS))


def voucher_cap_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped vouchers redeemed or used beyond their cap."""
    r, v = load(spark, data_dir, REDEMPTIONS, "raw_vouchers")
    return metrics.voucher_cap_overrun(r, v)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored total disagrees across lines or with the lines' net prices."""
    return metrics.order_total_reconciliation(load_one(spark, data_dir, REDEMPTIONS))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per month at its close, and the restatement by late redemptions."""
    return metrics.month_close_restatement(load_one(spark, data_dir, REDEMPTIONS))


def courses_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses bought in the same order, and how much more often than chance."""
    return metrics.courses_bought_together(load_one(spark, data_dir, REDEMPTIONS))


def voucher_monthly_snapshot(spark: SparkSession, data_dir: str,
                             as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Monthly redemptions, running totals and uses left of every redeemed voucher."""
    r, v = load(spark, data_dir, REDEMPTIONS, "raw_vouchers")
    return metrics.voucher_monthly_snapshot(r, v, as_of)


def late_redemption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions that arrived unusually late for their voucher."""
    return metrics.late_redemption_alerts(load_one(spark, data_dir, REDEMPTIONS))


def peak_valid_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most vouchers of each type valid on one day, and when."""
    return metrics.peak_valid_vouchers(load_one(spark, data_dir, "raw_vouchers"))


def redemption_voucher_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms each voucher had on the day it was redeemed."""
    r, v, changes = load(spark, data_dir, REDEMPTIONS, "raw_vouchers", "voucher_changes")
    return history.redemption_voucher_terms(r, dim_voucher_history(v, changes))

"""Stored summaries that can be combined: students per month, prices and discounts per day.

A summary has a fixed size however many redemptions it covers. Questions about any months or date range are answered
from the summaries, within a stated error, and redemptions that arrive later change only their own month or day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import year_month
from starmart.operators.facts import distinct_redemptions

# A month's sketch holds up to 2 ** 14 students: counts have a standard error of 0.8 % of the students of both months.
LOG_STUDENTS = 14
# A day's sketch puts quantiles within 0.3 % of their rank, and merging keeps that.
QUANTILE_SIZE = 2000


def monthly_students(redemptions: DataFrame) -> DataFrame:
    """One sketch of the students who redeemed in each month."""
    return redemptions.groupBy(year_month("redemption_date").alias("month")).agg(F.theta_sketch_agg("student_id", LOG_STUDENTS).alias("students"))


def returning_students(months: DataFrame) -> DataFrame:
    """Estimated students of every two months, and of both.

    The pairs are those of months, not of students: a few thousand for decades of data.
    """
    a = months.select(F.col("month").alias("month_a"), F.col("students").alias("a"))
    b = months.select(F.col("month").alias("month_b"), F.col("students").alias("b"))
    return a.join(b, F.col("month_a") < F.col("month_b")).select(
        "month_a", "month_b", F.theta_sketch_estimate("a").alias("students_a"), F.theta_sketch_estimate("b").alias("students_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("returning"))


def daily_prices(redemptions: DataFrame) -> DataFrame:
    """Redemptions of each day, with sketches of their course prices and discounts in cents."""
    cents = lambda c: (F.col(c) * 100).cast("long")
    return distinct_redemptions(redemptions).groupBy("redemption_date").agg(
        F.count(F.lit(1)).alias("redemptions"), F.kll_sketch_agg_bigint(cents("course_price_at_redemption"), QUANTILE_SIZE).alias("price"),
        F.count("discount_applied").alias("discounts"), F.kll_sketch_agg_bigint(cents("discount_applied"), QUANTILE_SIZE).alias("discount"))


def price_quantiles(days: DataFrame, period: F.Column, percents: Sequence[int] = (10, 50, 90)) -> DataFrame:
    """Quantiles of prices and discounts per ``period`` (an expression over the day, or an array of several)."""
    merged = days.select(F.explode(period).alias("period"), "redemptions", "discounts", "price", "discount").groupBy("period").agg(
        F.sum("redemptions").alias("redemptions"), F.sum("discounts").alias("discounts"),
        F.kll_merge_agg_bigint("price", QUANTILE_SIZE).alias("price"), F.kll_merge_agg_bigint("discount", QUANTILE_SIZE).alias("discount"))

    def value(column: str, percent: int) -> F.Column:
        found = F.kll_sketch_get_quantile_bigint(column, F.lit(percent / 100))
        money = (found / F.lit(100)).cast("decimal(10,2)")
        return (F.when(F.col("discounts") > 0, money) if column == "discount" else money).alias(f"{column}_p{percent}")

    return merged.select("period", "redemptions", *[value(c, p) for c in ("price", "discount") for p in percents])

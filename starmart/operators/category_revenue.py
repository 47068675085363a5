"""Revenue per course category that can take back what it has counted.

Totals are kept for each course. When a course changes category, its totals leave one line of the report and enter
another, so past revenue moves along without reading redemptions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.facts import distinct_redemptions

MONEY_SUM = "decimal(20,2)"


def _money(total: F.Column) -> F.Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY_SUM)


def course_totals(redemptions: DataFrame, courses: DataFrame) -> DataFrame:
    """Redemptions and revenue of every course that is sold or listed; ``category`` is null for unlisted ones."""
    sold = distinct_redemptions(redemptions).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("redemptions"), F.sum("course_price_at_redemption").alias("revenue"))
    return courses.select("course_id", "category").join(sold, "course_id", "full_outer").select(
        "course_id", "category", F.coalesce("redemptions", F.lit(0)).alias("redemptions"), _money(F.col("revenue")).alias("revenue"))


def report(totals: DataFrame) -> DataFrame:
    """Redemptions and revenue per category."""
    return totals.filter("category IS NOT NULL").groupBy("category").agg(
        F.sum("redemptions").alias("redemptions"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))


def moves(totals: DataFrame, latest: DataFrame) -> DataFrame:
    """Courses whose latest category is not the stored one, with their totals; a course may be new."""
    return latest.select("course_id", F.col("category").alias("to")).join(totals, "course_id", "left").filter(
        ~F.col("to").eqNullSafe(F.col("category"))).select(
        "course_id", F.col("category").alias("from"), "to", F.coalesce("redemptions", F.lit(0)).alias("redemptions"), _money(F.col("revenue")).alias("revenue"))


def moved(totals: DataFrame, moves: DataFrame) -> DataFrame:
    """The courses' totals under their new categories."""
    return totals.join(moves.select("course_id"), "course_id", "left_anti").unionByName(
        moves.select("course_id", F.col("to").alias("category"), "redemptions", "revenue"))


def restated(report: DataFrame, moves: DataFrame) -> DataFrame:
    """The report after the moves: totals are withdrawn from old categories and added to new ones."""
    leaving = moves.select(F.col("from").alias("category"), (-F.col("redemptions")).alias("redemptions"), (-F.col("revenue")).alias("revenue"))
    coming = moves.select(F.col("to").alias("category"), "redemptions", "revenue")
    return report.unionByName(leaving).unionByName(coming).filter("category IS NOT NULL").groupBy("category").agg(
        F.sum("redemptions").alias("redemptions"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))


def restatement(before: DataFrame, after: DataFrame, first: DataFrame, now: DataFrame) -> DataFrame:
    """Both reports side by side, with the revenue of courses that came and went in between."""
    changed = moves(first, now)
    flow = changed.select(F.explode(F.array(
        F.struct(F.col("from").alias("category"), F.lit(0).cast(MONEY_SUM).alias("came"), F.col("revenue").alias("went")),
        F.struct(F.col("to").alias("category"), F.col("revenue").alias("came"), F.lit(0).cast(MONEY_SUM).alias("went")))).alias("f")).select("f.*")
    flow = flow.groupBy("category").agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
    old, new = (df.select("category", F.col("redemptions").alias(f"{name}_n"), F.col("revenue").alias(name)) for df, name in ((before, "old"), (after, "new")))
    return new.join(old, "category", "left").join(flow, "category", "left").select(
        "category", F.coalesce("old_n", F.lit(0)).alias("redemptions_before"), _money(F.col("old")).alias("revenue_before"),
        _money(F.col("came")).alias("revenue_in"), _money(F.col("went")).alias("revenue_out"),
        F.col("new_n").alias("redemptions_after"), _money(F.col("new")).alias("revenue_after"))

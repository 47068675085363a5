"""Reports over the stored star schema: the fact joined to its dimensions on their keys.

The stored fact has each redemption once, so nothing is de-duplicated here. The fact is
aggregated to its keys first (map-side combined, so a hot voucher, course or student is one
partial row per task) and joined to the dimensions afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY_SUM = "decimal(20,2)"


def _totals(rows: str = "redemptions") -> list[F.Column]:
    """Sums of the measures of pre-aggregated fact rows."""
    return [F.sum("redemptions").alias(rows), F.sum("gross_revenue").cast(MONEY_SUM).alias("gross_revenue"),
            F.sum("total_discount").cast(MONEY_SUM).alias("total_discount")]


def fact_totals(fact: DataFrame, *keys: str) -> DataFrame:
    """Redemptions, gross revenue and discount per combination of fact columns."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("redemptions"), F.sum("course_price_at_redemption").alias("gross_revenue"),
        F.sum("discount_applied").alias("total_discount"))


def voucher_utilization(fact: DataFrame, dim_voucher: DataFrame) -> DataFrame:
    """Redemptions and total discount per voucher code, type and discount type."""
    return (fact_totals(fact, "voucher_key").join(dim_voucher, "voucher_key")
            .groupBy("voucher_code", "voucher_type", "discount_type")
            .agg(*_totals("total_redemptions")).drop("gross_revenue"))


def course_revenue_impact(fact: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Purchases, gross revenue and discounts per course name and category."""
    return (fact_totals(fact, "course_key").join(dim_course, "course_key")
            .groupBy("course_name", "category").agg(*_totals("voucher_purchases"))
            .withColumnRenamed("total_discount", "total_discounts"))


def _short(table: DataFrame, *keys: str) -> DataFrame:
    """The table with hashed keys as bytes, which take half the room of their digits in a shuffle."""
    return table.withColumns({c: F.unhex(c) for c in keys})


def student_voucher_usage(fact: DataFrame, dim_student: DataFrame) -> DataFrame:
    """Distinct vouchers used and total savings per student full name and country.

    A student uses most vouchers once, so adding up the fact by student and voucher first would only be one more shuffle.
    """
    used = _short(fact.select("student_key", "voucher_key", "discount_applied"), "student_key", "voucher_key")
    students = _short(dim_student.select("student_key", "full_name", "country"), "student_key")
    return (used.join(students, "student_key").groupBy("full_name", "country", "voucher_key")
            .agg(F.sum("discount_applied").alias("savings")).groupBy("full_name", "country").agg(
                F.count("voucher_key").alias("vouchers_used"),
                F.sum("savings").cast(MONEY_SUM).alias("total_savings")))


CUBE = ("year", "category", "country", "voucher_type")


def sales_cube(fact: DataFrame, dim_voucher: DataFrame, dim_student: DataFrame, dim_course: DataFrame,
               dim_date: DataFrame) -> DataFrame:
    """Redemptions, distinct students and revenue for every subset of year, category, country and voucher type.

    ``grouped_by`` names the subset; its other columns are null. Redemptions that lack one of
    the four dimension rows are left out.

    Each join replaces a key by the value it stands for, and the join to students leaves all rows of a student in one
    task. There, one row of each student is marked for every subset, so that distinct students are sums of marks, and
    subtotals are made from a table with one row for each combination of the four values.
    """
    days = dim_date.select(F.col("date_key").alias("redemption_date_key"), F.year("full_date").alias("year"))
    rows = _short(fact.join(F.broadcast(days), "redemption_date_key").select(
        "year", "voucher_key", "course_key", "student_key", "course_price_at_redemption", "discount_applied"), "voucher_key", "course_key", "student_key")
    joined = (rows.join(_short(dim_voucher.select("voucher_key", "voucher_type"), "voucher_key"), "voucher_key").drop("voucher_key")
              .join(_short(dim_course.select("course_key", "category"), "course_key"), "course_key").drop("course_key")
              .join(_short(dim_student.select("student_key", "country"), "student_key"), "student_key"))
    # A student has one country, so students without regard to country are the sum of those per country.
    # Subsets that begin alike follow each other, the longest first: they share a sort.
    subsets = [("year", "category", "voucher_type"), ("year", "category"), ("year",), (),
               ("category", "voucher_type"), ("category",), ("voucher_type", "year"), ("voucher_type",)]
    marked = joined.withColumn("marks", F.lit(0))  # a bit for each subset
    for at, subset in enumerate(subsets):
        own = Window.partitionBy("student_key", "country", *subset).orderBy(F.lit(1))
        marked = marked.withColumn("marks", F.col("marks") + F.when(F.row_number().over(own) == 1, 1 << at).otherwise(0))
    cells = marked.groupBy(*CUBE).agg(
        F.count(F.lit(1)).alias("redemptions"), F.sum("course_price_at_redemption").alias("gross_revenue"), F.sum("discount_applied").alias("total_discount"),
        *[F.sum(F.getbit("marks", F.lit(at)).cast("long")).alias(f"students_{at}") for at in range(len(subsets))])

    def subtotal(at: int, by_country: bool) -> F.Column:
        kept = [c for c in CUBE if c in subsets[at] or c == "country" and by_country]
        return F.struct(F.lit(",".join(kept)).alias("grouped_by"), F.col(f"students_{at}").alias("students"),
                        *[(F.col(c) if c in kept else F.lit(None).cast(cells.schema[c].dataType)).alias(c) for c in CUBE])

    both = F.array(*[subtotal(at, by_country) for at in range(len(subsets)) for by_country in (True, False)])
    return (cells.select("redemptions", "gross_revenue", "total_discount", F.inline(both)).groupBy("grouped_by", *CUBE)
            .agg(*_totals(), F.sum("students").alias("students"))
            .select("grouped_by", *CUBE, "redemptions", "students", "gross_revenue", "total_discount"))


def voucher_refresh(dim_voucher: DataFrame, fact: DataFrame, before: DataFrame, values: list[str]) -> DataFrame:
    """Every voucher after a refresh: what became of it, and its redemptions with those just added.

    ``fact`` has the column ``added``, true for new rows. ``before`` has the vouchers as they were; ``values`` are the
    columns that count as a change.
    """
    per = fact.groupBy("voucher_key").agg(F.count_if("added").alias("_new"), F.count(F.lit(1)).alias("_all"),
                                          F.sum("discount_applied").alias("_discount"))
    old = before.select(F.col("voucher_id").alias("_id"), F.struct(*values).alias("_old"))
    change = (F.when(F.col("_id").isNull(), "new")
              .when(F.col("_old").eqNullSafe(F.struct(*values)), "same").otherwise("changed"))
    return (dim_voucher.join(old, F.col("voucher_id") == F.col("_id"), "left").join(per, "voucher_key", "left")
            .select("voucher_id", change.alias("change"), "voucher_status", "remaining_uses",
                    F.coalesce("_new", F.lit(0)).cast("long").alias("new_redemptions"),
                    F.coalesce("_all", F.lit(0)).cast("long").alias("redemptions"),
                    F.col("_discount").cast(MONEY_SUM).alias("total_discount")))

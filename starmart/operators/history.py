"""What held when: values over time (type-2 histories), terms on a given day, and spells of activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.facts import distinct_redemptions


def value_history(current: DataFrame, changes: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """One row per key and interval in which its values held.

    A key starts with its row in ``current``, if it has one, and takes the values of each change from its
    ``changed_at`` on. Of changes tied on that time the greatest values apply. A change that changes nothing starts
    no version. Returns ``key``, ``version`` (from 1), the values, ``effective_from`` (included; null for ever),
    ``effective_to`` (not included; null for the last) and ``is_current``.
    """
    first = current.select(key, F.lit(None).cast("timestamp").alias("effective_from"), F.struct(*values).alias("_v"))
    later = changes.groupBy(key, F.col("changed_at").alias("effective_from")).agg(F.max(F.struct(*values)).alias("_v"))
    order = Window.partitionBy(key).orderBy(F.col("effective_from").asc_nulls_first())
    before = F.lag(F.struct("_v")).over(order)
    starts = (first.unionByName(later).withColumn("_before", before)
              .filter(F.col("_before").isNull() | ~F.col("_before._v").eqNullSafe(F.col("_v"))))
    return starts.withColumn("_next", F.lead(F.struct("effective_from")).over(order)).select(
        key, F.row_number().over(order).alias("version"), *[F.col(f"_v.{c}").alias(c) for c in values],
        "effective_from", F.col("_next.effective_from").alias("effective_to"), F.col("_next").isNull().alias("is_current"))


def midnight_utc(day: Column) -> Column:
    """The instant at which a date begins in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def redemption_voucher_terms(redemptions: DataFrame, history: DataFrame) -> DataFrame:
    """Every distinct redemption with the voucher version that held when its day began.

    Terms depend on the voucher and the day alone, so days are the buckets of this interval join: versions are looked up
    once for each voucher and day on which it was redeemed, and redemptions are joined to these by equality. A voucher
    that holds a third of all redemptions is one lookup row a day, and its redemptions are spread over its days.
    Redemptions that meet no version stay, with nulls.
    """
    days = redemptions.select("voucher_id", "redemption_date").distinct()
    begins = midnight_utc(F.col("redemption_date"))
    held = (F.col("effective_from").isNull() | (F.col("effective_from") <= begins)) & (F.col("effective_to").isNull() | (begins < F.col("effective_to")))
    terms = days.join(history, "voucher_id").filter(held).select(
        "voucher_id", "redemption_date", "version", "discount_type", "discount_value", F.col("is_active").alias("was_active"),
        F.col("redemption_date").between(F.col("valid_from"), F.col("valid_until")).alias("was_valid"))
    return distinct_redemptions(redemptions).select("redemption_id", "voucher_id", "redemption_date").join(terms, ["voucher_id", "redemption_date"], "left").select(
        "redemption_id", "voucher_id", "redemption_date", "version", "discount_type", "discount_value", "was_active", "was_valid")


def buying_spells(redemptions: DataFrame, quiet_days: int = 30) -> DataFrame:
    """Spells in which a student's distinct redemptions follow each other within ``quiet_days`` days.

    Returns ``student_id``, ``first_date``, ``last_date``, ``redemptions`` and ``gross_revenue``. A student's redemptions
    of one day are summed in each task before they are put in order, so a window holds at most a row a day.
    """
    days = distinct_redemptions(redemptions).groupBy("student_id", F.col("redemption_date").alias("first_date")).agg(
        F.count(F.lit(1)).alias("redemptions"), F.sum("course_price_at_redemption").cast("decimal(20,2)").alias("gross_revenue"))
    return merge_spells(days.withColumn("last_date", F.col("first_date")), quiet_days)


def merge_spells(spells: DataFrame, quiet_days: int = 30) -> DataFrame:
    """Join a student's spells that overlap or lie at most ``quiet_days`` days apart."""
    order = Window.partitionBy("student_id").orderBy("first_date", "last_date")
    until = F.max("last_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.date_diff("first_date", until) > quiet_days, F.lit(True))
    return spells.withColumn("_starts", starts.cast("int")).withColumn("_spell", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "student_id", "_spell").agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"), F.sum("redemptions").alias("redemptions"),
                                    F.sum("gross_revenue").cast("decimal(20,2)").alias("gross_revenue")).drop("_spell")

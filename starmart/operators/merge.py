"""Merging student accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.facts import distinct_redemptions
from starmart.operators.quality import email_key


def merged_into(students: DataFrame) -> DataFrame:
    """``student_id`` and the id it is merged ``into``: the least one with its email.

    Emails are compared without outer white space and case. An account without an email stays alone.
    """
    keyed = students.select("student_id", email_key(F.col("email")).alias("_key"))
    least = keyed.filter(F.col("_key").isNotNull()).groupBy("_key").agg(F.min("student_id").alias("_into"))
    return keyed.join(least, "_key", "left").select("student_id", F.coalesce("_into", "student_id").alias("into"))


def merged_students(students: DataFrame, into: DataFrame) -> DataFrame:
    """The remaining accounts: registered when the first of theirs was, active if any of them is."""
    people = students.select("student_id", "registration_date", "is_active").join(into, "student_id").groupBy(
        F.col("into").alias("student_id")).agg(
        F.min("registration_date").alias("_since"), F.bool_or("is_active").alias("_active"))
    return students.join(people, "student_id").withColumns(
        {"registration_date": F.col("_since"), "is_active": F.col("_active")}).select(*students.columns)


def moved_redemptions(redemptions: DataFrame, into: DataFrame) -> DataFrame:
    """Distinct redemptions with the remaining student ids; unknown students keep theirs.

    Only the few ids that change are joined, so a student with many redemptions causes no skew.
    """
    changed = into.filter("student_id <> into")
    return distinct_redemptions(redemptions).join(changed, "student_id", "left").withColumn(
        "student_id", F.coalesce("into", "student_id")).select(*redemptions.columns)


def student_usage(merged: DataFrame, into: DataFrame, moved: DataFrame) -> DataFrame:
    """Accounts, redemptions and savings of every remaining student."""
    accounts = into.groupBy(F.col("into").alias("student_id")).agg(F.count(F.lit(1)).alias("accounts"))
    used = moved.groupBy("student_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("discount_applied").alias("_saved"))
    return merged.join(accounts, "student_id").join(used, "student_id", "left").select(
        "student_id", "email", "registration_date", "is_active", "accounts",
        F.coalesce("_n", F.lit(0)).cast("long").alias("redemptions"), F.col("_saved").cast("decimal(20,2)").alias("total_savings"))

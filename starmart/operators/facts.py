"""The redemption fact and its keys.

The fact is a single projection of the staged redemptions: dimension keys are hashed
from the natural ids instead of looked up, so building it needs no join and no shuffle
and scales linearly with the input, whatever the skew of vouchers or students.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.keys import surrogate_key

PERCENTAGE = T.DecimalType(17, 2)

FACT_COLUMNS = [
    "voucher_redemption_key", "redemption_id", "voucher_key", "student_key", "course_key",
    "redemption_date_key", "redemption_date", "order_id", "order_total", "discount_applied",
    "course_price_at_redemption", "net_course_price", "was_discounted", "discount_percentage",
    "redemption_year", "redemption_month", "redemption_quarter", "redemption_day_of_week",
    "dbt_created_at", "discount_label",
]


def distinct_redemptions(redemptions: DataFrame) -> DataFrame:
    """Collapse repeated deliveries of a redemption to one row.

    The extract guarantees that rows sharing a ``redemption_id`` are exact copies, so
    de-duplicating on that one key equals removing exact repeats, hashes a single long
    instead of every column, and still lets Catalyst prune the columns a query does not
    read down to the Parquet scan. The shuffle is keyed by a near-unique id, so a hot
    voucher or student cannot skew it.
    """
    return redemptions.dropDuplicates(["redemption_id"])


def distinct_redemptions_by_date(redemptions: DataFrame) -> DataFrame:
    """Collapse repeated deliveries inside a range partitioning by date, for storage.

    Copies share ``redemption_date`` and ``redemption_id``, so range-partitioning on
    that pair keeps every copy in one partition and the de-duplication needs no second
    exchange. Each partition then holds a contiguous range of dates (split inside a date
    by id, so one busy day cannot overload a task), which makes a year-partitioned write
    produce few, date-sorted files instead of one file per task and year. Rows come sorted by
    year and date, as the stored fact is: they are several times smaller before its keys are added.
    """
    keys = ["redemption_date", "redemption_id"]
    return redemptions.repartitionByRange(*keys).dropDuplicates(keys).sortWithinPartitions(F.year("redemption_date"), "redemption_date")


def redemption_keys(r: DataFrame | None = None) -> dict[str, Column]:
    """The five hashed keys of a redemption row, by output name."""
    return {
        "voucher_redemption_key": surrogate_key(
            "redemption_id", "voucher_id", "student_id", "course_id", "redemption_date"),
        "voucher_key": surrogate_key("voucher_id"),
        "student_key": surrogate_key("student_id"),
        "course_key": surrogate_key("course_id"),
        "redemption_date_key": surrogate_key("redemption_date"),
    }


def surrogate_keys(redemptions: DataFrame) -> DataFrame:
    """Redemption id with its five-part key and the voucher, student, course and date keys."""
    keys = redemption_keys()
    return redemptions.select("redemption_id", *[c.alias(n) for n, c in keys.items()])


def discount_percentage(discount: Column, price: Column) -> Column:
    """0 without discount, 100 when the discount equals the price, else the rounded share.

    A discount above the price gives more than 100; a zero or negative price gives 0.
    """
    share = F.round(discount * F.lit(100) / price, 2)
    return (F.when(discount == 0, F.lit(0))
            .when(discount == price, F.lit(100))
            .when(price > 0, share)
            .otherwise(F.lit(0))).cast(PERCENTAGE)


def discount_label(discount: Column, price: Column, pct: Column) -> Column:
    """'No Discount', 'Free', or the percentage with two decimals, by the same branches."""
    return (F.when(discount == 0, F.lit("No Discount"))
            .when(discount == price, F.lit("Free"))
            .otherwise(pct.cast("string")))


def fact_voucher_redemption(redemptions: DataFrame) -> DataFrame:
    """One row per input redemption row: keys, net price, discount measures, date parts.

    No row is dropped and nothing is looked up; repeated input rows stay repeated.
    """
    keys = redemption_keys()
    discount = F.col("discount_applied")
    price = F.col("course_price_at_redemption")
    day = F.col("redemption_date")
    pct = discount_percentage(discount, price)
    return redemptions.select(
        keys["voucher_redemption_key"].alias("voucher_redemption_key"),
        "redemption_id",
        keys["voucher_key"].alias("voucher_key"),
        keys["student_key"].alias("student_key"),
        keys["course_key"].alias("course_key"),
        keys["redemption_date_key"].alias("redemption_date_key"),
        "redemption_date", "order_id", "order_total", "discount_applied",
        "course_price_at_redemption",
        (price - discount).alias("net_course_price"),
        F.coalesce(discount > 0, F.lit(False)).alias("was_discounted"),
        pct.alias("discount_percentage"),
        F.year(day).alias("redemption_year"),
        F.month(day).alias("redemption_month"),
        F.quarter(day).alias("redemption_quarter"),
        F.dayofweek(day).alias("redemption_day_of_week"),
        F.col("created_at").alias("dbt_created_at"),
        discount_label(discount, price, pct).alias("discount_label"),
    )

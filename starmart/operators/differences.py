"""Differences between a stored table and the one it should be, found through fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Buckets of each part of the table. More of them mean that fewer equal rows are compared.
BUCKETS = 1024


def _bucket(key: str) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("bucket")


def _row_marks(df: DataFrame) -> list[F.Column]:
    """Two hashes of a whole row. Hashing passes over nulls, so where they stand is hashed too."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    return [F.xxhash64(nulls, *df.columns), F.xxhash64(*reversed(df.columns), nulls)]


def compare_buckets(stored: DataFrame, right: DataFrame, part: str, key: str) -> DataFrame:
    """Every bucket of keys in each ``part``: its stored rows, and whether both sides are ``alike``.

    A bucket's fingerprint is its number of rows and two sums of row hashes, so neither the order of rows nor copies
    can hide a difference. Both sides are summed in each task before they meet.
    """
    def marks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col(part), _bucket(key)).agg(F.struct(
            F.count(F.lit(1)).alias("rows"), *[F.sum(h.cast("decimal(20,0)")).alias(f"mark_{i}") for i, h in enumerate(_row_marks(df))]).alias(name))

    j = marks(stored, "stored").join(marks(right, "right"), [part, "bucket"], "full_outer")
    return j.select(part, "bucket", F.coalesce("stored.rows", F.lit(0)).alias("stored_rows"), F.col("stored").eqNullSafe(F.col("right")).alias("alike"))


def compare_rows(stored: DataFrame, right: DataFrame, buckets: DataFrame, part: str, key: str) -> DataFrame:
    """Per ``part``: stored rows, and those missing, changed or surplus in the buckets that differ.

    A surplus row repeats its ``key`` or has one that the right table lacks in that part. Rows are compared by hashes
    of all their values, so only these and the keys are shuffled.
    """
    different = buckets.filter(~F.col("alike")).select(F.col(part).alias("_part"), F.col("bucket").alias("_bucket"))

    def rows(df: DataFrame, name: str) -> DataFrame:
        own = df.withColumn("_own", _bucket(key)).join(F.broadcast(different), F.col(part).eqNullSafe(F.col("_part")) & (F.col("_own") == F.col("_bucket")), "left_semi").drop("_own")
        values = F.struct(*[h.alias(f"mark_{i}") for i, h in enumerate(_row_marks(df))])
        return own.select(part, key, values.alias("_row")).groupBy(part, key).agg(F.count(F.lit(1)).alias(f"{name}_n"), F.min("_row").alias(f"{name}_least"), F.max("_row").alias(f"{name}_most"))

    j = rows(stored, "stored").join(rows(right, "right"), [part, key], "full_outer")
    both = F.col("stored_n").isNotNull() & F.col("right_n").isNotNull()
    same = F.col("stored_least").eqNullSafe(F.col("right_least")) & F.col("stored_most").eqNullSafe(F.col("right_least"))
    found = j.groupBy(part).agg(
        F.count_if(F.col("stored_n").isNull()).alias("missing_rows"), F.count_if(both & ~same).alias("changed_rows"),
        F.sum(F.when(F.col("right_n").isNull(), F.col("stored_n")).otherwise(F.coalesce("stored_n", F.lit(1)) - 1)).alias("surplus_rows"))
    total = buckets.groupBy(F.col(part).alias("_part")).agg(F.sum("stored_rows").alias("stored_rows"))
    none = F.lit(0).cast("long")
    return total.join(found, F.col("_part").eqNullSafe(F.col(part)), "left").select(
        F.col("_part").alias(part), "stored_rows", *[F.coalesce(c, none).alias(c) for c in ("missing_rows", "changed_rows", "surplus_rows")])

"""Data-quality jobs over the raw tables of one data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import quality as q
from starmart.plans.common import REPORT_DATE, load, load_one
from starmart.plans.marts import build_marts
from starmart.session import scratch_path
from starmart.sources.scan import read_raw, table_path
from starmart.sources.schemas import RAW_REDEMPTIONS, RAW_TABLES
from starmart.sources.sinks import discard, materialize, publish_table


def check_unique(spark: SparkSession, data_dir: str, column: str = "redemption_id") -> DataFrame:
    """Redemption key values stored more than once, with their counts."""
    return q.check_unique(load_one(spark, data_dir, "raw_voucher_redemptions"), column)


def check_not_null(spark: SparkSession, data_dir: str,
                   column: str = "discount_applied") -> DataFrame:
    """Redemption rows whose required ``column`` is null."""
    return q.check_not_null(load_one(spark, data_dir, "raw_voucher_redemptions"), column)


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return dict(zip(RAW_TABLES, load(spark, data_dir, *RAW_TABLES)))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan foreign keys over the seven declared source relationships."""
    return q.check_all_relationships(_raw_tables(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voucher and course values outside their declared domains."""
    v, c = load(spark, data_dir, "raw_vouchers", "raw_courses")
    return q.check_all_accepted_values({"raw_vouchers": v, "raw_courses": c})


def check_column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values too long or too large for their declared columns, checked on the stored data."""
    raw = {name: read_raw(spark, table_path(data_dir, name)) for name in RAW_TABLES}
    return q.check_all_column_bounds(raw)


def student_email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student emails colliding under case-insensitive, blank-trimmed comparison."""
    return q.student_email_conflicts(load_one(spark, data_dir, "raw_students"))


def quality_report(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Failures of all 59 declared tests over the raw tables and the marts built from them."""
    tables = _raw_tables(spark, data_dir)
    tables.update(build_marts(spark, data_dir, as_of, distinct_fact=False))
    return q.quality_report(tables)


def source_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of every required and unique column that the raw tables declare."""
    return q.quality_report(_raw_tables(spark, data_dir), q.source_constraints())


def discount_recompute_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions whose discount is not what the voucher's terms give for the course price."""
    r, v = load(spark, data_dir, "raw_voucher_redemptions", "raw_vouchers")
    return q.discount_recompute_mismatch(r, v)


def quarantine_redemptions(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Split raw redemptions into a clean table and a quarantine table with reasons.

    Both are stored under ``out_dir`` (default: a fresh folder under the shared
    checkpoint location) as ``clean`` and ``quarantine``; the stored quarantine rows are
    returned.
    """
    base = (out_dir or scratch_path(spark, "quarantine")).rstrip("/")
    r, v, s, c = load(spark, data_dir, "raw_voucher_redemptions", "raw_vouchers",
                      "raw_students", "raw_courses")
    tables = {"raw_voucher_redemptions": r, "raw_vouchers": v, "raw_students": s, "raw_courses": c}
    missing = materialize(q.missing_keys(tables, q.REDEMPTION_KEYS), "missing-keys")
    classified = materialize(q.classify_redemptions(r, missing.df), "classified-redemptions")
    discard(missing)
    cols = RAW_REDEMPTIONS.column_names
    publish_table(classified.df.filter("reason IS NULL").select(*cols), f"{base}/clean")
    rejected = publish_table(classified.df.filter("reason IS NOT NULL").select(*cols, "reason"),
                             f"{base}/quarantine")
    discard(classified)
    return rejected


def voucher_validity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions outside their voucher's validity window or minimum order value."""
    r, v = load(spark, data_dir, "raw_voucher_redemptions", "raw_vouchers")
    return q.voucher_validity_violations(r, v)

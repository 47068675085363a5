"""Incremental load jobs: appending redemption batches and upserting voucher changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import category_revenue, loading, merge, star
from starmart.operators.dimensions import dim_voucher
from starmart.operators.facts import fact_voucher_redemption
from starmart.plans.common import LOAD_TIME, REPORT_DATE, load
from starmart.plans.marts import FIRST_LOAD, build_star_schema
from starmart.session import scratch_path
from starmart.sources.schemas import COLUMN_DEFAULTS, COURSE_VALUE_COLUMNS, RAW_COURSES, RAW_REDEMPTIONS, VOUCHER_VALUE_COLUMNS
from starmart.sources.sinks import complete_folders, discard, materialize, publish_table
from starmart.streaming import versioned

BATCH_EXTRA = ["received_at", "promo_channel"]


def append_redemption_batch(spark: SparkSession, data_dir: str,
                            now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Existing redemptions plus the pending batch, defaults applied (ids left null)."""
    existing, batch = load(spark, data_dir, "raw_voucher_redemptions", "redemption_batch")
    return loading.append_batch(existing, batch, now=now, auto=["redemption_id"])


def assign_redemption_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pending batch numbered above the greatest stored redemption id, by receipt time."""
    existing, batch = load(spark, data_dir, "raw_voucher_redemptions", "redemption_batch")
    return loading.assign_ids(existing, batch, "redemption_id", ["received_at"])


def load_redemption_batch(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                          now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Append the pending batch to the redemption table; safe to rerun.

    The redemption table is the extract's files plus one folder per load under
    ``store_dir`` (``load_id=...``), so the existing rows are never copied. A batch is
    identified by a fingerprint of its distinct rows. A batch whose folder is complete is
    stored for good: loading it again changes nothing, whatever was loaded since. Otherwise
    its rows are numbered above the greatest id of the extract and of the complete loads,
    and written in place of what an interrupted run left. Returns the whole table after the
    load; incomplete loads are not part of it.
    """
    store = (store_dir or scratch_path(spark, "redemption-loads")).rstrip("/")
    existing, batch = load(spark, data_dir, "raw_voucher_redemptions", "redemption_batch")
    extra = [F.lit(None).cast(batch.schema[c].dataType).alias(c) for c in BATCH_EXTRA]
    base = existing.select(*RAW_REDEMPTIONS.column_names, *extra)
    pending = batch.distinct()
    folder = f"{store}/load_id=b{loading.batch_fingerprint(pending)}"

    def table() -> DataFrame:
        done = complete_folders(spark, store)
        return base.unionByName(spark.read.schema(base.schema).parquet(*done)) if done else base

    if folder not in complete_folders(spark, store):
        start = loading.max_id(table(), "redemption_id")
        numbered = loading.number_rows(pending, "redemption_id", ["received_at"], start)
        numbered.select(
            "redemption_id", *RAW_REDEMPTIONS.column_names[1:-1],
            F.lit(now).cast("timestamp").alias("created_at"), *BATCH_EXTRA,
        ).write.mode("overwrite").parquet(folder)
    return table()


def apply_voucher_changes(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                          now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Upsert the pending voucher changes into the stored voucher table and return it.

    The store is versioned: the newest complete version (the extract's vouchers if there is
    none yet) is merged with the changes into a new version, which readers see only once it
    is complete. An interrupted run therefore leaves all earlier changes in place.
    """
    store = (store_dir or scratch_path(spark, "vouchers")).rstrip("/")
    raw, changes = load(spark, data_dir, "raw_vouchers", "voucher_changes")
    done = versioned.complete_versions(spark, store)
    current = versioned.read_latest(spark, store, raw.schema) if done else raw
    value_cols = [c for c, _ in VOUCHER_VALUE_COLUMNS]
    merged = loading.apply_updates(current, changes, "voucher_id", value_cols, now)
    versioned.write_version(merged, store, done[-1] + 1 if done else 0)
    return versioned.read_latest(spark, store, merged.schema)


def load_courses(spark: SparkSession, data_dir: str, delivery: DataFrame, order_by: str,
                 store_dir: str | None = None, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Add a delivery of courses to the stored course table; return the table after the load.

    The source's rules decide: required columns must be there and course codes must be new.
    Accepted rows are numbered above the greatest id in the order of ``order_by`` and get the declared
    defaults; the others are stored with their reason in ``rejected``. The table is versioned, so an
    interrupted load changes nothing, and loading a delivery again adds nothing.
    """
    store = (store_dir or scratch_path(spark, "courses")).rstrip("/")
    raw = load(spark, data_dir, "raw_courses")[0]
    done = versioned.complete_versions(spark, f"{store}/courses")
    courses = versioned.read_latest(spark, f"{store}/courses", raw.schema) if done else raw
    given = [c for c in RAW_COURSES.column_names if c in delivery.columns and c != RAW_COURSES.key]
    required = [c for c in given if c not in RAW_COURSES.nullable]
    judged = materialize(loading.judge_delivery(courses, delivery.select(order_by, *given), required,
                                                RAW_COURSES.unique[0], order_by, "repeated_code"), "judged-courses")
    version = done[-1] + 1 if done else 0
    versioned.write_version(judged.df.filter("reason IS NOT NULL"), f"{store}/rejected", version)
    accepted = loading.assign_ids(courses, judged.df.filter("reason IS NULL").drop("reason"),
                                  RAW_COURSES.key, [order_by]).drop(order_by)
    times = {"created_at": F.lit(now).cast("timestamp"), "updated_at": F.lit(now).cast("timestamp")}
    after = loading.append_batch(courses, accepted.withColumns(times), COLUMN_DEFAULTS["raw_courses"])
    versioned.write_version(after, f"{store}/courses", version)
    discard(judged)
    return versioned.read_latest(spark, f"{store}/courses", raw.schema)


def merge_duplicate_students(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge student accounts that share an email, and report the usage of those that remain.

    Stores under ``out_dir`` the merged ``students``, the ``redemptions`` with the remaining ids, and in
    ``merged_into`` the id every account went to.
    """
    base = (out_dir or scratch_path(spark, "merged-students")).rstrip("/")
    students, redemptions = load(spark, data_dir, "raw_students", "raw_voucher_redemptions")
    into = publish_table(merge.merged_into(students), f"{base}/merged_into")
    merged = publish_table(merge.merged_students(students, into), f"{base}/students")
    moved = publish_table(merge.moved_redemptions(redemptions, into), f"{base}/redemptions")
    return merge.student_usage(merged, into, moved)


def refresh_star_schema(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                        as_of: dt.date = REPORT_DATE, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Apply pending redemptions and voucher changes to stored marts; report every voucher.

    ``store_dir`` holds the marts, which are built on first use, and what the loads keep. The facts of a
    batch become a part of the stored fact that bears the batch's name, so running the refresh again, also
    after an interruption, replaces that part and nothing else. The voucher dimension is written anew
    from the versioned voucher table.
    """
    store = (store_dir or scratch_path(spark, "refresh")).rstrip("/")
    marts = f"{store}/marts"
    names = ("dim_voucher", "fact_voucher_redemption")
    if any(f"{marts}/{n}" not in complete_folders(spark, marts) for n in names):
        build_star_schema(spark, data_dir, marts, as_of, marts=names)
    vouchers = apply_voucher_changes(spark, data_dir, f"{store}/vouchers", now)
    dim = publish_table(dim_voucher(vouchers, as_of), f"{marts}/dim_voucher")

    fact = f"{marts}/fact_voucher_redemption"
    load_redemption_batch(spark, data_dir, f"{store}/loads", now)
    for folder in complete_folders(spark, f"{store}/loads"):
        target = f"{fact}/{folder.rsplit('/', 1)[-1]}"
        if target not in complete_folders(spark, fact):
            publish_table(fact_voucher_redemption(spark.read.parquet(folder)), target, ["redemption_year"], ["redemption_date"])
    raw = load(spark, data_dir, "raw_vouchers")[0]
    added = F.col("load_id") != FIRST_LOAD
    return star.voucher_refresh(dim, spark.read.parquet(fact).withColumn("added", added), raw, [c for c, _ in VOUCHER_VALUE_COLUMNS])


def recategorise_revenue(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bring a stored revenue report per course category up to date with changed courses; report what moved.

    The store keeps each course's totals with its category, and the report. Both start from the extract. Courses that
    changed category take their totals out of one line of the report and into another, so redemptions are read once
    only, for the first report. Applying the same changes again finds every course where it belongs.
    """
    store = (store_dir or scratch_path(spark, "category-revenue")).rstrip("/")
    if not versioned.complete_versions(spark, f"{store}/report"):
        redemptions, courses = load(spark, data_dir, "raw_voucher_redemptions", "raw_courses")
        versioned.write_version(category_revenue.course_totals(redemptions, courses), f"{store}/courses", 0)
        versioned.write_version(category_revenue.report(spark.read.parquet(versioned.version_path(f"{store}/courses", 0))), f"{store}/report", 0)
    last = versioned.complete_versions(spark, f"{store}/report")[-1]
    totals, report = (spark.read.parquet(versioned.version_path(f"{store}/{t}", last)) for t in ("courses", "report"))
    changes = load(spark, data_dir, "course_changes")[0].select("course_id", "changed_at", *[c for c, _ in COURSE_VALUE_COLUMNS])
    moves = materialize(category_revenue.moves(totals, loading.latest_changes(changes, "course_id", "changed_at")), "moved-courses")
    if moves.rows:
        versioned.write_version(category_revenue.moved(totals, moves.df), f"{store}/courses", last + 1)
        versioned.write_version(category_revenue.restated(report, moves.df), f"{store}/report", last + 1)
    discard(moves)
    first, now = (spark.read.parquet(versioned.version_path(f"{store}/courses", v)) for v in (0, versioned.complete_versions(spark, f"{store}/report")[-1]))
    before, after = (spark.read.parquet(versioned.version_path(f"{store}/report", v)) for v in (0, versioned.complete_versions(spark, f"{store}/report")[-1]))
    return category_revenue.restatement(before, after, first, now)

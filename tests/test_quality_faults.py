"""Each check catches a fault planted in otherwise clean copies of the raw tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators import quality as q
from starmart.operators.dimensions import dim_course, dim_date, dim_student, dim_voucher
from starmart.operators.facts import fact_voucher_redemption
from starmart.operators.hierarchy import dim_course_hierarchy_flat, dim_employee_recursive
from starmart.plans.common import REPORT_DATE
from starmart.sources.scan import read_source
from starmart.sources.schemas import RAW_TABLES


def _raw(spark, data_dir):
    return {t: read_source(spark, data_dir, t) for t in RAW_TABLES}


def _marts(spark, t):
    return {
        "dim_voucher": dim_voucher(t["raw_vouchers"], REPORT_DATE),
        "dim_course": dim_course(t["raw_courses"]),
        "dim_student": dim_student(t["raw_students"], REPORT_DATE),
        "dim_date": dim_date(spark, REPORT_DATE),
        "fact_voucher_redemption": fact_voucher_redemption(t["raw_voucher_redemptions"]),
        "dim_course_hierarchy_flat": dim_course_hierarchy_flat(t["raw_courses"], t["raw_categories"]),
        "dim_employee_recursive": dim_employee_recursive(
            t["raw_employees"], t["raw_departments"], t["raw_divisions"], REPORT_DATE),
    }


def test_declared_rules_are_59():
    rules = q.declared_rules()
    assert len(rules) == 59
    kinds = [r.kind for r in rules]
    assert (kinds.count("unique"), kinds.count("not_null"), kinds.count("relationships")) == (25, 30, 4)


def test_planted_faults_are_reported(spark, sf_small):
    t = _raw(spark, sf_small)
    v = t["raw_vouchers"]
    t["raw_vouchers"] = v.unionByName(v.filter(F.col("voucher_id") % 5 == 0))
    c = t["raw_courses"]
    t["raw_courses"] = c.withColumn(
        "course_name", F.when(F.col("course_id") % 50 == 0, None).otherwise(F.col("course_name")))
    s = t["raw_students"]
    removed = s.filter(F.col("student_id") % 40 == 1).count()
    t["raw_students"] = s.filter(F.col("student_id") % 40 != 1)

    dup_ids = {r["value"] for r in q.check_unique(t["raw_vouchers"], "voucher_id").collect()}
    assert dup_ids == {r[0] for r in v.filter(F.col("voucher_id") % 5 == 0).select("voucher_id").collect()}
    assert q.check_not_null(t["raw_courses"], "course_name").count() >= \
        c.filter(F.col("course_id") % 50 == 0).count()
    orphans = q.check_relationships(t["raw_voucher_redemptions"], "student_id",
                                    t["raw_students"], "student_id")
    assert {r["missing_id"] for r in orphans.collect()} >= {
        r[0] for r in t["raw_voucher_redemptions"]
        .filter(F.col("student_id") % 40 == 1).select("student_id").collect()} - {None}
    assert removed > 0

    expert = c.withColumn("difficulty_level", F.when(F.col("course_id") % 30 == 0, "EXPERT")
                          .otherwise(F.col("difficulty_level")))
    bad = q.check_accepted_values(expert, "difficulty_level", ["BEGINNER", "INTERMEDIATE", "ADVANCED"])
    assert {r["row_id"] for r in bad.collect()} >= {
        r[0] for r in c.filter(F.col("course_id") % 30 == 0).select("course_id").collect()}

    wide = c.withColumn("currency", F.when(F.col("course_id") % 70 == 0, "USDX")
                        .otherwise(F.col("currency")))
    from starmart.sources.schemas import RAW_COURSES
    bounds = q.check_column_bounds(wide, RAW_COURSES).filter("column_name = 'currency'")
    assert {r["row_id"] for r in bounds.collect()} >= {
        r[0] for r in c.filter(F.col("course_id") % 70 == 0).select("course_id").collect()}

    t.update(_marts(spark, t))
    report = {(r["table_name"], r["column_name"], r["rule"]): r["failures"]
              for r in q.quality_report(t).collect()}
    assert len(report) == 59
    assert report[("raw_vouchers", "voucher_id", "unique")] > 0
    assert report[("dim_voucher", "voucher_key", "unique")] > 0
    assert report[("dim_course", "course_name", "not_null")] > 0
    assert report[("fact_voucher_redemption", "student_key", "relationships")] > 0
    assert report[("dim_date", "date_key", "unique")] == 0


def test_email_conflicts_ignore_case_and_outer_blanks(spark):
    # Made-up addresses for the test.
    rows = [(1, "a@x.org"), (2, " A@X.org"), (3, "a@x.org\t"), (4, "a @x.org"), (5, None),
            (6, "b@x.org")]
    df = spark.createDataFrame(rows, "student_id long, email string")
    got = [(r["email_key"], r["students"], r["first_student_id"])
           for r in q.student_email_conflicts(df).collect()]
    assert got == [("a@x.org", 3, 1)]


def test_quarantine_keeps_one_copy_and_orders_reasons(spark, sf_small):
    t = _raw(spark, sf_small)
    r = t["raw_voucher_redemptions"]
    out = q.classify_redemptions(
        r, q.missing_keys({**t, "raw_voucher_redemptions": r}, q.REDEMPTION_KEYS))
    assert out.count() == r.count()
    kept = out.filter("reason IS NULL")
    assert kept.count() == kept.select("redemption_id").distinct().count()
    assert out.filter("reason = 'repeated'").count() == r.count() - r.distinct().count()


def test_a_repeated_employee_is_reported(spark, sf_small):
    t = _raw(spark, sf_small)
    e = t["raw_employees"]
    t["raw_employees"] = e.unionByName(e.filter(F.col("employee_id") == 3))
    report = {(r["table_name"], r["column_name"], r["rule"]): r["failures"]
              for r in q.quality_report({**t, **_marts(spark, t)}).collect()}
    assert len(report) == 59
    assert report["raw_employees", "employee_id", "unique"] == 1
    assert report["dim_employee_recursive", "employee_id", "unique"] >= 1


def test_source_constraints_find_planted_faults(spark, sf_small):
    t = _raw(spark, sf_small)
    rules = q.source_constraints()
    assert [sum(r.kind == k for r in rules) for k in ("not_null", "unique")] == [53, 12]
    before = {(r[0], r[1], r[2]): r[3] for r in q.quality_report(t, rules).collect()}
    d = t["raw_divisions"]
    t["raw_divisions"] = d.unionByName(d.limit(1)).withColumn("division_name", F.lit(None).cast("string"))
    s = t["raw_students"]
    t["raw_students"] = s.unionByName(s.filter(F.col("student_id") == 5).withColumn("student_id", F.lit(-1).cast("long")))
    after = {(r[0], r[1], r[2]): r[3] for r in q.quality_report(t, rules).collect()}
    changed = {k[:2]: after[k] - before[k] for k in after if after[k] != before[k]}
    assert changed.pop(("raw_students", "email"), 1) == 1
    assert changed == {("raw_divisions", "division_id"): 1, ("raw_divisions", "division_name"): d.count() + 1}


def test_bounds_apply_to_values_as_stored(spark):
    from starmart.sources.schemas import RAW_COURSES

    # One value rounds up to the limit, one exceeds every decimal type.
    rows = [(1, "99999999.994", "USD"), (2, "1e40", "USD"), (3, "x", "EURO")]
    df = spark.createDataFrame(rows, "course_id long, price string, currency string")
    got = {(r["row_id"], r["column_name"]) for r in q.check_column_bounds(df, RAW_COURSES).collect()}
    assert got == {(2, "price"), (3, "currency")}

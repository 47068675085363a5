"""Data-quality checks. Each returns the violating rows, so an empty result passes.

Checks are aggregates, filters and anti-joins, so they run distributed; a report of
many rules returns one small row per rule, and only those counts reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.schemas import (DIFFICULTY_LEVELS, DISCOUNT_TYPES, RAW_TABLES,
                                      VOUCHER_TYPES, TableSpec)
from starmart.sources.sinks import materialize


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` occurring in more than one row, with their row counts."""
    return (df.filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null, all columns unchanged."""
    return df.filter(F.col(col).isNull())


def orphan_keys(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-null values of ``child.col`` with no ``parent.field``, with row counts.

    The child side is first reduced to one row per key value with map-side combining,
    so a key held by a large share of the child rows costs one partial row per task;
    the anti-join then compares distinct values only.
    """
    keys = parent.select(F.col(field).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    values = (child.filter(F.col(col).isNotNull())
              .groupBy(F.col(col).alias("missing_id")).agg(F.count(F.lit(1)).alias("rows")))
    return values.join(keys, values["missing_id"] == keys["_pk"], "left_anti")


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str,
                        row_id: str | None = None) -> DataFrame:
    """Child rows whose non-null ``col`` matches no ``field`` of ``parent``.

    Returns ``row_id`` (the child's first column unless given) and ``missing_id``. The
    orphan values are found on distinct keys first (see ``orphan_keys``); child rows are
    then semi-joined with that usually small set, which Spark broadcasts when its
    measured size allows.
    """
    rid = row_id or child.columns[0]
    missing = orphan_keys(child, col, parent, field).select(F.col("missing_id").alias("_m"))
    c = child.select(F.col(rid).alias("row_id"), F.col(col).alias("missing_id"))
    return c.join(missing, c["missing_id"] == missing["_m"], "left_semi")


# The seven declared foreign keys of the raw tables: child table, column, parent, field.
FOREIGN_KEYS = (
    ("raw_voucher_redemptions", "voucher_id", "raw_vouchers", "voucher_id"),
    ("raw_voucher_redemptions", "student_id", "raw_students", "student_id"),
    ("raw_voucher_redemptions", "course_id", "raw_courses", "course_id"),
    ("raw_categories", "parent_category_id", "raw_categories", "category_id"),
    ("raw_departments", "division_id", "raw_divisions", "division_id"),
    ("raw_employees", "department_id", "raw_departments", "department_id"),
    ("raw_employees", "manager_id", "raw_employees", "employee_id"),
)


def _key_entries(tables: dict[str, DataFrame], foreign_keys) -> DataFrame:
    """``(key_id, row_id, missing_id)`` of every non-null foreign key value, one scan per table."""
    by_child: dict[str, list[Column]] = {}
    for i, (child, col, _, _) in enumerate(foreign_keys):
        by_child.setdefault(child, []).append(
            F.struct(F.lit(i).alias("key_id"), F.col(col).alias("missing_id")))
    return _union([
        tables[child].select(F.col(tables[child].columns[0]).alias("row_id"),
                             F.explode(F.array(*items)).alias("_e"))
        .select("_e.key_id", "row_id", "_e.missing_id").filter(F.col("missing_id").isNotNull())
        for child, items in by_child.items()])


def missing_keys(tables: dict[str, DataFrame], foreign_keys=FOREIGN_KEYS) -> DataFrame:
    """Distinct ``(key_id, missing_id)`` without a parent row, over all foreign keys at once.

    ``key_id`` is the key's place in ``foreign_keys``. Child values are reduced to distinct
    ones with map-side combining before they meet the parents.
    """
    parents = _union([
        tables[parent].select(F.lit(i).alias("key_id"), F.col(field).alias("missing_id"))
        for i, (_, _, parent, field) in enumerate(foreign_keys)])
    values = _key_entries(tables, foreign_keys).select("key_id", "missing_id").distinct()
    return values.join(parents, ["key_id", "missing_id"], "left_anti")


def check_all_relationships(tables: dict[str, DataFrame],
                            foreign_keys=FOREIGN_KEYS) -> DataFrame:
    """Orphan rows over every declared foreign key, labelled with child table and column.

    Each child table is read twice, whatever its number of keys: once for the missing ids
    and once to list the rows that hold them. The missing ids are stored in between, so the
    optimizer cannot repeat their search for every table.
    """
    missing = materialize(missing_keys(tables, foreign_keys), "missing-keys").df
    rows = _key_entries(tables, foreign_keys).join(missing, ["key_id", "missing_id"], "left_semi")

    def name(part: int) -> Column:
        return F.get(F.array(*[F.lit(k[part]) for k in foreign_keys]), F.col("key_id"))

    return rows.select(name(0).alias("child_table"), name(1).alias("child_column"), "row_id",
                       "missing_id")


# Enumerated columns and their declared domains, per table.
ACCEPTED_VALUES = (
    ("raw_vouchers", "voucher_type", VOUCHER_TYPES),
    ("raw_vouchers", "discount_type", DISCOUNT_TYPES),
    ("raw_courses", "difficulty_level", DIFFICULTY_LEVELS),
)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str],
                          row_id: str | None = None) -> DataFrame:
    """Rows whose non-null ``col`` is not exactly one of ``values``: ``row_id`` and ``value``."""
    rid = row_id or df.columns[0]
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values)).select(
        F.col(rid).alias("row_id"), F.col(col).cast("string").alias("value"))


def check_all_accepted_values(tables: dict[str, DataFrame], rules=ACCEPTED_VALUES) -> DataFrame:
    parts = []
    for table, col, values in rules:
        bad = check_accepted_values(tables[table], col, values)
        parts.append(bad.select(F.lit(table).alias("table_name"), "row_id",
                                F.lit(col).alias("column_name"), "value"))
    return _union(parts)


def check_column_bounds(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values too long or too large for the declared width or precision of ``spec``.

    Run on the table as stored, before any cast. Text length counts Unicode code
    points; a number breaks its bound when it needs more integer digits than its
    declared decimal type allows. Returns ``column_name``, ``row_id``, ``value_length``
    (null for numbers). All rules of the table are evaluated in one pass over it.
    """
    rid = spec.key
    checks: list[Column] = []
    for name, width in spec.text_widths.items():
        if name not in df.columns:
            continue
        length = F.char_length(F.col(name).cast("string"))
        checks.append(F.when(length > width, F.struct(F.lit(name).alias("column_name"),
                                                      length.cast("int").alias("value_length"))))
    for name, dtype in spec.money_columns().items():
        if name not in df.columns:
            continue
        limit = 10 ** (dtype.precision - dtype.scale)
        # The value as stored: rounding could push a valid one over the limit.
        numeric = isinstance(df.schema[name].dataType, T.NumericType)
        value = F.col(name) if numeric else F.col(name).try_cast("double")
        checks.append(F.when(F.abs(value) >= F.lit(limit),
                             F.struct(F.lit(name).alias("column_name"),
                                      F.lit(None).cast("int").alias("value_length"))))
    if not checks:
        return df.sparkSession.createDataFrame(
            [], "column_name string, row_id bigint, value_length int")
    hits = df.select(F.col(rid).cast("long").alias("row_id"),
                     F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("_hits"))
    return (hits.filter(F.size("_hits") > 0)
            .select("row_id", F.explode("_hits").alias("_h"))
            .select(F.col("_h.column_name").alias("column_name"), "row_id",
                    F.col("_h.value_length").alias("value_length")))


def check_all_column_bounds(raw_tables: dict[str, DataFrame],
                            specs: Iterable[TableSpec] = RAW_TABLES.values()) -> DataFrame:
    parts = []
    for spec in specs:
        bad = check_column_bounds(raw_tables[spec.name], spec)
        parts.append(bad.select(F.lit(spec.name).alias("table_name"), "column_name",
                                "row_id", "value_length"))
    return _union(parts)


def email_key(email: Column) -> Column:
    """An email without outer white space and case."""
    return F.lower(F.trim(email, F.lit(" \t\n\r\u000b\f")))


def student_email_conflicts(students: DataFrame) -> DataFrame:
    """Emails shared by several students once outer white space and case are ignored."""
    key = email_key(F.col("email"))
    return (students.filter(F.col("email").isNotNull())
            .groupBy(key.alias("email_key"))
            .agg(F.count(F.lit(1)).alias("students"),
                 F.min("student_id").alias("first_student_id"))
            .filter(F.col("students") > 1))


# ------------------------------------------------------------- rule report

@dataclass(frozen=True)
class Rule:
    """One declared test: ``unique``, ``not_null`` or ``relationships`` on a column."""

    table: str
    column: str
    kind: str
    parent: str | None = None
    field: str | None = None


def rules_for(table: str, unique_not_null: Sequence[str] = (), unique: Sequence[str] = (),
              not_null: Sequence[str] = (),
              relationships: Sequence[tuple[str, str, str]] = ()) -> list[Rule]:
    out: list[Rule] = []
    for c in unique_not_null:
        out += [Rule(table, c, "unique"), Rule(table, c, "not_null")]
    out += [Rule(table, c, "unique") for c in unique]
    out += [Rule(table, c, "not_null") for c in not_null]
    out += [Rule(table, c, "relationships", p, f) for c, p, f in relationships]
    return out


def declared_rules() -> list[Rule]:
    """The declared tests over raw tables and marts (59 in all)."""
    rules: list[Rule] = []
    for name, spec in RAW_TABLES.items():
        rules += rules_for(name, unique_not_null=[spec.key])
    rules += rules_for("raw_vouchers", unique_not_null=["voucher_code"])
    rules += rules_for("dim_voucher", unique_not_null=["voucher_key", "voucher_id", "voucher_code"])
    rules += rules_for("dim_course", unique_not_null=["course_key", "course_id"],
                       not_null=["course_name"])
    rules += rules_for("dim_student", unique_not_null=["student_key", "student_id"],
                       unique=["email"])
    rules += rules_for(
        "fact_voucher_redemption",
        unique_not_null=["voucher_redemption_key", "redemption_id"],
        not_null=["discount_applied", "order_total", "voucher_key", "student_key",
                  "course_key", "redemption_date_key"],
        relationships=[("voucher_key", "dim_voucher", "voucher_key"),
                       ("student_key", "dim_student", "student_key"),
                       ("course_key", "dim_course", "course_key"),
                       ("redemption_date_key", "dim_date", "date_key")])
    rules += rules_for("dim_date", unique_not_null=["date_key"], unique=["full_date"])
    rules += rules_for("dim_course_hierarchy_flat",
                       unique_not_null=["course_hierarchy_key", "course_id"])
    rules += rules_for("dim_employee_recursive", unique_not_null=["employee_key", "employee_id"])
    return rules


def _rule_entries(df: DataFrame, indexed: list[tuple[int, Rule]]) -> DataFrame:
    """One pass over a table: ``(rule, value)`` entries for all of its rules.

    Each row emits its non-null value (as text) for every unique and relationships
    rule, and a null-valued entry for every not-null rule whose column is null; the
    entries are then counted per (rule, value) with map-side combining.
    """
    items = []
    for i, r in indexed:
        col = F.col(r.column)
        if r.kind == "not_null":
            items.append(F.when(col.isNull(), F.struct(F.lit(i).alias("rule_id"),
                                                       F.lit(None).cast("string").alias("value"))))
        else:
            items.append(F.when(col.isNotNull(), F.struct(F.lit(i).alias("rule_id"),
                                                          col.cast("string").alias("value"))))
    entries = df.select(F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_e"))
    return (entries.select("_e.rule_id", "_e.value")
            .groupBy("rule_id", "value").agg(F.count(F.lit(1)).alias("rows")))


def quality_report(tables: dict[str, DataFrame], rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per rule: ``table_name, column_name, rule, failures`` (0 passes).

    Failures count values occurring more than once (unique), null rows (not_null) and
    rows whose non-null key has no parent (relationships). Every table is scanned once
    for all of its rules (see ``_rule_entries``), and once more if it is a parent. The
    counted values meet the distinct parent values in one join, so a hot key is one counted
    entry, not a hot join key, and one aggregate then gives the failures of all rules.
    """
    rules = list(rules if rules is not None else declared_rules())
    for r in rules:
        if r.kind not in ("unique", "not_null", "relationships"):
            raise ValueError(f"unknown rule kind {r.kind!r}")
    spark = next(iter(tables.values())).sparkSession
    by_table: dict[str, list[tuple[int, Rule]]] = {}
    for i, r in enumerate(rules):
        by_table.setdefault(r.table, []).append((i, r))
    counts = _union([_rule_entries(tables[t], idx) for t, idx in by_table.items()])

    related = [(i, r) for i, r in enumerate(rules) if r.kind == "relationships"]
    if related:
        parents = _union([
            tables[r.parent].select(F.lit(i).alias("rule_id"),
                                    F.col(r.field).cast("string").alias("value"))
            .filter(F.col("value").isNotNull()) for i, r in related]).distinct()
        counts = counts.join(parents.withColumn("known", F.lit(True)), ["rule_id", "value"], "left")
    else:
        counts = counts.withColumn("known", F.lit(None).cast("boolean"))

    def of(kind: str) -> Column:
        return F.col("rule_id").isin([i for i, r in enumerate(rules) if r.kind == kind])

    failed = (F.when(of("unique"), (F.col("rows") > 1).cast("long"))
              .when(F.col("known"), F.lit(0)).otherwise(F.col("rows")))
    found = counts.groupBy("rule_id").agg(F.sum(failed).alias("failures"))
    catalog = spark.createDataFrame(
        [(i, r.table, r.column, r.kind) for i, r in enumerate(rules)],
        "rule_id int, table_name string, column_name string, rule string")
    return (catalog.join(found, "rule_id", "left")
            .select("table_name", "column_name", "rule",
                    F.coalesce(F.col("failures").cast("long"), F.lit(0).cast("long"))
                    .alias("failures")))


def source_constraints() -> list[Rule]:
    """Every column of the raw tables that is declared required or unique (65 constraints)."""
    rules: list[Rule] = []
    for name, spec in RAW_TABLES.items():
        rules += rules_for(name, unique=[spec.key, *spec.unique],
                           not_null=[c for c in spec.column_names if c not in spec.nullable])
    return rules


# ------------------------------------------------------------- quarantine

REDEMPTION_KEYS = FOREIGN_KEYS[:3]
CALENDAR_FIRST = "2020-01-01"
CALENDAR_LAST = "2030-12-31"


def classify_redemptions(redemptions: DataFrame, missing: DataFrame, first_day: str = CALENDAR_FIRST,
                         last_day: str = CALENDAR_LAST) -> DataFrame:
    """Every input row with ``reason`` (null when kept), first applicable reason wins.

    Repeats are found by grouping identical rows (map-side combined): one copy of each
    group stays a candidate, the other copies come back as ``repeated``. ``missing`` has the
    ids without a parent (``missing_keys`` over the first three foreign keys); only this
    small set is joined, so the skewed voucher, student and course keys never meet the full
    parent tables.
    """
    cols = redemptions.columns
    groups = redemptions.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))

    g = groups
    for i, (_, key, _, _) in enumerate(REDEMPTION_KEYS):
        g = g.join(missing.filter(F.col("key_id") == i).select(
            F.col("missing_id").alias(key), F.lit(True).alias(f"_no_{key}")), key, "left")
    d = F.col("redemption_date")
    reason = (F.when(F.col("_no_voucher_id"), F.lit("unknown_voucher"))
              .when(F.col("_no_student_id"), F.lit("unknown_student"))
              .when(F.col("_no_course_id"), F.lit("unknown_course"))
              .when(F.col("discount_applied").isNull(), F.lit("null_discount"))
              .when((d < F.lit(first_day).cast("date")) | (d > F.lit(last_day).cast("date")),
                    F.lit("date_outside_calendar")))
    first_copy = g.select(*cols, reason.alias("reason"))
    extra = g.filter(F.col("_copies") > 1).select(
        *cols, F.explode(F.array_repeat(F.lit("repeated"), (F.col("_copies") - 1).cast("int")))
        .alias("reason"))
    return first_copy.unionByName(extra)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def voucher_validity_violations(redemptions: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Distinct redemptions made outside their voucher's terms, with the first breach.

    Reasons, in order: ``before_valid_from``, ``after_valid_until`` (by redemption
    date) and ``below_min_order`` (order total under the voucher's minimum). Redemptions
    of unknown vouchers are left to the relationship check. The join key is the skewed
    voucher id, so Spark broadcasts the voucher terms when their measured size allows
    and otherwise lets adaptive execution split the hot voucher's partition.
    """
    from starmart.operators.facts import distinct_redemptions

    r = distinct_redemptions(redemptions).select(
        "redemption_id", "voucher_id", "redemption_date", "order_total")
    v = vouchers.select("voucher_id", "valid_from", "valid_until", "min_order_value")
    d = F.col("redemption_date")
    reason = (F.when(d < F.col("valid_from"), F.lit("before_valid_from"))
              .when(d > F.col("valid_until"), F.lit("after_valid_until"))
              .when(F.col("order_total") < F.col("min_order_value"), F.lit("below_min_order")))
    return (r.join(v, "voucher_id", "inner")
            .select("redemption_id", "voucher_id", "redemption_date", "valid_from", "valid_until",
                    "order_total", "min_order_value", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def discount_recompute_mismatch(redemptions: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Distinct redemptions whose applied discount differs from their voucher's terms.

    A percentage applies to the course price and is rounded half up; a fixed amount is capped
    at the price; FREE takes the whole price. Vouchers of other discount types, unknown
    vouchers and null discounts are left to the other checks. The join is planned like that of
    ``voucher_validity_violations``.
    """
    from starmart.operators.facts import distinct_redemptions

    price, value = F.col("course_price_at_redemption"), F.col("discount_value")
    r = distinct_redemptions(redemptions.filter(F.col("discount_applied").isNotNull())).select(
        "redemption_id", "voucher_id", "course_price_at_redemption", "discount_applied")
    expected = (F.when(F.col("discount_type") == "PERCENTAGE", F.round(price * value / 100, 2))
                .when(F.col("discount_type") == "FIXED_AMOUNT", F.least(value, price))
                .when(F.col("discount_type") == "FREE", price)).cast("decimal(20,2)")
    j = r.join(vouchers.select("voucher_id", "discount_type", "discount_value"), "voucher_id")
    return (j.select("redemption_id", "voucher_id", "discount_type", "discount_value",
                     "course_price_at_redemption", "discount_applied",
                     expected.alias("expected_discount"))
            .withColumn("difference", (F.col("discount_applied") - F.col("expected_discount"))
                        .cast("decimal(21,2)"))
            .filter(F.col("difference") != 0))

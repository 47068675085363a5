"""Declared schemas of the raw tables, with text widths and money precisions.

Ids are 64-bit, money is decimal(10,2) (salary decimal(12,2)), timestamps are UTC.
The widths and precisions are the ones the source system declares; the raw files are
not guaranteed to respect them, which is what ``check_column_bounds`` reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampType()
BOOL = T.BooleanType()
MONEY = T.DecimalType(10, 2)
SALARY = T.DecimalType(12, 2)


@dataclass(frozen=True)
class TableSpec:
    """A raw table: ordered columns with types, optional columns, declared widths."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    optional: frozenset[str] = frozenset()
    text_widths: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()  # besides the key
    may_be_null: tuple[str, ...] = ()  # besides the times of creation and update

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def nullable(self) -> set[str]:
        return {"created_at", "updated_at", *self.may_be_null}

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def money_columns(self) -> dict[str, T.DecimalType]:
        return {c: t for c, t in self.columns if isinstance(t, T.DecimalType)}


VOUCHER_VALUE_COLUMNS = (
    ("voucher_code", STR), ("voucher_type", STR), ("discount_type", STR),
    ("discount_value", MONEY), ("max_uses", INT), ("current_uses", INT),
    ("min_order_value", MONEY), ("valid_from", DATE), ("valid_until", DATE),
    ("is_active", BOOL),
)

REDEMPTION_VALUE_COLUMNS = (
    ("voucher_id", LONG), ("student_id", LONG), ("course_id", LONG),
    ("redemption_date", DATE), ("order_id", LONG), ("order_total", MONEY),
    ("discount_applied", MONEY), ("course_price_at_redemption", MONEY),
)

RAW_VOUCHERS = TableSpec(
    "raw_vouchers",
    (("voucher_id", LONG),) + VOUCHER_VALUE_COLUMNS + (("created_at", TS), ("updated_at", TS)),
    text_widths={"voucher_code": 50},
    unique=("voucher_code",), may_be_null=("max_uses", "min_order_value"),
)

RAW_COURSES = TableSpec(
    "raw_courses",
    (("course_id", LONG), ("course_name", STR), ("course_code", STR), ("category", STR),
     ("subcategory", STR), ("instructor_name", STR), ("price", MONEY), ("currency", STR),
     ("duration_hours", INT), ("difficulty_level", STR), ("is_published", BOOL),
     ("created_at", TS), ("updated_at", TS),
     ("category_id", LONG), ("subcategory_id", LONG), ("instructor_id", LONG)),
    optional=frozenset({"category_id", "subcategory_id", "instructor_id"}),
    text_widths={"course_name": 255, "course_code": 50, "category": 100,
                 "subcategory": 100, "instructor_name": 255, "currency": 3},
    unique=("course_code",),
    may_be_null=("subcategory", "category_id", "subcategory_id", "instructor_id"),
)

RAW_STUDENTS = TableSpec(
    "raw_students",
    (("student_id", LONG), ("email", STR), ("first_name", STR), ("last_name", STR),
     ("country", STR), ("city", STR), ("registration_date", DATE), ("is_active", BOOL),
     ("created_at", TS)),
    text_widths={"email": 255, "first_name": 100, "last_name": 100, "country": 100,
                 "city": 100},
    unique=("email",), may_be_null=("country", "city"),
)

RAW_REDEMPTIONS = TableSpec(
    "raw_voucher_redemptions",
    (("redemption_id", LONG),) + REDEMPTION_VALUE_COLUMNS + (("created_at", TS),),
)

RAW_CATEGORIES = TableSpec(
    "raw_categories",
    (("category_id", LONG), ("category_name", STR), ("parent_category_id", LONG),
     ("level", INT), ("path", STR), ("created_at", TS)),
    text_widths={"category_name": 100, "path": 500},
    may_be_null=("parent_category_id",),
)

RAW_EMPLOYEES = TableSpec(
    "raw_employees",
    (("employee_id", LONG), ("email", STR), ("first_name", STR), ("last_name", STR),
     ("department_id", LONG), ("manager_id", LONG), ("job_title", STR), ("hire_date", DATE),
     ("salary", SALARY), ("is_active", BOOL), ("level", INT), ("created_at", TS)),
    text_widths={"email": 255, "first_name": 100, "last_name": 100, "job_title": 100},
    unique=("email",), may_be_null=("manager_id",),
)

RAW_DEPARTMENTS = TableSpec(
    "raw_departments",
    (("department_id", LONG), ("department_name", STR), ("division_id", LONG),
     ("created_at", TS)),
    text_widths={"department_name": 100},
)

RAW_DIVISIONS = TableSpec(
    "raw_divisions",
    (("division_id", LONG), ("division_name", STR), ("created_at", TS)),
    text_widths={"division_name": 100},
)

REDEMPTION_BATCH = TableSpec(
    "redemption_batch",
    REDEMPTION_VALUE_COLUMNS + (("received_at", TS), ("promo_channel", STR)),
    optional=frozenset({"promo_channel"}),
)

VOUCHER_CHANGES = TableSpec(
    "voucher_changes",
    (("voucher_id", LONG),) + VOUCHER_VALUE_COLUMNS + (("changed_at", TS),),
)

RAW_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (RAW_VOUCHERS, RAW_COURSES, RAW_STUDENTS, RAW_REDEMPTIONS, RAW_CATEGORIES,
                 RAW_EMPLOYEES, RAW_DEPARTMENTS, RAW_DIVISIONS)
}

# What a change of a course may alter, in the order that decides between changes of one time.
COURSE_VALUE_COLUMNS = tuple((c, t) for c, t in RAW_COURSES.columns
                             if c not in ("course_id", "created_at", "updated_at"))

COURSE_CHANGES = TableSpec(
    "course_changes",
    (("course_id", LONG),) + COURSE_VALUE_COLUMNS + (("changed_at", TS),),
    optional=RAW_COURSES.optional,
)

ALL_TABLES: dict[str, TableSpec] = dict(RAW_TABLES, **{
    REDEMPTION_BATCH.name: REDEMPTION_BATCH,
    VOUCHER_CHANGES.name: VOUCHER_CHANGES,
    COURSE_CHANGES.name: COURSE_CHANGES,
})

# Declared value domains of the enumerated columns.
VOUCHER_TYPES = ("SINGLE_USE", "MULTI_USE", "UNLIMITED")
DISCOUNT_TYPES = ("PERCENTAGE", "FIXED_AMOUNT", "FREE")
DIFFICULTY_LEVELS = ("BEGINNER", "INTERMEDIATE", "ADVANCED")

# Column defaults the source system applies when an insert omits a column.
# created_at takes the load time; the others are constants.
COLUMN_DEFAULTS = {
    "raw_vouchers": {"current_uses": 0, "is_active": True},
    "raw_courses": {"currency": "USD", "is_published": False},
    "raw_students": {"is_active": True},
    "raw_categories": {"level": 1, "path": "/"},
    "raw_employees": {"is_active": True, "level": 1},
}

"""Staging: declared schema, named error for a missing column, optional course ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.sources.scan import MissingColumnError, read_source, source_scan, table_path
from starmart.sources.schemas import RAW_COURSES, RAW_TABLES
from starmart.sources.staging import publish_view, stg_courses, stg_vouchers


def test_declared_schemas_read_every_raw_table(spark, odd_dir):
    for name, spec in RAW_TABLES.items():
        df = read_source(spark, odd_dir, name)
        assert [(f.name, f.dataType) for f in df.schema.fields] == list(spec.columns)


def test_missing_required_column_is_named(spark, sf_small):
    raw = spark.read.parquet(table_path(sf_small, "raw_vouchers")).drop("voucher_code")
    with pytest.raises(MissingColumnError, match="voucher_code"):
        stg_vouchers(raw)


def test_optional_course_ids_become_null(spark, sf_small):
    raw = (spark.read.parquet(table_path(sf_small, "raw_courses"))
           .drop("category_id", "subcategory_id", "instructor_id")
           .withColumn("extra", F.lit(1)))
    staged = stg_courses(raw)
    assert staged.columns == RAW_COURSES.column_names
    assert staged.filter("category_id IS NOT NULL OR instructor_id IS NOT NULL").count() == 0
    assert staged.count() == raw.count()


def test_view_is_published_without_storing(spark, sf_small):
    df = source_scan(spark, table_path(sf_small, "raw_vouchers"), "raw_vouchers")
    view = publish_view(df, "stg_vouchers_test")
    assert spark.table("stg_vouchers_test").count() == view.count() == df.count()
    assert "Scan parquet" in view._jdf.queryExecution().executedPlan().toString()

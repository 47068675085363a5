"""Physical plans: no Python in any job, no shuffle in dimensions, filters at the scan."""

from __future__ import annotations

import os
import re

import pytest

from starmart.plans.catalog import JOBS
from starmart.session import SHUFFLED_AT_ONCE

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["dim_voucher", "dim_course", "dim_student", "dim_date",
                                  "fact_voucher_redemption", "stg_voucher_redemptions"])
def test_marts_add_no_shuffle(spark, sf_small, name):
    assert "Exchange" not in _plan(JOBS[name](spark, sf_small))


def test_subtree_prefix_is_pushed_to_the_scan(spark, sf_small):
    plan = _plan(JOBS["courses_in_category_subtree"](spark, sf_small))
    assert "StringStartsWith(path,/1/)" in plan


def test_reports_read_only_needed_columns(spark, sf_small):
    plan = _plan(JOBS["voucher_utilization"](spark, sf_small))
    assert "ReadSchema: struct<redemption_id:bigint,voucher_id:bigint,discount_applied" in plan
    assert "created_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_calendar_is_broadcast(spark, sf_small):
    plan = _plan(JOBS["redemptions_by_weekday"](spark, sf_small))
    assert "BroadcastHashJoin" in plan


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_calendar_bounds_reach_the_scan(spark, sf_small):
    plan = _formatted(spark, JOBS["voucher_revenue_impact"](spark, sf_small))
    assert "GreaterThanOrEqual(redemption_date,2020-01-01)" in plan
    assert "LessThanOrEqual(redemption_date,2030-12-31)" in plan


def test_library_source_uses_no_python_row_code():
    import pathlib
    import re

    root = pathlib.Path(__file__).resolve().parent.parent / "starmart"
    banned = re.compile(r"\b(udf|pandas_udf|mapInPandas|applyInPandas|mapInArrow|"
                        r"localCheckpoint|foreachPartition)\b|\.rdd\b")
    offenders = [f"{p.name}:{i}" for p in root.rglob("*.py") if "llm" not in p.parts
                 for i, line in enumerate(p.read_text().splitlines(), 1) if banned.search(line)]
    assert offenders == []


@pytest.mark.parametrize("name", ["quality_report", "check_relationships"])
def test_redemptions_are_scanned_twice_at_most(spark, sf_small, name):
    plan = _formatted(spark, JOBS[name](spark, sf_small))
    scans = [part for part in plan.split("Location:")[1:] if "raw_voucher_redemptions.parquet" in part.split("\n")[0]]
    assert 1 <= len(scans) <= 2


def test_a_subtree_s_courses_are_chosen_before_copies_are_removed(spark, sf_small):
    plan = _plan(JOBS["category_subtree_revenue"](spark, sf_small))
    semi = max(i for i, line in enumerate(plan.split("\n")) if "LeftSemi" in line)
    assert any("redemption_id" in line and "hashpartitioning" in line for line in plan.split("\n")[:semi])


def test_the_cube_shuffles_no_copies_of_rows_for_its_subtotals(spark, sf_small):
    assert "Expand" not in _plan(JOBS["star_sales_cube"](spark, sf_small))


def test_stored_redemptions_are_dealt_out_by_student_once(spark, sf_small):
    plan = _plan(JOBS["star_student_voucher_usage"](spark, sf_small))
    assert not re.search(r"hashpartitioning\(student_key#\d+, voucher_key", plan)


@pytest.mark.parametrize("own, kept", [("64MB", SHUFFLED_AT_ONCE), ("1m", 1 << 20)])
def test_tasks_take_a_bounded_part_of_a_shuffle(spark, sf_small, own, kept):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, own)
    JOBS["student_voucher_usage"](spark, sf_small)
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name))
    spark.conf.set(name, before)
    assert size == kept


def test_shuffles_of_larger_tables_start_with_more_partitions(spark, sf_small, monkeypatch):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    monkeypatch.setattr("starmart.session.SHUFFLED_AT_ONCE", 1 << 10)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    plan = _plan(JOBS["student_voucher_usage"](spark, sf_small))
    files = sum(os.path.getsize(f"{sf_small}/{table}.parquet") for table in ("raw_voucher_redemptions", "raw_students"))
    spark.conf.set(size, before)
    spark.conf.unset(name)
    numbers = [int(n) for n in re.findall(r"hashpartitioning\(redemption_id#\d+L, (\d+)\)", plan)]
    assert numbers and min(numbers) * (1 << 10) >= 2 * files


def test_tasks_read_a_bounded_part_of_the_files(spark, sf_small):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "128MB")
    JOBS["student_voucher_usage"](spark, sf_small)
    size = spark.conf.get(name)
    spark.conf.set(name, before)
    assert size == str(32 << 20)

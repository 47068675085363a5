"""Comparing tables by fingerprints."""

from __future__ import annotations

from starmart.operators import differences


def test_a_value_that_moved_to_another_column_is_a_change(spark):
    schema = "part int, id long, a string, b string"
    stored, right = spark.createDataFrame([(1, 1, None, "x"), (1, 2, "y", "z")], schema), spark.createDataFrame([(1, 1, "x", None), (1, 2, "y", "z")], schema)
    marks = differences.compare_buckets(stored, right, "part", "id")
    found = differences.compare_rows(stored, right, marks, "part", "id").collect()
    assert [tuple(r) for r in found] == [(1, 2, 0, 1, 0)]

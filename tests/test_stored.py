"""Jobs over stored tables: summaries within their error, tested marts, SQL on marts, and repair of the fact."""

from __future__ import annotations

import random

import pytest
from starmart.plans import marts

REDEMPTIONS = "raw_voucher_redemptions"


def test_students_beyond_a_sketch_s_size(spark):
    """60,000 and 50,000 students, of whom 30,000 are the same."""
    from starmart.operators import sketches

    rows = spark.range(110_000).selectExpr("IF(id < 60000, id, id - 30000) AS student_id", "IF(id < 60000, DATE'2024-01-05', DATE'2024-02-05') AS redemption_date")
    r = sketches.returning_students(sketches.monthly_students(rows)).first()
    assert all(abs(x - y) <= 0.03 * 80_000 for x, y in ((r["students_a"], 60_000), (r["students_b"], 50_000), (r["returning"], 30_000)))

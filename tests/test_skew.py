"""Reports stay exact when one voucher, student and course each hold a third of the rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from starmart.operators import metrics
from starmart.operators.dimensions import dim_voucher_history
from starmart.operators.history import redemption_voucher_terms
from tests.helpers import money, table


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        hot = i % 3 == 0
        rows.append(dict(
            redemption_id=i, voucher_id=1 if hot else rnd.randint(2, 60),
            student_id=1 if i % 3 == 1 else rnd.randint(2, 400),
            course_id=1 if i % 3 == 2 else rnd.randint(2, 80),
            redemption_date=dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 400)),
            order_id=i // 2, order_total=money(100),
            discount_applied=None if i % 97 == 0 else money(rnd.randint(0, 50)),
            course_price_at_redemption=money(rnd.randint(0, 90)),
            created_at=dt.datetime(2024, 1, 1)))
    rows += rows[:40]  # repeated deliveries
    vouchers = [dict(voucher_id=v, voucher_code=f"V{v}", voucher_type="UNLIMITED" if v == 1 else "MULTI_USE",
                     discount_type="PERCENTAGE", discount_value=money(10),
                     max_uses=None if v == 1 else 20, current_uses=0,
                     valid_from=dt.date(2020, 1, 1), valid_until=dt.date(2030, 1, 1), is_active=True)
                for v in range(1, 61)]
    return (table(spark, "raw_voucher_redemptions", rows), table(spark, "raw_vouchers", vouchers),
            rows)


def test_hot_voucher_report_is_exact(spark):
    r, v, rows = _skewed(spark)
    distinct = {row["redemption_id"]: row for row in rows}.values()
    expect = defaultdict(lambda: [0, None])
    for row in distinct:
        e = expect[f"V{row['voucher_id']}"]
        e[0] += 1
        if row["discount_applied"] is not None:
            e[1] = (e[1] or Decimal(0)) + row["discount_applied"]
    got = {x["voucher_code"]: [x["total_redemptions"], x["total_discount"]]
           for x in metrics.voucher_utilization(r, v).collect()}
    assert got == {k: list(e) for k, e in expect.items()}
    assert got["V1"][0] == 1000


def test_hot_student_distinct_estimate_within_bound(spark):
    r, _, rows = _skewed(spark)
    exact = defaultdict(set)
    for row in {row["redemption_id"]: row for row in rows}.values():
        exact[row["voucher_id"]].add(row["student_id"])
    for x in metrics.approx_students_per_voucher(r).collect():
        truth = len(exact[x["voucher_id"]])
        assert abs(x["approx_students"] - truth) <= 0.15 * truth


def test_hot_key_is_combined_before_its_shuffle(spark):
    r, v, _ = _skewed(spark)
    plan = metrics.voucher_utilization(r, v)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan
    plan = metrics.course_popularity(r, v, r.select("course_id").distinct()
                                     .selectExpr("course_id", "'c' AS course_name"))
    ranks = {(x["course_id"], x["popularity_rank"]) for x in plan.collect()
             if x["voucher_type"] == "UNLIMITED"}
    assert min(rank for _, rank in ranks) == 1


def test_hot_voucher_meets_the_terms_of_each_day(spark):
    """A voucher with a third of all redemptions changes often; each redemption meets the version of its day."""
    r, v, rows = _skewed(spark)
    rnd = random.Random(11)
    times = [dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=12 * rnd.randint(0, 900)) for _ in range(300)]
    changes = [dict(voucher_id=rnd.choice([1, 1, 2, 99]), voucher_code="C", voucher_type="MULTI_USE", discount_type="FREE", discount_value=money(i), current_uses=0,
                    valid_from=dt.date(2024, 3, 1), valid_until=dt.date(2024, 9, 1), is_active=i % 2 == 0, changed_at=t) for i, t in enumerate(sorted(set(times)))]
    found = redemption_voucher_terms(r, dim_voucher_history(v, table(spark, "voucher_changes", changes))).collect()
    assert len(found) == len({row["redemption_id"] for row in rows})
    for row in found:
        day = dt.datetime.combine(row["redemption_date"], dt.time(), dt.timezone.utc)
        before = [c for c in changes if c["voucher_id"] == row["voucher_id"] and c["changed_at"] <= day]
        if before:
            last = before[-1]
            valid = last["valid_from"] <= row["redemption_date"] <= last["valid_until"]
            assert (row["discount_value"], row["was_active"], row["was_valid"]) == (last["discount_value"], last["is_active"], valid)
            assert row["version"] == len(before) + (row["voucher_id"] != 99)
        else:
            assert (row["version"], row["discount_type"], row["was_valid"]) == (1, "PERCENTAGE", True)

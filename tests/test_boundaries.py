"""Branch-by-branch checks of keys, voucher states, discount measures and the calendar."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.operators.dimensions import dim_date, dim_voucher
from starmart.operators.facts import fact_voucher_redemption
from tests.helpers import money, table

AS_OF = dt.date(2026, 12, 15)


def test_surrogate_keys_match_known_digests(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, 4, dt.date(2024, 2, 29), dt.date(2020, 1, 1), None)],
        "a long, b long, c long, d long, day date, first date, missing long")
    row = df.select(
        surrogate_key("a").alias("one"),
        surrogate_key("first").alias("day"),
        surrogate_key("a", "b", "c", "d", "day").alias("five"),
        surrogate_key("missing").alias("null")).first()
    assert row["one"] == "c4ca4238a0b923820dcc509a6f75849b"
    assert row["day"] == "282024851e84a72d853099b1172e80ac"
    assert row["five"] == "265562c1ce21dfebc50c6d94e2322bfc"
    assert row["null"] == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def _voucher(i, **kw):
    base = dict(voucher_id=i, voucher_code=f"V{i}", voucher_type="MULTI_USE",
                discount_type="PERCENTAGE", discount_value=money(10), max_uses=10,
                current_uses=0, valid_from=dt.date(2026, 1, 1), valid_until=dt.date(2027, 1, 1),
                is_active=True)
    base.update(kw)
    return base


def test_voucher_status_availability_and_remaining_uses(spark):
    rows = [
        _voucher(1, valid_until=AS_OF),
        _voucher(2, valid_until=AS_OF - dt.timedelta(days=1)),
        _voucher(3, valid_from=AS_OF + dt.timedelta(days=5)),
        _voucher(4, is_active=False, valid_until=dt.date(2025, 1, 1)),
        _voucher(5, max_uses=None),
        _voucher(6, max_uses=5, current_uses=4),
        _voucher(7, max_uses=5, current_uses=5),
        _voucher(8, max_uses=5, current_uses=6),
        _voucher(9, valid_from=dt.date(2026, 3, 3), valid_until=dt.date(2026, 3, 3)),
    ]
    out = {r["voucher_id"]: r for r in dim_voucher(table(spark, "raw_vouchers", rows), AS_OF).collect()}
    assert (out[1]["voucher_status"], out[1]["days_until_expiry"]) == ("Active", 0)
    assert (out[2]["voucher_status"], out[2]["days_until_expiry"]) == ("Expired", -1)
    assert out[3]["voucher_status"] == "Active"
    assert out[4]["voucher_status"] == "Inactive"
    assert (out[5]["availability_status"], out[5]["remaining_uses"]) == ("Unlimited", None)
    assert (out[6]["availability_status"], out[6]["remaining_uses"]) == ("Available", 1)
    assert (out[7]["availability_status"], out[7]["remaining_uses"]) == ("Fully Redeemed", 0)
    assert (out[8]["availability_status"], out[8]["remaining_uses"]) == ("Fully Redeemed", -1)
    assert out[9]["validity_days"] == 0


def test_discount_measures_for_every_branch(spark):
    cases = [  # price, discount -> net, discounted, percentage, label
        (80, 0, 80, False, "0.00", "No Discount"),
        (80, 80, 0, True, "100.00", "Free"),
        (80, 0.10, 79.90, True, "0.13", "0.13"),
        (80, 100, -20, True, "125.00", "125.00"),
        (0, 0, 0, False, "0.00", "No Discount"),
        (0, 5, -5, True, "0.00", "0.00"),
        (80, None, None, False, None, None),
    ]
    rows = [dict(redemption_id=i, voucher_id=1, student_id=1, course_id=1,
                 redemption_date=dt.date(2024, 2, 29), order_id=i, order_total=money(100),
                 discount_applied=money(d), course_price_at_redemption=money(p))
            for i, (p, d, *_rest) in enumerate(cases)]
    out = {r["redemption_id"]: r for r in
           fact_voucher_redemption(table(spark, "raw_voucher_redemptions", rows)).collect()}
    for i, (_p, _d, net, flag, pct, label) in enumerate(cases):
        r = out[i]
        assert r["net_course_price"] == money(net)
        assert r["was_discounted"] is flag
        assert r["discount_percentage"] == (None if pct is None else Decimal(pct))
        assert r["discount_label"] == label
        assert (r["redemption_year"], r["redemption_month"], r["redemption_quarter"],
                r["redemption_day_of_week"]) == (2024, 2, 1, 5)


def test_fact_keeps_repeated_rows_and_needs_no_shuffle(spark):
    row = dict(redemption_id=1, voucher_id=1, student_id=1, course_id=1,
               redemption_date=dt.date(2024, 1, 1), order_id=1, order_total=money(1),
               discount_applied=money(0), course_price_at_redemption=money(1))
    fact = fact_voucher_redemption(table(spark, "raw_voucher_redemptions", [row, row]))
    assert fact.count() == 2
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan


def test_calendar_days_weekends_and_sunday_weeks(spark):
    cal = dim_date(spark, AS_OF)
    assert cal.count() == 4018
    assert cal.filter("is_weekend").count() == 1148
    expect = {  # date: (day_of_week, week_of_year)
        dt.date(2020, 1, 1): (4, 0), dt.date(2020, 2, 29): (7, 8), dt.date(2021, 1, 1): (6, 0),
        dt.date(2023, 1, 1): (1, 1), dt.date(2023, 12, 31): (1, 53), dt.date(2030, 12, 31): (3, 52),
    }
    got = {r["full_date"]: (r["day_of_week"], r["week_of_year"]) for r in
           cal.filter(F.col("full_date").isin(list(expect))).collect()}
    assert got == expect
    first = cal.filter(F.col("full_date") == dt.date(2020, 1, 1)).first()
    assert (first["day_name"], first["month_name"], first["year_month"], first["year_quarter"],
            first["fiscal_quarter"], first["fiscal_half"]) == (
        "Wednesday", "January", "2020-01", "2020-Q1", "Q1", "H1")
    today = cal.filter("is_today").first()
    assert today["full_date"] == AS_OF and today["is_past"]
    assert cal.filter("is_tomorrow").first()["full_date"] == AS_OF + dt.timedelta(days=1)
    assert cal.filter("is_yesterday").first()["full_date"] == AS_OF - dt.timedelta(days=1)

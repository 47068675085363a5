"""Scalar rules against plain Python: percentages, keys and calendar weeks."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.functions.keys import NULL_MARKER, surrogate_key
from starmart.operators.dimensions import dim_date
from starmart.operators.facts import fact_voucher_redemption
from tests.helpers import table

cents = st.integers(min_value=0, max_value=99_999_999)


def expected_pct(price: Decimal, discount: Decimal | None) -> Decimal | None:
    if discount is not None and discount == 0:
        return Decimal("0.00")
    if discount is not None and discount == price:
        return Decimal("100.00")
    if price > 0:
        if discount is None:
            return None
        return (discount * 100 / price).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return Decimal("0.00")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(cents, st.one_of(st.none(), cents)), min_size=1, max_size=200))
def test_discount_percentage_rounds_half_up(spark, pairs):
    rows = [dict(redemption_id=i, voucher_id=1, student_id=1, course_id=1,
                 redemption_date=dt.date(2024, 1, 1), order_id=i, order_total=Decimal("1.00"),
                 course_price_at_redemption=Decimal(p) / 100,
                 discount_applied=None if d is None else Decimal(d) / 100)
            for i, (p, d) in enumerate(pairs)]
    got = {r["redemption_id"]: r["discount_percentage"] for r in
           fact_voucher_redemption(table(spark, "raw_voucher_redemptions", rows)).collect()}
    for i, (p, d) in enumerate(pairs):
        price = Decimal(p) / 100
        discount = None if d is None else Decimal(d) / 100
        assert got[i] == expected_pct(price, discount), (price, discount)


def python_key(*values) -> str:
    text = "-".join(NULL_MARKER if v is None else str(v) for v in values)
    return hashlib.md5(text.encode("utf-8")).hexdigest()


ids = st.one_of(st.none(), st.integers(min_value=-(2 ** 62), max_value=2 ** 62))
days = st.one_of(st.none(), st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2999, 12, 31)))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(ids, ids, days), min_size=1, max_size=100))
def test_surrogate_keys_equal_python_md5(spark, rows):
    df = spark.createDataFrame(rows, "a long, b long, d date")
    got = df.select(surrogate_key("a", "b", "d").alias("k"), surrogate_key("d").alias("kd")).collect()
    for (a, b, d), r in zip(rows, got):
        iso = None if d is None else d.isoformat()
        assert r["k"] == python_key(a, b, iso)
        assert r["kd"] == python_key(iso)


def test_every_calendar_day_matches_python(spark):
    for r in dim_date(spark, dt.date(2026, 12, 15)).collect():
        d = r["full_date"]
        assert r["week_of_year"] == int(d.strftime("%U"))
        assert r["day_of_week"] == d.isoweekday() % 7 + 1
        assert r["day_name"] == d.strftime("%A") and r["month_name"] == d.strftime("%B")
        assert r["day_of_year"] == d.timetuple().tm_yday
        assert r["is_weekend"] == (d.weekday() >= 5)
        assert r["date_key"] == python_key(d.isoformat())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=10 ** 9),
                          st.integers(min_value=0, max_value=10 ** 9)), min_size=1, max_size=200))
def test_ratio_helpers_round_half_up(spark, pairs):
    from pyspark.sql import functions as F

    from starmart.functions.ratios import count_pct, money_pct

    df = spark.createDataFrame(pairs, "n long, d long").withColumn(
        "nm", (F.col("n").cast("decimal(20,0)") / 100).cast("decimal(20,2)")).withColumn(
        "dm", (F.col("d").cast("decimal(20,0)") / 100).cast("decimal(20,2)"))
    got = df.select("n", "d", count_pct("n", "d").alias("c"), money_pct("nm", "dm").alias("m")).collect()
    for r in got:
        if r["d"] == 0:
            assert r["c"] is None and r["m"] is None
            continue
        want = (Decimal(r["n"]) * 100 / Decimal(r["d"])).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r["c"] == want and r["m"] == want

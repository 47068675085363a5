"""Reports over a few invented rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.operators import metrics, quality
from starmart.operators.dimensions import dim_date, dim_voucher_history
from tests.helpers import T0, money, table

D = dt.date


@pytest.fixture(scope="module")
def shop(spark):
    vouchers = [dict(voucher_id=1, voucher_code="A", voucher_type="MULTI_USE", discount_type="PERCENTAGE", discount_value=money(25), max_uses=4, current_uses=1, is_active=True,
                     valid_from=D(2026, 1, 1), valid_until=D(2026, 12, 20)),
                dict(voucher_id=2, voucher_code="B", voucher_type="UNLIMITED", discount_type="FREE", discount_value=money(100), current_uses=9, is_active=False,
                     valid_from=D(2026, 1, 1), valid_until=D(2026, 1, 2)),
                dict(voucher_id=3, voucher_code="C", voucher_type="MULTI_USE", discount_type="FIXED_AMOUNT", discount_value=money(30), max_uses=3, current_uses=0, is_active=True,
                     valid_from=D(2026, 1, 1), valid_until=D(2026, 12, 1))]
    courses = [dict(course_id=1, course_name="X", category="K"), dict(course_id=2, course_name="Y", category="K"), dict(course_id=3, course_name="Z", category="L")]
    students = [dict(student_id=1, first_name="Jo", last_name="Doe", country="FR", registration_date=D(2026, 1, 5)),
                dict(student_id=2, first_name="Al", last_name="Roe", registration_date=D(2026, 1, 20)),
                dict(student_id=3, first_name="Bo", last_name="Poe", country="FR", registration_date=D(2026, 2, 1))]

    def row(i, voucher, student, course, day, order, total, discount, price, late=0):
        return dict(redemption_id=i, voucher_id=voucher, student_id=student, course_id=course, redemption_date=day, order_id=order, order_total=money(total),
                    discount_applied=money(discount), course_price_at_redemption=money(price), created_at=dt.datetime(day.year, day.month, day.day) + dt.timedelta(days=late))

    redemptions = [row(1, 1, 1, 1, D(2026, 1, 10), 1, 30, 10, 40), row(1, 1, 1, 1, D(2026, 1, 10), 1, 30, 10, 40), row(2, 1, 1, 2, D(2026, 1, 10), 1, 30, 0, 0),
                   row(3, 2, 2, 1, D(2026, 3, 1), 2, 5, 40, 40), row(4, 3, 1, 2, D(2026, 3, 31), 3, 0, 30, 20, 2), row(5, 9, 9, 9, D(2026, 3, 31), 4, 8, None, 8)]
    return {name: table(spark, f"raw_{name}", rows) for name, rows in
            (("vouchers", vouchers), ("courses", courses), ("students", students), ("voucher_redemptions", redemptions))}


def rows(df) -> list[tuple]:
    return sorted((tuple(float(v) if hasattr(v, "as_tuple") else v for v in r) for r in df.collect()), key=repr)


def test_vouchers_courses_and_students(shop):
    r = shop["voucher_redemptions"]
    assert rows(metrics.voucher_utilization_rate(r, shop["vouchers"])) == [(1, "A", 4, 2, 50.0), (2, "B", None, 1, None), (3, "C", 3, 1, 33.33)]
    assert rows(metrics.discount_effectiveness(r, shop["courses"])) == [("K", 2, 2, 100.0), ("L", 1, 0, 0.0)]
    assert rows(metrics.course_revenue_impact(r, shop["courses"])) == [("X", "K", 2, 80.0, 50.0), ("Y", "K", 2, 20.0, 30.0)]
    assert rows(metrics.student_voucher_usage(r, shop["students"])) == [("Al Roe", None, 1, 40.0), ("Jo Doe", "FR", 2, 40.0)]
    assert rows(metrics.course_popularity(r, shop["vouchers"], shop["courses"])) == [
        ("MULTI_USE", 1, "X", 1, 2), ("MULTI_USE", 2, "Y", 2, 1), ("UNLIMITED", 1, "X", 1, 1)]
    assert rows(metrics.student_acquisition(r, shop["students"])) == [(2026, 1, 2, 1, 50.0), (2026, 2, 1, 0, 0.0)]


def test_months_weekdays_and_expiry(spark, shop):
    r, calendar = shop["voucher_redemptions"], dim_date(spark, D(2026, 12, 15))
    assert rows(metrics.voucher_revenue_impact(r, calendar))[0][:5] == ("2026-01", 2, 40.0, 10.0, 30.0)
    assert rows(metrics.redemptions_by_weekday(r, calendar)) == [(1, "Sunday", 1, 40.0, 40.0), (3, "Tuesday", 2, 28.0, 30.0), (7, "Saturday", 2, 40.0, 10.0)]
    assert rows(metrics.monthly_revenue_by_country(r, shop["students"])) == [("2026-01", "FR", 2, 40.0, 10.0), ("2026-03", "FR", 1, 20.0, 30.0), ("2026-03", None, 1, 40.0, 40.0)]
    assert rows(metrics.voucher_expiry(shop["vouchers"], D(2026, 12, 15))) == [("Active", "0-7", 1, 3), ("Expired", "below 0", 1, 3), ("Inactive", "below 0", 1, None)]
    assert rows(metrics.month_close_restatement(r)) == [("2026-01", 2, 30.0, 0, 0.0, 30.0, 0.0), ("2026-03", 2, 0.0, 1, -10.0, -10.0, None)]


def test_orders(shop):
    r = shop["voucher_redemptions"]
    # Order 3 gives a discount above the price, which counts as a free line; order 2 has a fee of 5.
    assert rows(metrics.order_total_reconciliation(r)) == [(2, 1, 1, 5.0, 0.0, 5.0, 1)]
    assert rows(metrics.courses_bought_together(r)) == [(1, 2, 1, 2, 2, 1.0)]


def test_snapshot_runs_through_quiet_months(shop):
    got = rows(metrics.voucher_monthly_snapshot(shop["voucher_redemptions"], shop["vouchers"], D(2026, 4, 15)))
    assert [g for g in got if g[0] == 1] == [(1, "2026-01", 2, 2, 10.0, 2), (1, "2026-02", 0, 2, 10.0, 2), (1, "2026-03", 0, 2, 10.0, 2), (1, "2026-04", 0, 2, 10.0, 2)]
    assert [g for g in got if g[0] != 1] == [(2, "2026-03", 1, 1, 40.0, None), (2, "2026-04", 0, 1, 40.0, None), (3, "2026-03", 1, 1, 30.0, 2), (3, "2026-04", 0, 1, 30.0, 2)]


def test_discounts_against_the_terms(shop):
    # A quarter of 40 is 10 and FREE takes all; 30 off a course of 20 should have been 20.
    assert rows(quality.discount_recompute_mismatch(shop["voucher_redemptions"], shop["vouchers"])) == [(4, 3, "FIXED_AMOUNT", 30.0, 20.0, 30.0, 20.0, 10.0)]


def test_voucher_versions(spark):
    old = table(spark, "raw_vouchers", [dict(voucher_id=1, voucher_code="A", max_uses=1)])
    times = [T0 + dt.timedelta(days=i) for i in range(4)]
    changes = [(1, "A", 1, times[0]), (1, "B", None, times[1]), (1, "B", None, times[1]), (1, "A", None, times[1]), (1, "A", 1, times[2]), (2, "N", 5, times[3])]
    new = table(spark, "voucher_changes", [dict(voucher_id=i, voucher_code=c, max_uses=m, changed_at=t) for i, c, m, t in changes])
    got = dim_voucher_history(old, new).orderBy("voucher_id", "version")
    naive = [t.replace(tzinfo=None) for t in times]
    assert [(r["voucher_id"], r["version"], r["voucher_code"], r["max_uses"], r["effective_from"], r["effective_to"], r["is_current"]) for r in got.collect()] == [
        (1, 1, "A", 1, None, naive[1], False), (1, 2, "B", None, naive[1], naive[2], False), (1, 3, "A", 1, naive[2], None, True), (2, 1, "N", 5, naive[3], None, True)]

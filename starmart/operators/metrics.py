"""Reports over redemptions, vouchers, courses, students and the calendar.

The redemption table is the large, skewed one (one uncapped voucher may hold a large
share of all rows). Every report therefore aggregates redemptions to the grain of the
dimension it needs *before* joining: partial aggregation combines rows inside each scan
task, so a hot voucher, course or student becomes one partial row per task instead of a
hot join key. Dimensions are joined afterwards, on at most one row per member, and
Spark chooses broadcast or shuffle joins from their measured size.

Repeated deliveries of a redemption count once (``distinct_redemptions``) wherever a
report counts or sums rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import year_month
from starmart.functions.ratios import count_pct, money_pct
from starmart.operators.dimensions import dim_voucher, full_name
from starmart.operators.facts import distinct_redemptions
from starmart.operators.hierarchy import category_levels, course_node

MONEY_SUM = "decimal(20,2)"


def _money_sum(col: str) -> F.Column:
    """Sum of a decimal(10,2) column; null when every value is null."""
    return F.sum(col)


def _resum(col: str) -> F.Column:
    """Sum of partial sums, typed back to decimal(20,2)."""
    return F.sum(col).cast(MONEY_SUM)


def _per(redemptions: DataFrame, keys: list, dedupe: bool = True) -> DataFrame:
    """Count, gross price and discount per key, over distinct redemptions."""
    r = distinct_redemptions(redemptions) if dedupe else redemptions
    return r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("redemptions"),
        _money_sum("course_price_at_redemption").alias("gross_revenue"),
        _money_sum("discount_applied").alias("total_discount"))


def voucher_utilization(redemptions: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Redemptions and total discount per voucher code, type and discount type."""
    per_voucher = _per(redemptions, ["voucher_id"])
    v = vouchers.select("voucher_id", "voucher_code", "voucher_type", "discount_type")
    return (per_voucher.join(v, "voucher_id", "inner")
            .groupBy("voucher_code", "voucher_type", "discount_type")
            .agg(F.sum("redemptions").alias("total_redemptions"),
                 _resum("total_discount").alias("total_discount")))


def course_revenue_impact(redemptions: DataFrame, courses: DataFrame) -> DataFrame:
    """Purchases, gross revenue and discounts per course name and category."""
    per_course = _per(redemptions, ["course_id"])
    c = courses.select("course_id", "course_name", "category")
    return (per_course.join(c, "course_id", "inner")
            .groupBy("course_name", "category")
            .agg(F.sum("redemptions").alias("voucher_purchases"),
                 _resum("gross_revenue").alias("gross_revenue"),
                 _resum("total_discount").alias("total_discounts")))


def student_voucher_usage(redemptions: DataFrame, students: DataFrame) -> DataFrame:
    """Distinct vouchers used and total savings per student full name and country.

    Redemptions are first reduced to one row per (student, voucher) pair, which is both
    what the distinct count needs and much smaller than the redemptions.
    """
    pairs = (distinct_redemptions(redemptions)
             .groupBy("student_id", "voucher_id")
             .agg(_money_sum("discount_applied").alias("savings")))
    s = students.select("student_id", full_name("first_name", "last_name").alias("full_name"),
                        "country")
    return (pairs.join(s, "student_id", "inner")
            .groupBy("full_name", "country")
            .agg(F.count_distinct("voucher_id").alias("vouchers_used"),
                 _resum("savings").alias("total_savings")))


def voucher_utilization_rate(redemptions: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Every voucher, used or not, with redemptions as a percentage of its use cap."""
    per_voucher = distinct_redemptions(redemptions).groupBy("voucher_id").agg(
        F.count(F.lit(1)).alias("_n"))
    v = vouchers.select("voucher_id", "voucher_code", "max_uses")
    j = v.join(per_voucher, "voucher_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return j.select("voucher_id", "voucher_code", "max_uses", n.alias("redemptions"),
                    count_pct(n, F.col("max_uses")).alias("utilization_pct"))


def discount_effectiveness(redemptions: DataFrame, courses: DataFrame) -> DataFrame:
    """Per category: share of its courses with at least one discounted redemption.

    Whether a course was discounted is an existence question, so repeated deliveries
    need no de-duplication: the discounted course ids are reduced to a distinct set.
    """
    discounted = (redemptions.filter(F.col("discount_applied") > 0)
                  .select("course_id").distinct().withColumn("_hit", F.lit(True)))
    c = courses.select("course_id", "category")
    return (c.join(discounted, "course_id", "left")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("total_courses"),
                 F.count("_hit").alias("discounted_courses"))
            .select("category", "total_courses", "discounted_courses",
                    count_pct("discounted_courses", "total_courses")
                    .alias("pct_courses_discounted")))


def course_popularity(redemptions: DataFrame, vouchers: DataFrame,
                      courses: DataFrame) -> DataFrame:
    """Redemptions per voucher type and course, with a dense popularity rank per type.

    The rank is computed over the distinct redemption counts of each type, not over all
    its courses: a count's dense rank is its position among the type's distinct counts.
    Distinct counts are few (they sum to at most the number of redemptions), so no task
    ever holds all courses of a voucher type; the ranks are joined back by count.
    """
    per_pair = distinct_redemptions(redemptions).groupBy("voucher_id", "course_id").agg(
        F.count(F.lit(1)).alias("_n"))
    v = vouchers.select("voucher_id", "voucher_type")
    c = courses.select("course_id", "course_name")
    counted = (per_pair.join(v, "voucher_id", "inner").join(c, "course_id", "inner")
               .groupBy("voucher_type", "course_id", "course_name")
               .agg(F.sum("_n").alias("redemptions")))
    distinct_counts = counted.select("voucher_type", "redemptions").distinct()
    ranks = distinct_counts.withColumn(
        "popularity_rank",
        F.dense_rank().over(Window.partitionBy("voucher_type")
                            .orderBy(F.col("redemptions").desc())))
    return counted.join(ranks, ["voucher_type", "redemptions"], "inner").select(
        "voucher_type", "course_id", "course_name", "redemptions",
        F.col("popularity_rank").cast("int").alias("popularity_rank"))


def student_acquisition(redemptions: DataFrame, students: DataFrame,
                        days: int = 30) -> DataFrame:
    """Per registration month: students, those whose first redemption came within ``days``.

    The first redemption is a minimum, which repeated deliveries cannot change, so no
    de-duplication is needed.
    """
    first = redemptions.groupBy("student_id").agg(
        F.min("redemption_date").alias("_first"))
    s = students.select("student_id", "registration_date")
    gap = F.datediff(F.col("_first"), F.col("registration_date"))
    acquired = F.coalesce((gap >= 0) & (gap <= days), F.lit(False))
    return (s.join(first, "student_id", "left")
            .groupBy(F.year("registration_date").alias("registration_year"),
                     F.month("registration_date").alias("registration_month"))
            .agg(F.count(F.lit(1)).alias("students"),
                 F.count_if(acquired).alias("acquired_students"))
            .select("registration_year", "registration_month", "students",
                    "acquired_students",
                    count_pct("acquired_students", "students").alias("acquisition_pct")))


def expiry_band(days: F.Column) -> F.Column:
    """Band of days to expiry: below 0, 0-7, 8-30, 31-90, above 90."""
    return (F.when(days < 0, F.lit("below 0"))
            .when(days <= 7, F.lit("0-7"))
            .when(days <= 30, F.lit("8-30"))
            .when(days <= 90, F.lit("31-90"))
            .otherwise(F.lit("above 90")))


def voucher_expiry(vouchers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Vouchers and summed remaining uses per status and days-to-expiry band."""
    d = dim_voucher(vouchers, as_of)
    return (d.groupBy("voucher_status",
                      expiry_band(F.col("days_until_expiry")).alias("expiry_band"))
            .agg(F.count(F.lit(1)).alias("vouchers"),
                 F.sum(F.col("remaining_uses").cast("long")).alias("remaining_uses")))


def daily_totals(redemptions: DataFrame, first_day: dt.date | None = None,
                 last_day: dt.date | None = None) -> DataFrame:
    """Distinct redemptions summed per redemption date (the calendar's grain).

    ``first_day`` and ``last_day`` bound the dates kept; as a plain range filter they
    reach the Parquet scan, which skips row groups outside the calendar.
    """
    if first_day is not None:
        redemptions = redemptions.filter(F.col("redemption_date") >= F.lit(first_day))
    if last_day is not None:
        redemptions = redemptions.filter(F.col("redemption_date") <= F.lit(last_day))
    r = distinct_redemptions(redemptions)
    net = F.col("course_price_at_redemption") - F.col("discount_applied")
    return r.groupBy("redemption_date").agg(
        F.count(F.lit(1)).alias("redemptions"),
        _money_sum("course_price_at_redemption").alias("gross_revenue"),
        _money_sum("discount_applied").alias("total_discount"),
        F.sum(net).alias("net_revenue"))


def _through_calendar(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join day totals to the calendar; the calendar has a fixed size, so it is broadcast."""
    return daily.join(F.broadcast(calendar), daily["redemption_date"] == calendar["full_date"],
                      "inner")


def voucher_revenue_impact(redemptions: DataFrame, calendar: DataFrame,
                           bounds: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Per calendar month: redemptions, gross, discount, net and discount share of gross.

    ``bounds`` (the calendar's first and last day, when known) is pushed to the scan.
    """
    daily = daily_totals(redemptions, *(bounds or (None, None)))
    j = _through_calendar(daily, calendar.select("full_date", "year_month"))
    agg = j.groupBy("year_month").agg(
        F.sum("redemptions").alias("redemptions"),
        _resum("gross_revenue").alias("gross_revenue"),
        _resum("total_discount").alias("total_discount"),
        F.sum("net_revenue").cast("decimal(21,2)").alias("net_revenue"))
    return agg.select("year_month", "redemptions", "gross_revenue", "total_discount",
                      "net_revenue",
                      money_pct("total_discount", "gross_revenue").alias("discount_pct"))


def redemptions_by_weekday(redemptions: DataFrame, calendar: DataFrame,
                           bounds: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Redemptions, gross revenue and discounts per day of the week.

    ``bounds`` (the calendar's first and last day, when known) is pushed to the scan.
    """
    daily = daily_totals(redemptions, *(bounds or (None, None)))
    j = _through_calendar(daily, calendar.select("full_date", "day_of_week", "day_name"))
    return j.groupBy("day_of_week", "day_name").agg(
        F.sum("redemptions").alias("redemptions"),
        _resum("gross_revenue").alias("gross_revenue"),
        _resum("total_discount").alias("total_discount"))


def monthly_revenue_by_country(redemptions: DataFrame, students: DataFrame) -> DataFrame:
    """Redemptions, gross revenue and discounts per calendar month and student country."""
    per = _per(redemptions, ["student_id", year_month("redemption_date").alias("year_month")])
    s = students.select("student_id", "country")
    return (per.join(s, "student_id", "inner")
            .groupBy("year_month", "country")
            .agg(F.sum("redemptions").alias("redemptions"),
                 _resum("gross_revenue").alias("gross_revenue"),
                 _resum("total_discount").alias("total_discount")))


def revenue_by_category_level(redemptions: DataFrame, courses: DataFrame,
                              categories: DataFrame,
                              levels: DataFrame | None = None) -> DataFrame:
    """Redemptions, gross revenue and discounts by the first two category levels."""
    lv = levels if levels is not None else category_levels(categories, 2)
    lv = lv.select(F.col("category_id").alias("_node"), "category_l1", "category_l2")
    per_course = _per(redemptions, ["course_id"])
    c = courses.select("course_id", course_node(courses).alias("_cnode"))
    j = (per_course.join(c, "course_id", "inner")
         .join(lv, F.col("_cnode") == F.col("_node"), "left"))
    return j.groupBy("category_l1", "category_l2").agg(
        F.sum("redemptions").alias("redemptions"),
        _resum("gross_revenue").alias("gross_revenue"),
        _resum("total_discount").alias("total_discount"))


def category_subtree_revenue(redemptions: DataFrame, subtree_courses: DataFrame) -> DataFrame:
    """Monthly redemptions and revenue of the given subtree's courses.

    Copies of a redemption share its course, so other courses' rows are left out before the
    shuffle that removes copies.
    """
    chosen = redemptions.join(subtree_courses.select("course_id"), "course_id", "left_semi")
    per = _per(chosen, [year_month("redemption_date").alias("year_month")])
    return per.select("year_month", "redemptions",
                      *[F.col(c).cast(MONEY_SUM).alias(c) for c in ("gross_revenue", "total_discount")])


def approx_students_per_voucher(redemptions: DataFrame) -> DataFrame:
    """Per voucher: exact redemption count and an estimate of distinct students.

    The HLL sketch (2^12 registers, exact for small counts) merges map-side, so the hot voucher
    never gathers its students in one task. Its typical error is below 2%. The estimate is clamped
    to [1, redemptions], which only tightens it.
    """
    per = distinct_redemptions(redemptions).groupBy("voucher_id").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("student_id", 12)).alias("_est"))
    est = F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("redemptions"))
    return per.select("voucher_id", "redemptions", est.cast("long").alias("approx_students"))


def voucher_cap_overrun(redemptions: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Capped vouchers redeemed, or counted as used, beyond their cap.

    Redemptions are counted per voucher first (map-side combined, so the hot voucher is
    one partial row per task) and then joined to the capped vouchers.
    """
    per_voucher = distinct_redemptions(redemptions).groupBy("voucher_id").agg(
        F.count(F.lit(1)).alias("_n"))
    v = vouchers.filter(F.col("max_uses").isNotNull()).select(
        "voucher_id", "voucher_code", "voucher_type", "max_uses", "current_uses")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    j = v.join(per_voucher, "voucher_id", "left").select(
        "voucher_id", "voucher_code", "voucher_type", "max_uses", "current_uses",
        n.alias("redemptions"),
        (n - F.col("max_uses")).alias("redemption_overrun"),
        (F.col("current_uses") - F.col("max_uses")).alias("uses_overrun"))
    return j.filter((F.col("redemption_overrun") > 0) | (F.col("uses_overrun") > 0))


def order_total_reconciliation(redemptions: DataFrame) -> DataFrame:
    """Orders whose stored total disagrees across lines or with the lines' net prices.

    ``order_total`` is repeated on every line of an order; it should be one value and
    equal the sum of the lines' prices less discounts. A missing discount counts as 0, and so
    does a line whose discount exceeds its price. ``orders_with_difference`` tells errors
    from fees: a fee shows as one difference shared by many orders. Orders have a handful of
    lines, so the per-order aggregate is evenly spread.
    """
    net = F.greatest(F.col("course_price_at_redemption")
                     - F.coalesce(F.col("discount_applied"), F.lit(0)), F.lit(0))
    per_order = distinct_redemptions(redemptions).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_total").alias("order_totals"),
        F.max("order_total").alias("order_total"),
        F.sum(net).cast("decimal(21,2)").alias("line_net_total"))
    diff = (F.col("order_total") - F.col("line_net_total")).cast("decimal(22,2)")
    found = (per_order.withColumn("difference", diff)
             .filter((F.col("order_totals") > 1) | (F.col("difference") != 0)))
    shared = found.groupBy("difference").agg(F.count(F.lit(1)).alias("orders_with_difference"))
    return found.join(shared, "difference").select(*found.columns, "orders_with_difference")


def month_close_restatement(redemptions: DataFrame) -> DataFrame:
    """Net revenue per month as known at its end, and what late redemptions added.

    A redemption is late if it was created (UTC) after the month of its date.
    """
    start = F.trunc("redemption_date", "month")
    late = F.coalesce(F.col("created_at") >= F.add_months(start, 1).cast("timestamp"), F.lit(False))
    net = F.col("course_price_at_redemption") - F.col("discount_applied")

    def total(rows) -> F.Column:
        return F.coalesce(F.sum(F.when(rows, net)), F.lit(0)).cast("decimal(21,2)")

    per = distinct_redemptions(redemptions).groupBy(
        year_month("redemption_date").alias("year_month")).agg(
        F.count_if(~late).alias("closed_redemptions"), total(~late).alias("closed_net_revenue"),
        F.count_if(late).alias("late_redemptions"), total(late).alias("late_net_revenue"))
    closed, added = F.col("closed_net_revenue"), F.col("late_net_revenue")
    return per.select("*", (closed + added).cast("decimal(21,2)").alias("final_net_revenue"),
                      money_pct(added, closed).cast("decimal(21,2)").alias("restatement_pct"))


def courses_bought_together(redemptions: DataFrame) -> DataFrame:
    """Pairs of courses found in one order, with how much more often than chance (lift).

    An order has a handful of lines, so its pairs are few; they are made inside the order's own
    row and counted with map-side combining.
    """
    orders = redemptions.groupBy("order_id").agg(F.array_sort(F.collect_set("course_id")).alias("courses"))
    single = orders.select(F.explode("courses").alias("course")).groupBy("course").count()
    pairs = orders.filter(F.size("courses") > 1).select(F.explode(F.expr(
        "flatten(transform(courses, (a, i) -> transform(slice(courses, i + 2, size(courses)), b -> struct(a, b))))"))
        .alias("p")).groupBy(F.col("p.a").alias("course_id_a"), F.col("p.b").alias("course_id_b")).agg(
        F.count(F.lit(1)).alias("orders_together"))
    total = redemptions.select("order_id").distinct().count()

    def held(side: str) -> DataFrame:
        return single.select(F.col("course").alias(f"course_id_{side}"), F.col("count").alias(f"orders_{side}"))

    lift = F.col("orders_together") * F.lit(total) / (F.col("orders_a") * F.col("orders_b"))
    return (pairs.join(held("a"), "course_id_a").join(held("b"), "course_id_b")
            .select("course_id_a", "course_id_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


def voucher_monthly_snapshot(redemptions: DataFrame, vouchers: DataFrame,
                             last_month: dt.date) -> DataFrame:
    """Redemptions, running totals and uses left per redeemed voucher and month, without gaps.

    Months run from the voucher's first redemption to ``last_month``. Redemptions are reduced to one
    row per voucher and month before anything else, so windows hold a voucher's months only.
    """
    last = F.lit(last_month)
    month = F.trunc("redemption_date", "month")
    per = distinct_redemptions(redemptions.filter(month <= F.trunc(last, "month"))).groupBy(
        "voucher_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("discount_applied").alias("_d"))
    known = per.join(vouchers.select("voucher_id", "max_uses"), "voucher_id")
    months = known.groupBy("voucher_id", "max_uses").agg(F.min("month").alias("first")).select(
        "voucher_id", "max_uses", F.explode(F.sequence(
            "first", F.trunc(last, "month"), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("voucher_id").orderBy("month")
    full = months.join(per, ["voucher_id", "month"], "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    return full.select(
        "voucher_id", "max_uses", year_month("month").alias("year_month"), F.col("_n").cast("long").alias("redemptions"),
        F.sum("_n").over(so_far).alias("redemptions_to_date"),
        F.coalesce(F.sum("_d").over(so_far), F.lit(0)).cast(MONEY_SUM).alias("discount_to_date")).select(
        "voucher_id", "year_month", "redemptions", "redemptions_to_date", "discount_to_date",
        (F.col("max_uses") - F.col("redemptions_to_date")).alias("uses_left"))


def late_redemption_alerts(redemptions: DataFrame) -> DataFrame:
    """Redemptions that arrived unusually late for their voucher.

    The lag is the number of days from the redemption to the UTC date of its arrival. A voucher's limit is the mean lag
    of all its redemptions plus three sample standard deviations. Lags are summed for each voucher with map-side
    combining; only late rows, a small share, are joined to the limits.
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000)).cast("int"))
    rows = distinct_redemptions(redemptions).select("redemption_id", "voucher_id", "redemption_date", "created_at",
                                                    F.date_diff(arrived, "redemption_date").alias("lag_days"))
    limits = rows.groupBy("voucher_id").agg(
        (F.avg("lag_days") + 3 * F.stddev_samp("lag_days")).alias("limit_days"), F.min("lag_days").alias("_least"))
    late = rows.filter("lag_days > 0").join(limits, "voucher_id")
    # Equal lags have no spread; rounding must not put them above their own mean.
    return late.filter("lag_days > limit_days AND lag_days > _least").drop("_least").select(
        "redemption_id", "voucher_id", "redemption_date", "created_at", "lag_days", "limit_days")


def peak_valid_vouchers(vouchers: DataFrame) -> DataFrame:
    """The greatest number of vouchers of each type that were valid on one day, the first such day, and how many there are.

    A sweep over the days on which the number changes: each voucher adds one on its first day and takes it away after its
    last. These are summed by type and day first, so the running total sees one row a day, however many vouchers there are.
    """
    valid = vouchers.filter("valid_from <= valid_until")
    steps = valid.select("voucher_type", F.explode(F.array(
        F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("valid_until", 1).alias("day"), F.lit(-1).alias("step")))).alias("s"))
    days = steps.groupBy("voucher_type", "s.day").agg(F.sum("s.step").alias("step"))
    order = Window.partitionBy("voucher_type").orderBy("day")
    levels = days.select("voucher_type", "day", F.sum("step").over(order).alias("valid"),
                         F.date_diff(F.lead("day").over(order), "day").alias("days"))
    peaks = levels.groupBy("voucher_type", "valid").agg(F.min("day").alias("first"), F.sum("days").alias("days")).groupBy(
        F.col("voucher_type").alias("_type")).agg(F.max(F.struct("valid", "first", "days")).alias("peak"))
    types = vouchers.select("voucher_type").distinct()
    return types.join(peaks, F.col("voucher_type").eqNullSafe(F.col("_type")), "left").select(
        "voucher_type", F.coalesce("peak.valid", F.lit(0)).cast("long").alias("peak_vouchers"),
        F.col("peak.first").alias("first_peak_date"), F.coalesce("peak.days", F.lit(0)).cast("long").alias("peak_days"))

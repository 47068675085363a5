"""The distinct-student estimate stays within its error bound; walks equal a plain walk."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators.facts import distinct_redemptions
from starmart.operators.metrics import approx_students_per_voucher
from starmart.operators.trees import unreached_nodes, walk_down, walk_up
from starmart.sources.scan import read_source


def test_small_vouchers_are_counted_closely(spark):
    r = spark.range(100_000).selectExpr(
        "id AS redemption_id", "id DIV 5 AS voucher_id", "hash(id) AS student_id")
    est = approx_students_per_voucher(r)
    assert est.filter("abs(approx_students - 5) > 0.15 * 5").isEmpty()


def test_estimate_within_bounds(spark, sf_mid):
    r = read_source(spark, sf_mid, "raw_voucher_redemptions")
    est = approx_students_per_voucher(r)
    exact = distinct_redemptions(r).groupBy("voucher_id").agg(
        F.count_distinct("student_id").alias("exact"))
    rows = est.join(exact, "voucher_id").collect()
    errors = [abs(x["approx_students"] - x["exact"]) / x["exact"] for x in rows]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(1 <= x["approx_students"] <= x["redemptions"] for x in rows)


def python_walk(pairs):
    children = {}
    for i, p in pairs:
        children.setdefault(p, []).append(i)
    out, frontier = {}, [(i, [i]) for i, p in pairs if p is None]
    while frontier:
        nxt = []
        for i, path in frontier:
            out[i] = path
            nxt += [(c, path + [c]) for c in children.get(i, [])]
        frontier = nxt
    return out


forests = st.integers(min_value=1, max_value=25).flatmap(
    lambda n: st.lists(st.one_of(st.none(), st.integers(min_value=1, max_value=n + 3)),
                       min_size=n, max_size=n))


@settings(max_examples=12, deadline=None)
@given(forests)
def test_walks_match_a_plain_walk(spark, parents):
    pairs = [(i + 1, p) for i, p in enumerate(parents)]
    nodes = spark.createDataFrame(pairs, "id long, parent long")
    got = {r["id"]: list(r["path_ids"]) for r in walk_down(nodes, "id", "parent").collect()}
    assert got == python_walk(pairs)
    unreached = {r["id"] for r in unreached_nodes(nodes, walk_down(nodes, "id", "parent"),
                                                  "id", "parent").collect()}
    assert unreached == {i for i, _ in pairs} - set(got)
    if got:
        node = sorted(got)[-1]
        start = spark.createDataFrame([(node,)], "id long")
        up = [r["id"] for r in walk_up(nodes, "id", "parent", start).orderBy("level").collect()]
        assert up == list(reversed(got[node]))


@settings(max_examples=8, deadline=None)
@given(forests, st.integers(min_value=1, max_value=28))
def test_subtree_descendants_equal_the_forest_filter(spark, parents, node):
    from starmart.operators.hierarchy import employee_descendants, walk_employees
    from tests.helpers import table

    rows = [dict(employee_id=i + 1, email="e", first_name="F", last_name="L", department_id=1,
                 manager_id=p, job_title="T", is_active=True, level=1)
            for i, p in enumerate(parents)]
    e = table(spark, "raw_employees", rows)
    fast = sorted(map(tuple, employee_descendants(e, node).collect()))
    full = sorted(map(tuple, employee_descendants(e, node, walk_employees(e)).collect()))
    assert fast == full

"""Appends, id assignment, the rerunnable batch load and the voucher upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators import loading
from starmart.plans import loads
from starmart.plans.star import star_voucher_utilization
from starmart.sources.scan import read_source

NOW = dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)


def test_append_applies_defaults_and_keeps_explicit_nulls(spark):
    existing = spark.createDataFrame([(1, "a", True, None)],
                                     "id long, name string, flag boolean, created_at timestamp")
    batch = spark.createDataFrame([("b", None, "web")], "name string, flag boolean, channel string")
    out = loading.append_batch(existing, batch, defaults={"flag": True}, now=NOW, auto=["id"])
    assert out.columns == ["id", "name", "flag", "created_at", "channel"]
    rows = sorted(out.collect(), key=lambda r: r["name"])
    assert rows[0]["channel"] is None and rows[0]["id"] == 1
    assert rows[1]["id"] is None and rows[1]["flag"] is None and rows[1]["channel"] == "web"
    assert rows[1]["created_at"] == NOW.replace(tzinfo=None)


def test_ids_are_consecutive_and_follow_receipt_order(spark):
    ts = [dt.datetime(2026, 12, 1, 0, 0, s % 7) for s in range(50)]
    batch = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "k long, received_at timestamp")
    out = loading.number_rows(batch.repartition(5), "rid", ["received_at"], 100, num_partitions=4)
    rows = out.collect()
    assert sorted(r["rid"] for r in rows) == list(range(101, 151))
    by_id = sorted(rows, key=lambda r: r["rid"])
    times = [r["received_at"] for r in by_id]
    assert times == sorted(times)


def test_assign_ids_starts_at_one_on_an_empty_table(spark):
    existing = spark.createDataFrame([], "rid long")
    batch = spark.createDataFrame([(1,), (2,)], "k long").withColumn("t", F.col("k"))
    out = loading.assign_ids(existing, batch, "rid", ["t"])
    assert sorted((r["rid"], r["k"]) for r in out.collect()) == [(1, 1), (2, 2)]


def test_assign_ids_on_tables(spark, sf_small):
    out = loads.assign_redemption_ids(spark, sf_small)
    existing = read_source(spark, sf_small, "raw_voucher_redemptions")
    m = existing.agg(F.max("redemption_id")).first()[0]
    n = read_source(spark, sf_small, "redemption_batch").count()
    ids = sorted(r[0] for r in out.select("redemption_id").collect())
    assert ids == list(range(m + 1, m + n + 1))


def test_batch_load_is_idempotent(spark, sf_small, tmp_store):
    first = loads.load_redemption_batch(spark, sf_small, store_dir=tmp_store)
    rows1 = sorted(map(tuple, first.collect()), key=repr)
    existing = read_source(spark, sf_small, "raw_voucher_redemptions").count()
    distinct_batch = read_source(spark, sf_small, "redemption_batch").distinct().count()
    assert len(rows1) == existing + distinct_batch
    again = loads.load_redemption_batch(spark, sf_small, store_dir=tmp_store)
    assert sorted(map(tuple, again.collect()), key=repr) == rows1
    new = again.filter(F.col("received_at").isNotNull())
    assert new.select("redemption_id").distinct().count() == distinct_batch


def _folder(spark, sf_dir, path, **tables):
    """A data folder at ``path`` with the given tables, and those of ``sf_dir`` they go with."""
    for name in ("raw_voucher_redemptions", "redemption_batch", "raw_vouchers", "voucher_changes", *tables.keys() - {"redemption_batch", "voucher_changes"}):
        df = tables.get(name)
        (read_source(spark, sf_dir, name) if df is None else df).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_batches_keep_their_ids_whatever_is_loaded_since(spark, sf_small, tmp_path):
    batch = read_source(spark, sf_small, "redemption_batch").distinct()
    a = _folder(spark, sf_small, tmp_path / "a", redemption_batch=batch.filter("order_id % 2 = 0"))
    b = _folder(spark, sf_small, tmp_path / "b", redemption_batch=batch.filter("order_id % 2 = 1"))
    store = str(tmp_path / "store")

    def load(data_dir):
        return sorted(map(tuple, loads.load_redemption_batch(spark, data_dir, store).collect()), key=repr)

    load(a)
    both = load(b)
    assert load(a) == both
    assert len({r[0] for r in both if r[-2] is not None}) == batch.count()
    # An interrupted write: the folder lacks the marker of a finished job.
    newest = max((tmp_path / "store").iterdir(), key=lambda p: p.stat().st_mtime)
    (newest / "_SUCCESS").unlink()
    assert len(load(a)) < len(both)
    again = load(b)
    assert len(again) == len(both) and len({r[0] for r in again if r[-2] is not None}) == batch.count()


def test_voucher_upsert_twice_changes_nothing_more(spark, sf_small, tmp_store):
    once = sorted(map(tuple, loads.apply_voucher_changes(spark, sf_small, tmp_store).collect()),
                  key=repr)
    twice = sorted(map(tuple, loads.apply_voucher_changes(spark, sf_small, tmp_store).collect()),
                   key=repr)
    assert once == twice


def test_an_interrupted_upsert_keeps_earlier_changes(spark, sf_small, tmp_path):
    changes = read_source(spark, sf_small, "voucher_changes")
    one = _folder(spark, sf_small, tmp_path / "one", voucher_changes=changes.filter("voucher_id % 2 = 0"))
    two = _folder(spark, sf_small, tmp_path / "two", voucher_changes=changes.filter("voucher_id % 2 = 1"))
    store = tmp_path / "store"

    def apply(data_dir):
        return sorted(map(tuple, loads.apply_voucher_changes(spark, data_dir, str(store)).collect()), key=repr)

    apply(one)
    both = apply(two)
    (max(store.iterdir()) / "_SUCCESS").unlink()
    assert apply(two) == both


def test_tied_changes_apply_the_same_way_every_time(spark):
    old = spark.createDataFrame([(1, "a", NOW, NOW)], "id long, name string, created_at timestamp, updated_at timestamp")
    rows = [(1, name, NOW) for name in ("b", "d", None, "c")]
    for order in (rows, rows[::-1]):
        changes = spark.createDataFrame(order, "id long, name string, changed_at timestamp")
        assert loading.apply_updates(old, changes, "id", ["name"], NOW).first()["name"] == "d"


def test_publishing_the_fact_twice_leaves_one_copy(spark, sf_small, tmp_store):
    from starmart.plans.marts import publish_fact_voucher_redemption

    target = f"{tmp_store}/fact"
    first = publish_fact_voucher_redemption(spark, sf_small, out_path=target).count()
    second = publish_fact_voucher_redemption(spark, sf_small, out_path=target)
    distinct = read_source(spark, sf_small, "raw_voucher_redemptions").distinct().count()
    assert first == second.count() == distinct
    assert second.select("redemption_id").distinct().count() == distinct


def test_star_build_rerun_replaces_marts(spark, sf_small, tmp_store):
    from starmart.plans.marts import build_star_schema

    once = {r["mart_name"]: r["row_count"] for r in build_star_schema(spark, sf_small, tmp_store).collect()}
    twice = {r["mart_name"]: r["row_count"] for r in build_star_schema(spark, sf_small, tmp_store).collect()}
    assert once == twice and once["dim_date"] == 4018
    assert once["dim_voucher"] == read_source(spark, sf_small, "raw_vouchers").count()


def test_refreshing_again_changes_nothing(spark, sf_small, tmp_path):
    def refresh():
        return sorted(map(tuple, loads.refresh_star_schema(spark, sf_small, str(tmp_path)).collect()), key=repr)

    once = refresh()
    fact = tmp_path / "marts" / "fact_voucher_redemption"
    (next(fact.glob("load_id=b*-*")) / "_SUCCESS").unlink()  # as if the last write had stopped
    again = refresh()
    # Vouchers are compared with the extract, so the report too stays the same.
    assert again == once and any(r[4] for r in once)
    # Reports over the refreshed marts count the added redemptions.
    known = sum(r["total_redemptions"] for r in star_voucher_utilization(spark, sf_small, str(tmp_path / "marts")).collect())
    assert known == sum(r[5] for r in once)
    batch = read_source(spark, sf_small, "redemption_batch").distinct().count()
    assert spark.read.parquet(str(fact)).count() == batch + read_source(spark, sf_small, "raw_voucher_redemptions").distinct().count()


def test_moved_courses_take_their_revenue_along_once(spark, sf_small, tmp_path):
    def run(data_dir=sf_small):
        return sorted(map(tuple, loads.recategorise_revenue(spark, data_dir, str(tmp_path / "store")).collect()))

    once = run()
    assert run() == once and len([*(tmp_path / "store" / "report").iterdir()]) == 2  # the second run stores nothing
    assert any(r[3] for r in once) and all(r[6] == r[2] + r[3] - r[4] for r in once)
    # Courses that return to their first category bring the report back to where it began.
    back = read_source(spark, sf_small, "raw_courses").withColumn("changed_at", F.lit(NOW) + F.expr("INTERVAL 9 YEARS"))
    changes = read_source(spark, sf_small, "course_changes")
    again = run(_folder(spark, sf_small, tmp_path / "back", course_changes=changes.unionByName(back.select(*changes.columns))))
    new = {r["category"] for r in changes.join(back, "course_id", "left_anti").select("category").distinct().collect()}
    assert all(r[3] == r[4] == 0 and r[2] == r[6] for r in again if r[0] not in new)

"""Streams over a landing folder resume from their checkpoint without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T
from starmart.sources.scan import read_source
from starmart.streaming import redemptions as streams


def _deliver(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def test_rows_far_behind_the_newest_one_count_and_repeats_do_not(spark, sf_small, tmp_path):
    raw = read_source(spark, sf_small, "raw_voucher_redemptions").distinct()
    newest = raw.agg(F.max("created_at")).first()[0]
    late = raw.filter(F.col("created_at") < newest - dt.timedelta(days=30)).orderBy("redemption_id").limit(1)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "fact")
    first = raw.join(late.select("redemption_id"), "redemption_id", "left_anti").select(*raw.columns)
    for part in (first, late.unionByName(late), first.orderBy("redemption_id").limit(5)):
        _deliver(part, landing)
        streams.run_to_end(streams.start_fact_stream(spark, landing, out, str(tmp_path / "ckpt")), timeout_s=300)
    ids = sorted(r[0] for r in streams.read_fact_sink(spark, out).select("redemption_id").collect())
    assert ids == sorted(r[0] for r in raw.select("redemption_id").collect())


def test_a_micro_batch_of_facts_takes_a_bounded_part_of_what_waits(spark, sf_small, tmp_path, monkeypatch):
    raw = read_source(spark, sf_small, "raw_voucher_redemptions").distinct()
    landing, out = str(tmp_path / "landing"), str(tmp_path / "fact")
    for part in range(3):
        _deliver(raw.filter(F.col("redemption_id") % 3 == part), landing)
    monkeypatch.setattr(streams, "SHUFFLED_AT_ONCE", 1)
    query = streams.start_fact_stream(spark, landing, out, str(tmp_path / "ckpt"))
    streams.run_to_end(query, timeout_s=300)
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 3
    assert streams.read_fact_sink(spark, out).count() == raw.count()


def test_only_redemptions_after_a_change_are_remembered_for_repeats(spark, sf_small, tmp_path):
    raw, changes = read_source(spark, sf_small, "raw_voucher_redemptions"), read_source(spark, sf_small, "voucher_changes")
    redemptions_dir, changes_dir, sales = (str(tmp_path / n) for n in ("redemptions", "changes", "sales"))
    _deliver(raw.unionByName(raw), redemptions_dir)
    _deliver(changes.unionByName(changes), changes_dir)
    query = streams.start_sales_after_change_stream(spark, redemptions_dir, changes_dir, sales, str(tmp_path / "state"))
    streams.run_to_end(query, timeout_s=300)
    found = [tuple(r) for r in spark.read.parquet(sales).collect()]
    assert found and len(found) == len(set(found))
    remembered = [s["numRowsTotal"] for s in query.lastProgress["stateOperators"] if s["operatorName"] == "dedupe"]
    assert remembered == [len(found)]

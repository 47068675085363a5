"""Stream jobs over the redemption table of one data folder, run until all files are read.

Each takes the table's files as they arrived. ``store_dir`` holds the job's output and its
checkpoint; running the job again with the same folder reads only files that came since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.session import scratch_path
from starmart.sources.scan import table_path
from starmart.streaming import redemptions as streams
from starmart.streaming import versioned


def _run(spark: SparkSession, data_dir: str, store_dir: str | None, start) -> str:
    store = (store_dir or scratch_path(spark, "stream")).rstrip("/")
    # A pattern, because a stream reads a folder or what a pattern matches, and a table may be one file.
    landing = table_path(data_dir, "raw_voucher_redemptions") + "*"
    streams.run_to_end(start(spark, landing, f"{store}/out", f"{store}/checkpoint"))
    return f"{store}/out"


def stream_fact_voucher_redemption(spark: SparkSession, data_dir: str,
                                   store_dir: str | None = None) -> DataFrame:
    """Redemption fact rows appended to a sink as redemption files arrive."""
    return streams.read_fact_sink(spark, _run(spark, data_dir, store_dir, streams.start_fact_stream))


def stream_daily_redemption_totals(spark: SparkSession, data_dir: str,
                                   store_dir: str | None = None) -> DataFrame:
    """Totals per redemption date, kept current as redemption files arrive."""
    out = _run(spark, data_dir, store_dir, streams.start_daily_totals_stream)
    return versioned.read_latest(spark, out, streams.DAILY_TOTALS_SCHEMA)


def stream_voucher_usage(spark: SparkSession, data_dir: str,
                         store_dir: str | None = None) -> DataFrame:
    """Uses, students and dates per voucher, kept current as redemption files arrive."""
    out = _run(spark, data_dir, store_dir, streams.start_voucher_usage_stream)
    return versioned.read_latest(spark, out, streams.VOUCHER_USAGE_SCHEMA)


def stream_buying_spells(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Spells of buying of every student, kept current as redemption files arrive."""
    out = _run(spark, data_dir, store_dir, streams.start_buying_spells_stream)
    return versioned.read_latest(spark, out, T.StructType.fromDDL(streams.SPELLS_SCHEMA))


def stream_sales_after_voucher_change(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Voucher changes with the redemptions of the next seven days, appended as both arrive."""
    changes = table_path(data_dir, "voucher_changes") + "*"
    out = _run(spark, data_dir, store_dir, lambda session, landing, sink, checkpoint: streams.start_sales_after_change_stream(session, landing, changes, sink, checkpoint))
    return spark.read.schema("voucher_id long, changed_at timestamp, redemption_id long, days_after int").parquet(out)

"""Shared job parameters and table loading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.session import bound_tasks
from starmart.sources.scan import read_source, table_path

# Reporting date of the current extract: the day after its last redemption date.
# Jobs whose values depend on "today" take it as ``as_of``.
REPORT_DATE = dt.date(2026, 12, 15)
# Load time stamped on rows that a load or upsert inserts or changes.
LOAD_TIME = dt.datetime(2026, 12, 15, 0, 0, 0, tzinfo=dt.timezone.utc)


def load(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Staged (declared-schema) DataFrames of the named raw tables."""
    bound_tasks(spark, *[table_path(data_dir, t) for t in tables])
    return [read_source(spark, data_dir, t) for t in tables]


def load_one(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return load(spark, data_dir, table)[0]

"""Reading raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.schemas import ALL_TABLES, TableSpec


class MissingColumnError(ValueError):
    """A required column of a declared table is absent from the input."""


def table_path(data_dir: str, table: str) -> str:
    """Location of a raw table inside a data folder: one Parquet file or folder per table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in order, cast to the declared types.

    A missing required column raises ``MissingColumnError`` naming it; a missing optional
    column becomes a typed null; extra input columns are dropped. Casts that already
    match are removed by the optimizer, so a conforming file is read as it is.
    """
    present = set(df.columns)
    missing = [c for c in spec.column_names if c not in present and c not in spec.optional]
    if missing:
        raise MissingColumnError(
            f"{spec.name}: missing required column(s) {', '.join(missing)}")
    cols = []
    for name, dtype in spec.columns:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table exactly as stored, without casts."""
    return spark.read.parquet(path)


def source_scan(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one declared raw table from ``path`` with its declared names and types."""
    spec = ALL_TABLES[table]
    return conform(read_raw(spark, path), spec)


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read raw table ``table`` from the folder ``data_dir`` with its declared schema."""
    return source_scan(spark, table_path(data_dir, table), table)


def read_sources(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_source(spark, data_dir, t) for t in tables]

"""Table sinks: store a relation as Parquet, replacing what the target held."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.session import scratch_path

# Hashed keys are text that takes half the room under this codec.
COMPRESSION = "zstd"


def publish_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  sort_by: Sequence[str] | None = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows as read back.

    The whole target is replaced (static overwrite), so publishing twice leaves one
    copy. Rows are sorted within each write task by the partition columns and then
    ``sort_by``, which gives tight min/max statistics per row group so later range
    filters skip data; no extra shuffle is added for the layout. With ``sort_by`` None, rows
    come in the order wanted, and keep it. Files are committed at
    the end of the job, and a rerun after an interrupted write simply replaces the
    partial output.
    """
    keys = [] if sort_by is None else list(partition_by) + [c for c in sort_by if c not in partition_by]
    out = df.sortWithinPartitions(*keys) if keys else df
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table(df.sparkSession, path, df)


def read_table(spark, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a stored table; with ``like``, use its schema and column order."""
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


class Stored(NamedTuple):
    """A table stored by ``materialize``: the re-read DataFrame, its row count, its folder."""

    df: DataFrame
    rows: int
    path: str


def materialize(df: DataFrame, tag: str) -> Stored:
    """Write ``df`` as a Parquet table under the shared checkpoint folder; read it back.

    The row count is observed on the write itself, so storing costs one job, and the
    stored copy cuts the lineage as a reliable checkpoint does (Parquet, so it is also
    compact). The folder is new for every call; ``discard`` removes it once no job
    needs it any more.
    """
    spark = df.sparkSession
    path = scratch_path(spark, tag)
    seen = Observation(path.rsplit("/", 1)[-1])
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.option("compression", COMPRESSION).parquet(path)
    rows = int(seen.get["rows"])
    return Stored(spark.read.schema(df.schema).parquet(path), rows, path)


def discard(stored: Stored) -> None:
    """Delete the folder of a table this run stored with ``materialize``."""
    spark = stored.df.sparkSession
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(stored.path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def complete_folders(spark, root: str) -> list[str]:
    """Folders directly under ``root`` that hold a finished write (``_SUCCESS``), by name."""
    jvm = spark.sparkContext._jvm
    top = jvm.org.apache.hadoop.fs.Path(root)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(top):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(top) if s.isDirectory()]
    return [f"{root}/{n}" for n in sorted(names)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/_SUCCESS"))]

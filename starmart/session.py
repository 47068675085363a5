"""Session helpers: a tuned SparkSession for local runs and the shared checkpoint folder."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock (dates and timestamps are UTC in the
# extracts) and adaptive execution, which coalesces small shuffles, turns joins with a
# small measured side into broadcasts and splits skewed join partitions at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

SHUFFLED_AT_ONCE = 16 << 20
READ_AT_ONCE = 32 << 20


def build_session(master: str = "local[*]", app_name: str = "starmart",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster, pass the cluster's master and leave ``spark.checkpoint.dir`` to the
    cluster configuration; the library reads it from the session.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files at ``path``, which may be a file, a folder or a pattern; 0 if there are none."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(place) or [])


def bound_tasks(spark: SparkSession, *tables: str) -> None:
    """Let a task take about ``SHUFFLED_AT_ONCE`` bytes of a shuffle or ``READ_AT_ONCE`` of files, however large the tables at these paths are.

    Redemptions are short rows of numbers: in hash tables and sorts they need about 16 times their compressed size.
    Spark joins small partitions up to a size, but does not split large ones before it aggregates them. So shuffles start
    with more partitions the larger the tables are; a shuffle of whole rows takes up to twice the room of their files.
    A session's own smaller sizes and larger number stay.
    """
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLED_AT_ONCE, "spark.sql.files.maxPartitionBytes": READ_AT_ONCE}
    for name, most in sizes.items():
        if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name)) > most:
            spark.conf.set(name, most)
    number = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    wanted = math.ceil(2 * sum(stored_bytes(spark, path) for path in tables) / SHUFFLED_AT_ONCE)
    if wanted > int(spark.conf.get(number, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(number, wanted)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, making sure the SparkContext uses it.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the context).
    Only a local-mode session without one gets a fresh private folder, because a
    machine-local folder would not survive the loss of an executor on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
        "so iterative jobs can cut their lineage reliably")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint location for a job's own tables."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/starmart-{name}-{uuid.uuid4().hex[:12]}"

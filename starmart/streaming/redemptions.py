"""Structured Streaming over redemption files as they land.

Input is a folder that receives Parquet files of raw redemptions over time. Spark's own state remembers which redemptions
came, so repeated deliveries count once. There is no watermark: a row counts however late it arrives, and the state grows
with the redemptions. It is kept on disk (RocksDB), with its changes in the checkpoint folder.

Every query runs from a checkpoint location: after a stop it resumes from the recorded offsets and state. Rows are
appended through Spark's Parquet sink, whose log keeps a replayed micro-batch from adding its rows twice. Small running
tables are written whole for each micro-batch (see ``versioned``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.facts import fact_voucher_redemption
from starmart.operators.history import buying_spells, merge_spells
from starmart.session import SHUFFLED_AT_ONCE
from starmart.sources.schemas import RAW_REDEMPTIONS, VOUCHER_CHANGES, TableSpec
from starmart.sources.sinks import COMPRESSION
from starmart.streaming import versioned

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DAILY_TOTALS_SCHEMA = T.StructType([
    T.StructField("redemption_date", T.DateType()),
    T.StructField("redemptions", T.LongType()),
    T.StructField("gross_revenue", T.DecimalType(20, 2)),
    T.StructField("total_discount", T.DecimalType(20, 2)),
])

VOUCHER_USAGE_SCHEMA = T.StructType([
    T.StructField("voucher_id", T.LongType()),
    T.StructField("redemptions", T.LongType()),
    T.StructField("students", T.LongType()),
    T.StructField("first_redemption_date", T.DateType()),
    T.StructField("last_redemption_date", T.DateType()),
])

SPELLS_SCHEMA = "student_id long, first_date date, last_date date, redemptions long, gross_revenue decimal(20,2)"


def arriving(spark: SparkSession, landing_dir: str, table: TableSpec = RAW_REDEMPTIONS,
             max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of a table's rows as files with them land in ``landing_dir``.

    A micro-batch takes as many files, or as many bytes of them, as given (at least one file); else all that wait.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(landing_dir)


def _run(writer, checkpoint_location: str, trigger_once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_location)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_fact_stream(spark: SparkSession, landing_dir: str, sink_dir: str,
                      checkpoint_location: str, trigger_once: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append fact rows of arriving redemptions to a Parquet sink partitioned by year.

    The sink sorts a task's fact rows by year, and they are many times larger than the files they come from. So unless
    ``max_files_per_trigger`` is given, a micro-batch takes ``SHUFFLED_AT_ONCE`` bytes for each task, however much waits.
    """
    at_once = SHUFFLED_AT_ONCE * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = arriving(spark, landing_dir, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=at_once).dropDuplicates(["redemption_id"])
    writer = fact_voucher_redemption(rows).writeStream.format("parquet").option("path", sink_dir).option("compression", COMPRESSION).partitionBy("redemption_year")
    return _run(writer, checkpoint_location, trigger_once)


def read_fact_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The rows of a fact sink's finished micro-batches."""
    like = fact_voucher_redemption(spark.createDataFrame([], RAW_REDEMPTIONS.schema))
    return spark.read.schema(like.schema).parquet(sink_dir).select(*like.columns)


def _merge_daily(prev: DataFrame, delta: DataFrame) -> DataFrame:
    j = prev.alias("p").join(delta.alias("d"), "redemption_date", "full_outer")

    def add(c: str) -> F.Column:
        p, d = F.col(f"p.{c}"), F.col(f"d.{c}")
        return F.when(p.isNull(), d).when(d.isNull(), p).otherwise(p + d)

    return j.select("redemption_date",
                    F.coalesce(add("redemptions"), F.lit(0)).cast("long").alias("redemptions"),
                    add("gross_revenue").cast("decimal(20,2)").alias("gross_revenue"),
                    add("total_discount").cast("decimal(20,2)").alias("total_discount"))


def start_daily_totals_stream(spark: SparkSession, landing_dir: str, table_root: str,
                              checkpoint_location: str, trigger_once: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-redemption-date totals current in a versioned table at ``table_root``.

    Each micro-batch is reduced to per-day deltas (one row per day, map-side combined),
    then added to the previous version of the totals. Late-dated rows add to their own
    day, whenever they arrive.
    """
    rows = arriving(spark, landing_dir, max_files_per_trigger=max_files_per_trigger).select(
        "redemption_id", "redemption_date", "course_price_at_redemption", "discount_applied").dropDuplicates(["redemption_id"])
    table = versioned.Versions(table_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("redemption_date").agg(
            F.count(F.lit(1)).alias("redemptions"),
            F.sum("course_price_at_redemption").alias("gross_revenue"),
            F.sum("discount_applied").alias("total_discount"))
        prev = versioned.read_version_before(batch.sparkSession, table_root, batch_id,
                                             DAILY_TOTALS_SCHEMA)
        table.write(_merge_daily(prev, delta), batch_id)

    return _run(rows.writeStream.foreachBatch(merge), checkpoint_location, trigger_once)


def _merge_usage(prev: DataFrame, delta: DataFrame) -> DataFrame:
    j = prev.alias("p").join(delta.alias("d"), "voucher_id", "full_outer")

    def add(c: str) -> F.Column:
        return (F.coalesce(F.col(f"p.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))
                ).cast("long").alias(c)

    return j.select(
        "voucher_id", add("redemptions"), add("students"),
        F.least(F.col("p.first_redemption_date"), F.col("d.first_redemption_date"))
        .alias("first_redemption_date"),
        F.greatest(F.col("p.last_redemption_date"), F.col("d.last_redemption_date"))
        .alias("last_redemption_date"))


def start_voucher_usage_stream(spark: SparkSession, landing_dir: str, table_root: str,
                               checkpoint_location: str, trigger_once: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a per-voucher usage table (uses, distinct students, first and last date) current.

    Every row stands for two things that may be new: its redemption, and its student among the voucher's. One state
    remembers both, so a micro-batch brings each exactly once and reads back nothing but the usage table. A hot voucher's
    redemptions and students are keys of their own and spread over all tasks.
    """
    rows = arriving(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    use = F.struct(F.lit("redemption").alias("what"), F.col("redemption_id").alias("of"), F.lit(None).cast("long").alias("student"))
    person = F.when(F.col("student_id").isNotNull(), F.struct(F.lit("student").alias("what"), F.col("voucher_id").alias("of"), F.col("student_id").alias("student")))
    news = (rows.select("voucher_id", "redemption_date", F.explode(F.filter(F.array(use, person), lambda x: x.isNotNull())).alias("new"))
            .select("voucher_id", "redemption_date", "new.*").dropDuplicates(["what", "of", "student"]))
    table = versioned.Versions(table_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        used = F.col("what") == "redemption"
        delta = batch.groupBy("voucher_id").agg(
            F.count_if(used).alias("redemptions"), F.count_if(~used).alias("students"),
            F.min(F.when(used, F.col("redemption_date"))).alias("first_redemption_date"),
            F.max(F.when(used, F.col("redemption_date"))).alias("last_redemption_date"))
        prev = versioned.read_version_before(batch.sparkSession, table_root, batch_id, VOUCHER_USAGE_SCHEMA)
        table.write(_merge_usage(prev, delta), batch_id)

    return _run(news.writeStream.foreachBatch(merge), checkpoint_location, trigger_once)


def start_buying_spells_stream(spark: SparkSession, landing_dir: str, table_root: str,
                               checkpoint_location: str, trigger_once: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each student's spells of buying current in a versioned table at ``table_root``.

    The spells of a micro-batch are merged with the stored ones of the same students: a late redemption may extend a
    spell, start one in the past or join two.
    """
    rows = arriving(spark, landing_dir, max_files_per_trigger=max_files_per_trigger).select(
        "redemption_id", "student_id", "redemption_date", "course_price_at_redemption").dropDuplicates(["redemption_id"])
    table = versioned.Versions(table_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = versioned.read_version_before(batch.sparkSession, table_root, batch_id, T.StructType.fromDDL(SPELLS_SCHEMA))
        table.write(merge_spells(prev.unionByName(buying_spells(batch))), batch_id)

    return _run(rows.writeStream.foreachBatch(merge), checkpoint_location, trigger_once)


def start_sales_after_change_stream(spark: SparkSession, landing_dir: str, changes_dir: str, sink_dir: str,
                                    checkpoint_location: str, trigger_once: bool = True, days: int = 7) -> StreamingQuery:
    """Append to a Parquet sink every voucher change with each redemption of the next ``days`` days.

    Either stream may run ahead of the other; each keeps what the other may still need. A change waits under every day
    that counts for it, so both sides meet on voucher and day, and a hot voucher's redemptions are spread over its days.
    Repeated deliveries are removed from what was found, which is far less to remember than every redemption.
    """
    changes = arriving(spark, changes_dir, VOUCHER_CHANGES).select("voucher_id", "changed_at")
    day = F.date_from_unix_date(F.floor(F.unix_micros("changed_at") / F.lit(86_400_000_000)).cast("int"))
    waiting = changes.select("voucher_id", "changed_at", day.alias("_day"), F.explode(F.sequence(F.lit(1), F.lit(days))).alias("days_after")).select(
        "voucher_id", "changed_at", "days_after", F.date_add("_day", F.col("days_after")).alias("redemption_date"))
    sales = arriving(spark, landing_dir).select("redemption_id", "voucher_id", "redemption_date")
    found = waiting.join(sales, ["voucher_id", "redemption_date"]).select("voucher_id", "changed_at", "redemption_id", "days_after").dropDuplicates()
    return _run(found.writeStream.format("parquet").option("path", sink_dir), checkpoint_location, trigger_once)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination(timeout_s)
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")

"""Loading new rows: appends with defaults, auto-increment ids, idempotent loads, upserts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.sinks import materialize

# Bits of monotonically_increasing_id() that hold the row number inside a partition.
_ROW_BITS = 33


def _ts(value: dt.datetime | str) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp")


def append_batch(existing: DataFrame, batch: DataFrame, defaults: dict | None = None,
                 now: dt.datetime | str | None = None, auto: Sequence[str] = ()) -> DataFrame:
    """Append ``batch`` to ``existing``.

    Columns the batch omits take their default: ``defaults`` holds constants, and
    ``created_at`` takes ``now`` when given; ``auto`` columns (such as an id assigned
    later) and columns without a default are null. An explicit null in the batch stays
    null. Columns only the batch has are appended and are null on the existing rows.
    Output columns: the existing ones in order, then the batch's new ones.
    """
    defaults = dict(defaults or {})
    fill = {}
    for name in existing.columns:
        if name in batch.columns or name in auto:
            continue
        dtype = existing.schema[name].dataType
        if name == "created_at" and now is not None:
            fill[name] = _ts(now).cast(dtype)
        elif name in defaults:
            fill[name] = F.lit(defaults[name]).cast(dtype)
        else:
            fill[name] = F.lit(None).cast(dtype)
    for name in auto:
        if name in existing.columns and name not in batch.columns:
            fill[name] = F.lit(None).cast(existing.schema[name].dataType)
    b = batch.withColumns(fill) if fill else batch
    extra = [c for c in batch.columns if c not in existing.columns]
    out = existing.unionByName(b, allowMissingColumns=True)
    return out.select(*existing.columns, *extra)


def max_id(existing: DataFrame, id_col: str) -> int:
    """Greatest id of ``existing``, 0 when it is empty (one aggregate, one value returned)."""
    value = existing.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(existing: DataFrame, batch: DataFrame, id_col: str, order_by: Sequence[str],
               num_partitions: int | None = None) -> DataFrame:
    """Auto-increment ids for ``batch``: consecutive above the greatest id of ``existing``.

    An empty ``existing`` starts at 1. See ``number_rows`` for how the numbering is
    distributed.
    """
    return number_rows(batch, id_col, order_by, max_id(existing, id_col), num_partitions)


def number_rows(batch: DataFrame, id_col: str, order_by: Sequence[str], start_after: int,
                num_partitions: int | None = None) -> DataFrame:
    """Number ``batch`` rows ``start_after + 1`` upward in ``order_by`` order.

    Distributed, without a single-partition window: the batch is range-partitioned and
    sorted on ``order_by`` (ties broken by a row hash), each row gets its position inside
    its partition, the per-partition row counts (one row per partition) become offsets
    through a running sum, and those offsets are broadcast back. The positioned rows
    are stored once in the shared checkpoint folder, so recomputation after a lost
    executor cannot renumber them. Rows tied on ``order_by`` receive a consecutive
    block of ids in an unspecified order.
    """
    spark = batch.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows tied on order_by may be numbered in any order, so a hash of the whole row
    # breaks ties: a burst of rows sharing one timestamp spreads over several range
    # partitions instead of loading a single task.
    tie = F.xxhash64(*[F.col(c) for c in batch.columns]).alias("_tie")
    keys = [*order_by, "_tie"]
    ordered = (batch.select("*", tie).repartitionByRange(n, *keys)
               .sortWithinPartitions(*keys).drop("_tie"))
    tagged = materialize(ordered.withColumn("_mid", F.monotonically_increasing_id()),
                         "numbered-batch").df
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    row = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_before"))
    offsets = offsets.select("_part", F.coalesce("_before", F.lit(0)).alias("_before"))
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part", "inner")
    new_id = (F.lit(start_after) + F.col("_before") + row + F.lit(1)).cast("long")
    cols = [c for c in batch.columns if c != id_col]
    return numbered.select(new_id.alias(id_col), *cols)


def latest_changes(changes: DataFrame, key: str, order_col: str) -> DataFrame:
    """The change with the greatest ``order_col`` per ``key`` (ties: the greatest values).

    The maximum of a struct is a plain aggregate with map-side combining, so a key with
    many changes never gathers them in one place, and tied changes give the same one
    every time.
    """
    values = [order_col] + [c for c in changes.columns if c not in (key, order_col)]
    picked = changes.groupBy(key).agg(F.max(F.struct(*values)).alias("_latest"))
    return picked.select(key, *[F.col(f"_latest.{c}").alias(c) for c in values])


def apply_updates(existing: DataFrame, changes: DataFrame, key: str, value_cols: Sequence[str],
                  now: dt.datetime | str, order_col: str = "changed_at",
                  created_col: str = "created_at", updated_col: str = "updated_at") -> DataFrame:
    """Upsert keyed changes into ``existing``.

    The latest change per key applies in full (a null replaces the old value). The
    update time moves to ``now`` only when some value really differs (null equals
    null); new keys are inserted with both times set to ``now``. Applying the same
    changes twice changes nothing more.
    """
    latest = latest_changes(changes.dropDuplicates(), key, order_col)
    new = latest.select(key, *[F.col(c).alias(f"_n_{c}") for c in value_cols])
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    j = existing.withColumn("_in_old", F.lit(True)).join(
        new.withColumn("_in_new", F.lit(True)), key, "full_outer")
    changed = F.lit(False)
    for c in value_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_n_{c}"))
    now_ts = _ts(now)
    out = []
    for c in existing.columns:
        if c == key:
            out.append(F.col(key))
        elif c in value_cols:
            out.append(F.when(in_new, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
        elif c == created_col:
            out.append(F.when(in_old, F.col(c)).otherwise(now_ts.cast(existing.schema[c].dataType))
                       .alias(c))
        elif c == updated_col:
            moved = F.when(~in_old, now_ts).when(in_new & changed, now_ts).otherwise(F.col(c))
            out.append(moved.cast(existing.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def judge_delivery(existing: DataFrame, delivery: DataFrame, required: Sequence[str],
                   unique: str, order_by: str, repeated: str = "repeated_value") -> DataFrame:
    """The delivery's rows with ``reason``: null if the table accepts them.

    ``null_value`` rejects a row that lacks a required column, then the reason ``repeated`` one whose
    ``unique`` value the table or an earlier accepted row has. Earlier is by ``order_by``, which must
    tell rows apart.
    """
    lacking = F.lit(False)
    for c in required:
        lacking = lacking | F.col(c).isNull()
    first = (delivery.filter(~lacking).groupBy(F.col(unique).alias("_value")).agg(F.min(order_by).alias("_first"))
             .join(existing.select(F.col(unique).alias("_value")), "_value", "left_anti"))
    reason = F.when(lacking, "null_value").when(
        F.col("_first").isNull() | (F.col("_first") != F.col(order_by)), repeated)
    return (delivery.join(first, delivery[unique] == first["_value"], "left")
            .select(*delivery.columns, reason.alias("reason")))


def batch_fingerprint(batch: DataFrame) -> str:
    """A content fingerprint of a batch, equal for equal multisets of distinct rows.

    Computed as one aggregate (row count plus two order-independent hash sums), so it
    costs a single pass and returns one row.
    """
    h1 = F.xxhash64(*[F.col(c) for c in batch.columns])
    h2 = F.hash(*[F.col(c) for c in batch.columns])
    r = batch.distinct().agg(F.count(F.lit(1)).alias("n"),
                             F.sum(h1.cast("decimal(38,0)")).alias("a"),
                             F.sum(h2.cast("decimal(38,0)")).alias("b")).first()
    return f"{r['n']:x}-{abs(int(r['a'] or 0)):x}-{abs(int(r['b'] or 0)):x}"

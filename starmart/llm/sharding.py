"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size; shards take turns
claiming their next free slot until the table is full. Shards get equal parts of the table, and adding or
removing a shard moves few other slots. The table has a fixed size, so it is broadcast, and a document is
placed by one lookup, without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537
# Slots a shard should have at least, for shares within a few hundredths of each other.
LEAST_SLOTS = 50


def fill_table(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[str]:
    """The shard of every slot. ``slots`` must be prime; the order of ``shards`` does not matter."""
    shards = sorted(set(shards))
    if not shards:
        raise ValueError("no shards")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if len(shards) * LEAST_SLOTS > slots:
        raise ValueError(f"{len(shards)} shards need a table of {len(shards) * LEAST_SLOTS} slots or more")
    place, step = [], []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        place.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    table: list[str | None] = [None] * slots
    left = slots
    while True:
        for i, shard in enumerate(shards):
            while table[place[i]] is not None:
                place[i] = (place[i] + step[i]) % slots
            table[place[i]] = shard
            left -= 1
            if not left:
                return table


def lookup_table(spark: SparkSession, shards: Sequence[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """The filled table as rows of ``slot`` and ``shard``."""
    return spark.createDataFrame([*enumerate(fill_table(shards, slots))], "slot int, shard string")


def place_documents(documents: DataFrame, shards: Sequence[str], key: Column | str = "doc_id", slots: int = TABLE_SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by a hash of ``key`` alone.

    Rows with equal keys share a shard, null keys too. An input column with the name of an added one is
    replaced.
    """
    key = F.col(key) if isinstance(key, str) else key
    table = lookup_table(documents.sparkSession, shards, slots)
    packed = documents.select(F.struct("*").alias("row"), F.pmod(F.xxhash64(key), F.lit(slots)).cast("int").alias("slot"))
    return packed.join(F.broadcast(table), "slot").select(*[F.col("row").getField(c).alias(c) for c in documents.columns if c not in ("slot", "shard")], "slot", "shard")


def write_shards(documents: DataFrame, folder: str, shards: Sequence[str], key: Column | str = "doc_id") -> None:
    """Write each shard as a folder ``shard=NAME`` of Parquet files.

    The writing tasks divide the input as it comes, so a large shard is written by many of them.
    """
    place_documents(documents, shards, key).drop("slot").write.partitionBy("shard").parquet(folder)

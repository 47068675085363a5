"""Groups of documents with the same text, by an extendible-hash index kept in shared files.

A text's key is the start of its SHA-256 digest. Every owner task builds the index over one range of keys: a bucket
that grows beyond its size is split by the next bit of the key, which doubles the directory there and nowhere else.
Texts that share a key are chained, and only texts with the same bytes are copies.

The tasks that read the documents gather copies first, so a text that makes up a third of the corpus reaches its
owner once for each stretch of documents, not once for each copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import tidy
from starmart.session import scratch_path

KEY_BITS = 63
# Bytes of compressed texts in a bucket, and bytes of plain texts that a reading task gathers at a time.
BUCKET_BYTES = 1 << 22
GATHERED_BYTES = 1 << 24
GATHERED_ROWS = 20_000
SPACE = b" \t\n\v\f\r"
# One row for each distinct text of a stretch of documents; ``ids`` are its copies, the least first.
STRETCHES = "slot long, key long, least long, copies long, ids array<long>, text_sha256 string, body binary"
# One row for each bucket: all keys that start with the ``depth`` bits of ``prefix``. The arrays have an entry for each text.
BUCKETS = "prefix long, depth int, keys array<long>, keep_ids array<long>, heads array<long>, copies array<long>, slots array<array<long>>, bodies array<binary>"


class Text(NamedTuple):
    """A distinct text of the index: the id it is kept under, its copies, and the stretches that have it."""

    key: int
    keep_id: int | None
    slots: list[int]
    copies: list[int]
    body: bytes


def one_space(text: bytes) -> bytes:
    """The text with each run of ASCII white space as one space."""
    inner = b" ".join(text.split())
    if not inner:
        return text and b" "
    return b" " * (text[0] in SPACE) + inner + b" " * (text[-1] in SPACE)


def split_buckets(texts: Iterator[Text], depth: int, most: int) -> Iterator[tuple[int, int, list[Text]]]:
    """Put texts in ascending order of keys into buckets of at most ``most`` bytes: prefix, depth and texts.

    Buckets start ``depth`` bits deep. Only one is held at a time. One that has a single key can't be split
    and may be larger.
    """
    done, held, size, at = 0, [], 0, depth  # keys below ``done`` are in finished buckets
    start = lambda key: key >> KEY_BITS - at
    for text in texts:
        if held and start(held[0].key) != start(text.key):
            yield start(held[0].key), at, held
            done, held, size = start(held[0].key) + 1 << KEY_BITS - at, [], 0
        if not held:
            at = depth
            while start(text.key) << KEY_BITS - at < done:
                at += 1
        held.append(text)
        size += len(text.body)
        while size > most and held[0].key != text.key:
            at += 1
            left = [t for t in held if start(t.key) == start(held[0].key)]
            if len(left) < len(held):
                yield start(held[0].key), at, left
                done, held = start(held[0].key) + 1 << KEY_BITS - at, held[len(left):]
                size = sum(len(t.body) for t in held)
    if held:
        yield start(held[0].key), at, held


def chain(rows: Iterator[dict]) -> Iterator[Text]:
    """Join the copies among rows in ascending order of keys and then of ids; the first of a text keeps its id."""
    unpack = zstandard.ZstdDecompressor().decompress
    texts: list[Text] = []
    for row in rows:
        if texts and texts[0].key != row["key"]:
            yield from texts
            texts = []
        body = row["body"]
        same = next((t for t in texts if t.body == body or unpack(t.body) == unpack(body)), None)
        if same is None:
            texts.append(Text(row["key"], row["least"], [row["slot"]], [row["copies"]], body))
        else:
            same.slots.append(row["slot"])
            same.copies[0] += row["copies"]
    yield from texts


def exact_copies(documents: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 key_bits: int = KEY_BITS, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Return every row's ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical once each run of ASCII white space is one space; ``text_sha256`` is the
    digest of that form. The row with the least id stays. A null text is empty, and all empty texts are copies. A row
    without an id stays only if no copy has one. Rows that share id and text are copies too, of which one stays.
    Columns other than these two are not read. An empty table gives an empty result.

    ``folder`` receives the index (``index``, see ``BUCKETS``) and must not exist yet. ``key_bits`` shortens the keys.
    """
    spark = documents.sparkSession
    base = (folder or scratch_path(spark, "text-index")).rstrip("/")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        slot = TaskContext.get().partitionId() << 33
        held: dict[bytes, list] = {}
        size = rows = 0

        def stretch() -> pa.RecordBatch:
            columns = [[], [], [], [], [], [], []]
            for i, (text, ids) in enumerate(held.items()):
                digest = hashlib.sha256(text)
                ids.sort(key=lambda x: (x is None, x))
                key = int.from_bytes(digest.digest()[:8], "big") >> 64 - key_bits << KEY_BITS - key_bits
                for column, value in zip(columns, (slot + i, key, ids[0], len(ids), ids, digest.hexdigest(), pack(text)), strict=True):
                    column.append(value)
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64()), pa.string(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [c.split()[0] for c in STRETCHES.split(", ")])

        for batch in batches:
            for at, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = one_space(text.as_py() or b"")
                if text not in held:
                    held[text] = []
                    size += len(text)
                held[text].append(at)
                rows += 1
                if size >= GATHERED_BYTES or rows >= GATHERED_ROWS:
                    yield stretch()
                    slot, size, rows = slot + len(held), 0, 0
                    held.clear()
        if held:
            yield stretch()

    narrow = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    narrow.mapInArrow(tidy(gather), STRETCHES).write.option("compression", "zstd").parquet(f"{base}/stretches")
    stretches = spark.read.schema(STRETCHES).parquet(f"{base}/stretches")

    # Keys are spread evenly, so equal ranges of them are equal shares of the texts.
    depth = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for low in range(0, batch.num_rows, 500) for row in batch.slice(low, 500).to_pylist())
        for prefix, deep, texts in split_buckets(chain(rows), depth, bucket_bytes):
            values = [prefix, deep, [t.key for t in texts], [t.keep_id for t in texts], [t.slots[0] for t in texts],
                      [t.copies[0] for t in texts], [t.slots for t in texts], [t.body for t in texts]]
            longs = pa.list_(pa.int64())
            kinds = [pa.int64(), pa.int32(), longs, longs, longs, longs, pa.list_(longs), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], [c.split()[0] for c in BUCKETS.split(", ")])

    owner = F.shiftright("key", KEY_BITS - depth).cast("int")
    (stretches.select("slot", "key", "least", "copies", "body").repartitionById(1 << depth, owner)
     .sortWithinPartitions("key", F.asc_nulls_last("least"), "slot").mapInArrow(tidy(own), BUCKETS)
     .write.option("compression", "none").parquet(f"{base}/index"))

    texts = spark.read.schema(BUCKETS).parquet(f"{base}/index").select(F.explode(F.arrays_zip("keep_ids", "heads", "copies", "slots")).alias("t"))
    found = texts.select(F.explode("t.slots").alias("slot"), F.col("t.keep_ids").alias("keep_id"), F.col("t.heads").alias("head"), F.col("t.copies").alias("group_size"))
    members = stretches.select("slot", "ids", "text_sha256").join(found, "slot").select("*", F.posexplode("ids").alias("place", "id"))
    kept = (F.col("slot") == F.col("head")) & (F.col("place") == 0)
    return members.select(F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), "text_sha256")

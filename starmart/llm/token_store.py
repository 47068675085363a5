"""Token files: documents' token ids under a canonical, length-limited Huffman code.

Ids are coded by their counts over the whole corpus. A file's blocks hold whole documents
and can be read alone: code words never cross a document's start, and the bit offset of every
256th id is noted, so a reader decodes many stretches at once with one table.

Blocks are rows of Parquet files (``part``, ``block`` and the columns of ``BLOCKS``) in the
order of the documents' ids; the code is the table ``code`` beside them (``token``,
``bits``), and ``parts`` has the number of ids before each part.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tokens import ENCODED_AT_ONCE, encoder, tokenizer_path
from starmart.llm.words import tidy
from starmart.session import scratch_path
from starmart.sources.sinks import Stored, discard

END_TOKEN = 2
MOST_BITS = 20
STRETCH = 256
BLOCK_BYTES = 1 << 18
TOKENS_PER_PART = 1 << 22
BLOCKS = "part int, block int, start long, doc_ids array<long>, sizes array<long>, coded_bytes array<long>, checkpoints binary, payload binary"


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Bits of each symbol's code word: the least total under the limit (package-merge).

    A symbol that never occurs gets no code word (0 bits); a lone symbol gets one bit.
    """
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        out[used] = 1
        return out
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} symbols need more than {most} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves, weights, levels = counts[order].astype(np.float64), counts[order].astype(np.float64), []
    for _ in range(most):
        rank = np.argsort(weights, kind="stable")
        levels.append(rank < len(leaves))
        ordered = weights[rank]
        pairs = len(ordered) // 2
        weights = np.concatenate([leaves, ordered[0:2 * pairs:2] + ordered[1:2 * pairs:2]])
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:take].sum())
        out[order[:own]] += 1
        take = 2 * (take - own)
    return out


def code_words(bits: np.ndarray) -> np.ndarray:
    """Canonical code words: shorter first, then by symbol."""
    words, order = np.zeros(len(bits), np.uint64), np.lexsort((np.arange(len(bits)), bits))
    order = order[bits[order] > 0]
    room = np.cumsum(1 << (MOST_BITS - bits[order].astype(np.int64)))
    words[order] = np.concatenate([[0], room[:-1]]).astype(np.uint64) >> (MOST_BITS - bits[order]).astype(np.uint64) if len(order) else 0
    return words


def encode_ids(ids: np.ndarray, sizes: np.ndarray, bits: np.ndarray, words: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Code documents one after another, each from a new 32-bit word on.

    Returns the payload, the bytes of each document in it, and the bit offsets in their
    document of every 256th id.
    """
    size = bits[ids].astype(np.int64)
    ends = np.cumsum(size)
    lasts = np.cumsum(sizes)
    firsts = lasts - sizes
    before = np.concatenate([[0], ends])[firsts]
    held = -(-(np.concatenate([[0], ends])[lasts] - before) // 32)
    origin = np.cumsum(held) - held
    inner = ends - size - np.repeat(before, sizes)
    at = inner + np.repeat(32 * origin, sizes)
    value = words[ids] << (64 - size - (at & 31)).astype(np.uint64)
    total = int(held.sum())
    slot = at >> 5
    packed = np.bincount(slot, (value >> np.uint64(32)).astype(np.float64), total + 1) + np.bincount(slot + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), total + 1)[:total + 1]
    marks = inner[(np.arange(len(ids)) - np.repeat(firsts, sizes)) % STRETCH == 0]
    return packed[:total].astype(">u4").tobytes(), 4 * held, marks


def decoding_table(bits: np.ndarray) -> np.ndarray:
    """For every possible next ``MOST_BITS`` bits, the symbol (times 32) and its number of bits."""
    order = np.lexsort((np.arange(len(bits)), bits))
    order = order[bits[order] > 0]
    filled = np.repeat(order.astype(np.int64) * 32 + bits[order], 1 << (MOST_BITS - bits[order].astype(np.int64)))
    return np.concatenate([filled, np.zeros((1 << MOST_BITS) - len(filled), np.int64)])


def decode_ids(payload: bytes, sizes: np.ndarray, held: np.ndarray, marks: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The ids of all documents of a payload; every stretch is read at the same time."""
    data = np.frombuffer(payload, ">u4").astype(np.uint64)
    data = np.concatenate([data, np.zeros(2, np.uint64)])
    pair = (data[:-1] << np.uint64(32)) | data[1:]
    stretches = -(-sizes // STRETCH)
    at = marks + np.repeat(8 * (np.cumsum(held) - held), stretches)
    number = np.arange(int(stretches.sum())) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    length = np.minimum(np.repeat(sizes, stretches) - number * STRETCH, STRETCH)
    target = np.cumsum(length) - length
    order = np.argsort(-length, kind="stable")
    at, length, target = at[order], length[order], target[order]
    out = np.zeros(int(sizes.sum()), np.uint32)
    live = np.searchsorted(-length, -np.arange(STRETCH), "left")  # stretches with more than i ids
    for i in range(STRETCH):
        n = live[i]
        if not n:
            break
        here = at[:n]
        found = table[(pair[here >> 5] >> (64 - MOST_BITS - (here & 31)).astype(np.uint64)).astype(np.int64) & ((1 << MOST_BITS) - 1)]
        out[target[:n] + i] = found >> 5
        at[:n] = here + (found & 31)
    return out


def write_tokens(documents: DataFrame, folder: str, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise whole texts, end each with token 2, and write token files in ascending order of ids.

    A null text is empty: its document has the end token alone. Rows without an id come first, and
    rows that share an id stand side by side. ``folder`` must not exist yet.
    """
    spark, path = documents.sparkSession, tokenizer_path(tokenizer)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, uses = np.array([END_TOKEN], "<u4").tobytes(), np.zeros(0, np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, ENCODED_AT_ONCE):
                part = batch.slice(low, ENCODED_AT_ONCE)
                texts = [x + end for x in encoder(path).encode(part.column(1).to_pylist())]
                ids = np.frombuffer(b"".join(texts), "<u4")
                own = np.bincount(ids, minlength=len(uses))
                own[:len(uses)] += uses
                uses, cuts = own, np.cumsum([0, *(len(x) // 4 for x in texts)]).tolist()
                # The bytes of each weight apart, which general compressors shrink better.
                sides = [(ids >> s & 255).astype(np.uint8).tobytes() for s in (0, 8, 16)]
                planes = [b"".join([side[a:b] for side in sides]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(cuts)), pa.array(planes, pa.binary()), pa.nulls(len(planes), pa.binary())], ["id", "n", "planes", "uses"])
        # One more row for each task: how often it has used each token.
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([None], pa.int64()), pa.array([None], pa.binary()), pa.array([uses.tobytes()])], ["id", "n", "planes", "uses"])

    narrow = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    held, kept = Stored(None, 0, scratch_path(spark, "tokens")), "id long, n long, planes binary, uses binary"
    narrow.mapInArrow(tidy(tokenise, "encoder"), kept).write.option("compression", "zstd").parquet(held.path)
    held = held._replace(df=spark.read.schema(kept).parquet(held.path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uses in batch.column(0).to_pylist():
                total = np.frombuffer(uses, np.int64)
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "uses"])

    # As many rows as the vocabulary has tokens.
    uses = held.df.filter("uses IS NOT NULL").select("uses").mapInArrow(tidy(count), "token long, uses long").groupBy("token").agg(F.sum("uses").alias("uses")).toPandas()
    counts = np.zeros(int(uses["token"].max()) + 1 if len(uses) else 1, np.int64)
    counts[uses["token"]] = uses["uses"]
    bits = code_lengths(counts)
    shared = spark.sparkContext.broadcast((bits, code_words(bits)))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Code the documents of one part, which come in order, and put them into blocks."""
        part, block, start, size = TaskContext.get().partitionId(), 0, 0, 0
        held: list[tuple] = []

        def close() -> pa.RecordBatch:
            nonlocal block, start, size
            ids, sizes, lengths, marks, payload = zip(*held, strict=True)
            own = [part, block, start, [x for y in ids for x in y], np.concatenate(sizes), np.concatenate(lengths), np.concatenate(marks).astype("<i8").tobytes(), b"".join(payload)]
            block, start, size = block + 1, start + int(own[4].sum()), 0
            held.clear()
            kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(own, kinds, strict=True)], [c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for low in range(0, batch.num_rows, 100):
                rows = batch.slice(low, 100)
                ids, sizes = np.concatenate([*_ids(rows)]), rows.column(1).to_numpy()
                payload, lengths, marks = encode_ids(ids, sizes, *shared.value)
                held.append((rows.column(0).to_pylist(), sizes, lengths, marks, payload))
                size += len(payload)
                if size >= BLOCK_BYTES:
                    yield close()
        if held:
            yield close()

    # Parts are ranges of ids, so that their order is the order of the documents.
    parts = max(1, math.ceil(int(counts.sum()) / TOKENS_PER_PART))
    documents = held.df.filter("n IS NOT NULL").select("id", "n", "planes")
    (documents.repartitionByRange(parts, "id").sortWithinPartitions("id", F.crc32("planes"))
     .mapInArrow(tidy(blocks), BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks"))
    discard(held)
    sizes = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum(F.expr("aggregate(sizes, 0L, (a, x) -> a + x)")).alias("tokens")).toPandas().sort_values("part")
    before = sizes["tokens"].cumsum() - sizes["tokens"]
    spark.createDataFrame(list(zip(sizes["part"].tolist(), before.tolist(), strict=True)), "part int, before long").coalesce(1).write.parquet(f"{folder}/parts")
    spark.createDataFrame([(int(t), int(bits[t])) for t in np.flatnonzero(bits)], "token long, bits int").coalesce(1).write.parquet(f"{folder}/code")


def _ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The ids of each row, from their bytes stored apart."""
    for size, planes in zip(batch.column("n").to_pylist(), batch.column("planes").to_pylist(), strict=True):
        low, middle, high = np.frombuffer(planes, np.uint8).reshape(3, size).astype(np.int64)
        yield low | middle << 8 | high << 16


def read_tokens(spark: SparkSession, folder: str, with_tokens: bool = True) -> DataFrame:
    """Read token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and ``tokens``."""
    code = spark.read.parquet(f"{folder}/code").toPandas()
    bits = np.zeros(int(code["token"].max()) + 1 if len(code) else 1, np.uint8)
    bits[code["token"]] = code["bits"]
    shared = spark.sparkContext.broadcast(bits)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(shared.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 8):
                part = batch.slice(low, 8)
                sizes, held = (part.column(c).flatten().to_numpy() for c in ("sizes", "coded_bytes"))
                marks = np.concatenate([np.frombuffer(x, "<i8") for x in part.column("checkpoints").to_pylist()])
                ids = decode_ids(b"".join(part.column("payload").to_pylist()), sizes, held, marks, table)
                starts = []
                for at, own in zip(part.column("start").to_pylist(), part.column("sizes").to_pylist(), strict=True):
                    starts.append(at + np.cumsum([0, *own[:-1]]))
                cuts = np.cumsum([0, *sizes])
                flat = ids.astype("<u4")
                columns = [part.column("doc_ids").flatten(), pa.array(np.concatenate(starts)), pa.array(sizes),
                           pa.array([zlib.crc32(flat[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.int64())]
                if with_tokens:
                    columns.append(pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(flat.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "tokens"][:len(columns)])

    stored = spark.read.parquet(f"{folder}/blocks").join(spark.read.parquet(f"{folder}/parts"), "part").withColumn("start", F.expr("start + before"))
    return stored.drop("before").mapInArrow(tidy(decode), "doc_id long, start long, n_tokens long, ids_crc32 long" + ", tokens array<int>" * with_tokens)

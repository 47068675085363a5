"""Scoring documents by the cross-entropy difference of two n-gram language models.

A target model (documents known to be good) and a background model (all documents) share one
vocabulary, one smoothing and one amount of text. A document's score is the mean difference of
the two models' losses over its words: the lower, the closer to the target.

Both models are exact counts of every word and pair of neighbouring words, so they grow with the
corpus and no task holds them whole. Documents are stored in chunks. A chunk sends each of its distinct
words and pairs once, with its counts, to the part of the models that its hash belongs to, and gets the
corpus counts back. A pair that stands in every document is thus one entry for each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import VISIBLE, mix, tidy, utf8, words
from starmart.sources.sinks import materialize

# Text of a chunk of documents; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 23
# Text whose words and pairs one part of the models counts, on average; small corpora have LEAST_PARTS parts.
PART_BYTES, LEAST_PARTS = 1 << 25, 256
PAIR_SHARE = 0.6
SMOOTHING = 0.5
# Ids of up to this many target documents (about 16 MB) are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


class _Grams(NamedTuple):
    """The distinct words and pairs of a chunk as sorted hashes, even for words and odd for pairs.

    ``word`` and ``pair`` tell for each word of the texts where it, and the pair it makes with the word
    before it (or a text's start), stand among ``keys``; ``sizes`` are the words of each text.
    """

    keys: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    sizes: np.ndarray


def _grams(texts: pa.Array) -> _Grams:
    one, two, sizes = [], [], []
    for part in words(*utf8(texts), VISIBLE):
        before = np.concatenate([np.zeros(1, np.uint64), part.hashes[:-1]])[:len(part.hashes)]
        sizes.append(np.diff(part.bounds))
        before[part.bounds[:-1][sizes[-1] > 0]] = 0
        one.append(part.hashes & ~np.uint64(1))
        two.append(mix(part.hashes + before * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1))
    keys, at = np.unique(np.concatenate([*one, *two]), return_inverse=True)
    return _Grams(keys, at[:len(at) // 2], at[len(at) // 2:], np.concatenate(sizes))


def _others(row: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """How often each entry's word or pair occurs in the entry's own document."""
    _, back, counts = np.unique(row * size + place, return_inverse=True, return_counts=True)
    return counts[back]


def _pack(columns: np.ndarray) -> bytes:
    """Rows of 64-bit numbers, compressed; bytes of one weight stand together, as most are alike."""
    return pa.compress(columns.view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1).tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, rows: int, size: int) -> np.ndarray:
    plain = np.frombuffer(pa.decompress(packed, rows * size * 8, codec="zstd"), np.uint8)
    return np.ascontiguousarray(plain.reshape(rows, 8, size).transpose(0, 2, 1)).view(np.uint64)[..., 0] if size else np.zeros((rows, 0), np.uint64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk of documents: a number, the bytes of its texts, and the documents."""
    task, number, held, size = TaskContext.get().partitionId() << 32, 0, [], 0

    def row() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for part in held:
                stream.write_batch(part)
        return pa.RecordBatch.from_arrays([pa.array([task + number]), pa.array([size]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["chunk", "size", "documents"])

    for batch in batches:
        ends = utf8(batch.column(1))[1] + 32 * np.arange(batch.num_rows + 1)  # empty texts take room too
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES - size, "right")) - 1)
            held.append(batch.slice(first, last - first))
            size += int(ends[last] - ends[first])
            if last < batch.num_rows or size >= CHUNK_BYTES:
                yield row()
                number, held, size = number + 1, [], 0
            first = last
    if held:
        yield row()


def _documents(packed: pa.Scalar) -> pa.Table:
    """The documents of a chunk: id, text, and whether each is of the target kind."""
    return pa.ipc.open_stream(packed.as_buffer()).read_all().combine_chunks()


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table[name].combine_chunks()
    return column.chunk(0) if isinstance(column, pa.ChunkedArray) else column


def _add(rows: pa.Table) -> pa.Table:
    """Sum one part of the models over all chunks, and answer each chunk with the sums of its own entries."""
    sizes = rows["entries"].to_pylist()
    seen = np.concatenate([_unpack(p.as_py(), 3, n) for p, n in zip(rows["counts"], sizes, strict=True)], axis=1)
    keys, at = np.unique(seen[0], return_inverse=True)
    sums = np.stack([np.bincount(at, c, len(keys)) for c in seen[1:]]).astype(np.uint64)
    word = keys & np.uint64(1) == 0
    ends = np.cumsum([0, *sizes])
    answers = [_pack(np.ascontiguousarray(sums[:, at[a:b]])) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    every = lambda x: pa.array(np.full(len(sizes), int(x)))
    return pa.table({"chunk": rows["chunk"], "part": rows["part"], "entries": rows["entries"], "counts": pa.array(answers, pa.binary()),
                     "vocabulary": every(word.sum()), "target": every(sums[0, word].sum()), "background": every(sums[1, word].sum())})


def score_documents(documents: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col``, ``n_words``, ``target_loss``, ``background_loss`` and ``difference`` (nats a word).

    ``target_ids`` has one column: ids of documents of the target kind. A document's own words are
    taken out of both models before it is scored. Every document counts, in full. A null text, or
    one without words, has null losses. With no target documents both models are even there
    and only the background tells documents apart. Other columns are ignored.
    """
    wanted = materialize(target_ids.select(F.col(target_ids.columns[0]).alias("id")).filter("id is not null").distinct().withColumn("target", F.lit(True)), "target-ids")
    side = F.broadcast(wanted.df) if wanted.rows <= BROADCAST_IDS else wanted.df
    kind = documents.schema[id_col].dataType.simpleString()
    marked = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(side, "id", "left").select("id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    chunks = materialize(marked.mapInArrow(tidy(_chunks), "chunk long, size long, documents binary"), "document-chunks").df
    size = chunks.agg(F.sum("size")).first()[0] or 0
    bits = max(LEAST_PARTS - 1, size // PART_BYTES).bit_length()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        for batch in batches:
            for chunk, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = _documents(packed)
                grams = _grams(_column(own, "text"))
                good = np.repeat(_column(own, "target").to_numpy(zero_copy_only=False), grams.sizes)
                counts = [np.bincount(np.concatenate([grams.word[x], grams.pair[x]]), minlength=len(grams.keys)) for x in (good, slice(None))]
                table = np.stack([grams.keys, *(c.astype(np.uint64) for c in counts)])
                ends = np.concatenate([[0], np.searchsorted(grams.keys, borders), [len(grams.keys)]])
                parts = [_pack(np.ascontiguousarray(table[:, a:b])) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(parts), chunk)), pa.array(np.arange(len(parts))), pa.array(np.diff(ends)), pa.array(parts, pa.binary())], ["chunk", "part", "entries", "counts"])

    entries = "chunk long, part long, entries long, counts binary"
    # Every chunk has a row in every part, so it also learns the size of the whole vocabulary and of both models.
    answers = (chunks.select("chunk", "documents").mapInArrow(tidy(count), entries)
               .groupBy("part").applyInArrow(_add, f"{entries}, vocabulary long, target long, background long"))

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        own, answers = _documents(chunk["documents"][0]), answers.sort_by("part")
        grams = _grams(_column(own, "text"))
        sizes, bounds = grams.sizes, np.concatenate([[0], np.cumsum(grams.sizes)])
        tables = np.concatenate([_unpack(p.as_py(), 2, n) for p, n in zip(answers["counts"], answers["entries"].to_pylist(), strict=True)], axis=1).astype(np.float64)
        vocabulary, *totals = (max(int(answers[c].to_numpy().sum()), least) for c, least in (("vocabulary", 1), ("target", 0), ("background", 0)))
        row = np.repeat(np.arange(len(sizes)), sizes)
        own_word, own_pair = (_others(row, x, len(grams.keys)) for x in (grams.word, grams.pair))
        losses = []
        for which in (0, 1):
            mine = np.repeat(_column(own, "target").to_numpy(zero_copy_only=False) if which == 0 else np.ones(len(sizes), bool), sizes)
            scale = (totals[0] or 1) / max(totals[which], 1)  # both models as if of the target's size
            word = (tables[which, grams.word] - mine * own_word) * scale
            pair = (tables[which, grams.pair] - mine * own_pair) * scale
            before = np.concatenate([[0], word[:-1]])[:len(word)]
            before[bounds[:-1][sizes > 0]] = 0
            single = (word + SMOOTHING) / (totals[0] + SMOOTHING * vocabulary)
            chance = (1 - PAIR_SHARE) * single + PAIR_SHARE * (np.minimum(pair, before) + SMOOTHING * single) / (before + SMOOTHING)
            losses.append(np.diff(np.concatenate([[0], np.cumsum(-np.log(chance))])[bounds]) / np.maximum(sizes, 1))
        empty = sizes == 0
        return pa.table([own["id"], pa.array(sizes, pa.int64()), *(pa.array(x, mask=empty) for x in (*losses, losses[0] - losses[1]))],
                        ["id", "n_words", "target_loss", "background_loss", "difference"])

    scored = chunks.select("chunk", "documents").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"id {kind}, n_words long, target_loss double, background_loss double, difference double")
    return scored.withColumnRenamed("id", id_col)

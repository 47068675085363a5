"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tokens import ENCODED_AT_ONCE, encoder, expand, squeeze, tokenizer_path
from starmart.llm.words import tidy
from starmart.sources.sinks import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Pieces packed by one task; at this number the part-filled last sequences are below 0.1 %.
PIECES_PER_GROUP = 50_000
# Texts encoded in one batch where their tokens are kept too, which takes more memory.
ENCODED_WITH_TOKENS = 300


class OpenBins:
    """A segment tree over the remaining capacities of the open bins.

    Leaf ``c`` holds the bins with ``c`` places left and each node counts the bins below it,
    so the tightest bin that fits an item is found in logarithmic time.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, left: int, number: int) -> None:
        self._bins[left].append(number)
        self._change(left, 1)

    def _change(self, leaf: int, by: int) -> None:
        at = leaf + self._leaves
        while at:
            self._counts[at] += by
            at >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest bin with ``size`` places left, as (left, number)."""
        counts, at = self._counts, size + self._leaves
        while not counts[at]:
            while at & 1:  # the last child: look to the right of the parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self._leaves:
            at = 2 * at if counts[2 * at] else 2 * at + 1
        left = at - self._leaves
        self._change(left, -1)
        return left, self._bins[left].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the offset in it of every item."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, made = OpenBins(capacity), 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[at])
        found = tree.take(size)
        if found is None:
            found, made = (capacity, made), made + 1
        left, bins[at] = found
        offsets[at] = capacity - left
        if left > size:
            tree.add(left - size, int(bins[at]))
    return bins, offsets


def token_pieces(documents: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS, with_tokens: bool = False, lang_col: str | None = None) -> DataFrame:
    """Tokenise documents, end each with token 0, and cut those longer than ``capacity``.

    Returns ``id_col``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and, on request,
    ``tokens`` (see ``squeeze``) and the document's language as ``lang``. All pieces of a cut document are full but the first. A null text is empty: one
    piece that holds the end token.
    """
    path = tokenizer_path(tokenizer)
    at_once = ENCODED_WITH_TOKENS if with_tokens else ENCODED_AT_ONCE

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            for low in range(0, batch.num_rows, at_once):
                part = batch.slice(low, at_once)
                rows, tokens = [], []
                for at, ids in enumerate(encoder(path).encode(part.column(1).to_pylist())):
                    ids += end
                    size, start, piece = len(ids) // 4, 0, 0
                    while start < size:
                        length = (size - start) % capacity or capacity
                        own = ids[4 * start:4 * (start + length)]
                        rows.append((at, piece, start, length, zlib.crc32(own)))
                        if with_tokens:
                            tokens.append(squeeze(own))
                        start, piece = start + length, piece + 1
                at, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*rows, strict=True))
                names = ["id", "piece", "start", "length", "ids_crc32"]
                columns = [part.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)]
                if with_tokens:
                    names.append("tokens")
                    columns.append(pa.array(tokens, pa.binary()))
                if lang_col:
                    names.append("lang")
                    columns.append(part.column(2).take(pa.array(at)))
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", tokens binary" * with_tokens + ", lang string" * bool(lang_col)
    lang = [F.col(lang_col).cast("string").alias("lang")] if lang_col else []
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *lang).mapInArrow(tidy(cut, "encoder"), schema).withColumnRenamed("id", id_col)


def place_pieces(pieces: DataFrame, rows: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``, by best-fit decreasing.

    Pieces are dealt to groups by a hash and each group is packed by one task; more rows make
    more groups, not larger ones. Sequences are filled from offset 0 without gaps. If pieces
    have a ``lang``, no sequence holds two languages.
    """
    groups = max(1, math.ceil(rows / PIECES_PER_GROUP))
    names = pieces.columns

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        # The order of arrival may differ when a lost task runs again; the packing must not.
        frame = frame.sort_values(names, ignore_index=True)
        codes = pd.factorize(frame["lang"])[0] if "lang" in names else np.zeros(len(frame), np.int64)
        order = np.argsort(codes, kind="stable")
        lengths, bins, offsets, made = frame["length"].to_numpy(), np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64), 0
        for own in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
            places, offsets[own] = best_fit(lengths[own], capacity)
            bins[own] = places + made
            made += int(places.max()) + 1
        return frame[names].assign(sequence_id=bins * groups + frame["pack_group"], offset=offsets)

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return pieces.withColumn("pack_group", F.expr(f"pmod(xxhash64({', '.join(f'`{c}`' for c in names)}), {groups})")).groupBy("pack_group").applyInPandas(pack, schema)


def pack_documents(documents: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document goes: the pieces of ``token_pieces`` with ``sequence_id`` and ``offset``."""
    pieces = materialize(token_pieces(documents, tokenizer, id_col, text_col), "pieces")
    return place_pieces(pieces.df, pieces.rows)


def packed_sequences(documents: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str | None = None) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``doc_ids`` by place, and ``tokens``.

    With ``lang_col``, each sequence holds documents of one language, named in ``lang``, so that training can weigh languages.
    """
    lang = ["lang"] if lang_col else []
    pieces = materialize(token_pieces(documents, tokenizer, id_col, text_col, with_tokens=True, lang_col=lang_col).withColumn("row", F.monotonically_increasing_id()), "pieces")
    placed = place_pieces(pieces.df.select("row", "length", *lang), pieces.rows).drop("length")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                tokens = [np.concatenate([expand(p["tokens"], p["length"]) for p in parts]) for parts in part.column("parts").to_pylist()]
                ends = pa.array(np.cumsum([0, *map(len, tokens)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*part.drop_columns(["parts"]).columns, pa.ListArray.from_arrays(ends, pa.array(np.concatenate(tokens).view(np.int32)))],
                                                 ["sequence_id", *lang, "doc_ids", "tokens"])

    kind = documents.schema[id_col].dataType.simpleString()
    return (pieces.df.select("row", F.col(id_col).alias("id"), "length", "tokens").join(placed, "row").groupBy("sequence_id", *lang)
            .agg(F.sort_array(F.collect_list(F.struct("offset", "id", "length", "tokens"))).alias("parts"))
            .select("sequence_id", *lang, F.col("parts.id").alias("doc_ids"), F.transform("parts", lambda p: F.struct(p["length"].alias("length"), p["tokens"].alias("tokens"))).alias("parts"))
            .mapInArrow(tidy(unpack), f"sequence_id long, {'lang string, ' * bool(lang_col)}doc_ids array<{kind}>, tokens array<int>"))

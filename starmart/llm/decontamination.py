"""Finding and removing benchmark text in training documents.

Each run of ten words of a benchmark item is looked for in every document. The runs are sent to
all tasks as a hash set; every hit is verified against the run's words. A larger benchmark is
sent in slices of a fixed size, with one scan of the documents for each.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import ALNUM, runs, tidy, utf8, words
from starmart.sources.sinks import materialize

WINDOW_WORDS = 10
# Benchmark windows sent to the tasks at once: about 100 MB in each Python process.
WINDOWS_AT_ONCE = 400_000
# Keys of up to this many contaminated documents (about 30 MB) are sent to every task; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000
HITS = "array<struct<word: long, start: long, end: long>>"


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of the items: ``size`` (words), ``window`` (hash), ``text`` and ``item``.

    An item of fewer than ten words is one window; a null text or one without words has none.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for part in words(data, offsets, ALNUM):
                rows = []
                for i in range(part.last - part.first):
                    low, high = part.bounds[i:i + 2]
                    size = min(WINDOW_WORDS, high - low)
                    item = batch.column(0)[part.first + i].as_py()
                    if size:
                        rows += [(size, int(h), _window(data, part, low + k, size), item) for k, h in enumerate(runs(part.hashes[low:high], size).view(np.int64))]
                size, window, text, item = zip(*rows, strict=True) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(size, pa.int32()), pa.array(window, pa.int64()), pa.array(text, pa.binary()), pa.array(item, pa.string())], ["size", "window", "text", "item"])

    narrow = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(tidy(cut), "size int, window long, text binary, item string").distinct()


def _window(data: np.ndarray, part, first: int, size: int) -> bytes:
    """The lower-cased words of a window, joined by spaces."""
    return b" ".join(data[part.base + a:part.base + b].tobytes() for a, b in zip(part.starts[first:first + size], part.ends[first:first + size], strict=True)).lower()


class _Index:
    """Windows by size and hash, behind a bit table that turns away almost all others."""

    def __init__(self, rows: list[tuple[int, int, bytes, str | None]]):
        self.sizes: dict[int, tuple[np.ndarray, dict]] = {}
        for size, window, text, item in rows:
            if size not in self.sizes:
                self.sizes[size] = np.zeros(1 << 24, bool), defaultdict(list)
            table, items = self.sizes[size]
            table[window & 0xFFFFFF] = True
            items[window].append((text, item))

    def hits(self, data: np.ndarray, part) -> Iterator[tuple[int, int, str | None]]:
        """First word, size and item of every occurrence of a window in a chunk of texts."""
        for size, (table, items) in self.sizes.items():
            hashed = runs(part.hashes, size)
            found = np.flatnonzero(table[(hashed & np.uint64(0xFFFFFF)).astype(np.int64)])
            row = np.searchsorted(part.bounds, found, "right")
            for at in found[found + size <= part.bounds[row]].tolist():
                for text, item in items.get(int(hashed[at].view(np.int64)), ()):
                    if text == _window(data, part, at, size):
                        yield at, size, item


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Return for every document its words inside benchmark windows, and the items these come from.

    Words are runs of ASCII letters, digits and non-ASCII characters, without ASCII case. The
    columns are ``id_col``, ``n_words``, ``hits`` (number, start and end in code points of each
    such word) and ``items`` (distinct ids as strings, sorted). A null text has no words. Windows
    of an item without an id hit words but add nothing to ``items``. Other columns are ignored.
    """
    windows = materialize(benchmark_windows(benchmark, item_col, item_text_col), "benchmark")
    narrow = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = documents.schema[id_col].dataType.simpleString()
    slices = max(1, math.ceil(windows.rows / WINDOWS_AT_ONCE))

    def scan(number: int) -> DataFrame:
        own = windows.df.filter(F.expr(f"pmod(xxhash64(window), {slices}) = {number}")).toArrow()
        shared = documents.sparkSession.sparkContext.broadcast(own)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _Index([*zip(*(c.to_pylist() for c in shared.value.columns), strict=True)])
            for batch in batches:
                data, offsets = utf8(batch.column(1))
                for part in words(data, offsets, ALNUM):
                    hit, items = set(), defaultdict(set)
                    for at, size, item in index.hits(data, part):
                        hit.update(range(at, at + size))
                        if item is not None:
                            items[int(np.searchsorted(part.bounds, at, "right")) - 1].add(item)
                    places = [[] for _ in range(part.last - part.first)]
                    at = np.array(sorted(hit), np.int64)
                    rows = np.searchsorted(part.bounds, at, "right") - 1
                    for row in np.unique(rows).tolist():
                        own, first = at[rows == row], int(offsets[part.first + row])
                        points = np.concatenate([[0], np.cumsum((data[first:int(offsets[part.first + row + 1])] & 0xC0) != 0x80)])
                        low, high = points[part.starts[own] + part.base - first], points[part.ends[own] + part.base - first]
                        places[row] = [{"word": w, "start": a, "end": b} for w, a, b in zip((own - part.bounds[row]).tolist(), low.tolist(), high.tolist(), strict=True)]
                    struct = pa.list_(pa.struct([("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(part.first, part.last - part.first), pa.array(np.diff(part.bounds), pa.int64()), pa.array(places, struct),
                        pa.array([sorted(items[i]) for i in range(len(places))], pa.list_(pa.string())), batch.column(2).slice(part.first, part.last - part.first)], ["id", "n_words", "hits", "items", "mark"])

        return narrow.withColumn("mark", F.xxhash64("text")).mapInArrow(tidy(search), f"id {kind}, n_words long, hits {HITS}, items array<string>, mark long")

    found = scan(0)
    if slices > 1:
        parts = [scan(i).filter("size(hits) > 0") for i in range(1, slices)]
        more = parts[0]
        for part in parts[1:]:
            more = more.unionByName(part)
        more = more.groupBy("id", "mark").agg(F.flatten(F.collect_set("hits")).alias("more_hits"), F.flatten(F.collect_set("items")).alias("more_items"))
        found = found.join(more.withColumnsRenamed({"id": "other", "mark": "other_mark"}), F.col("id").eqNullSafe(F.col("other")) & (F.col("mark") == F.col("other_mark")), "left").select(
            "id", "n_words", *[F.array_sort(F.array_distinct(F.concat(c, F.coalesce(f"more_{c}", F.array())))).alias(c) for c in ("hits", "items")])
    return found.select(F.col("id").alias(id_col), "n_words", "hits", "items")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents without any ten-word benchmark window, with all their columns.

    An item of fewer words may be a common phrase, which does not make a document a copy of the
    benchmark: such items are cut from the text, and the document stays. A row is judged by its
    text alone: null and empty texts stay, repeated rows share a fate.
    """
    count = F.size(F.filter(F.split("text", r"[\x00-\x7F&&[^A-Za-z0-9]]+"), lambda word: word != ""))
    items = benchmark.select("item_id", "text").filter("text is not null").withColumn("short", count < WINDOW_WORDS)
    benchmark, short = items.filter("not short"), items.filter("short")
    key = F.struct(F.xxhash64(text_col), F.hash(text_col), F.length(text_col))
    judged = documents.select(key.alias("key"), F.col(text_col).alias("text"))
    found = materialize(find_contamination(judged, benchmark, "key").filter("size(hits) > 0").select("key").distinct(), "contaminated")
    side = F.broadcast(found.df) if found.rows <= BROADCAST_KEYS else found.df
    kept = documents.join(side, key == side["key"], "left_anti")
    return kept if short.isEmpty() else _cut_rows(kept, short, text_col)


def _cut_rows(documents: DataFrame, benchmark: DataFrame, text_col: str) -> DataFrame:
    """All rows and columns, with the words inside benchmark windows cut from the text."""
    whole = documents.select(F.struct(*map(F.col, documents.columns)).alias("row"), F.col(text_col).alias("text"))
    found = find_contamination(whole, benchmark, "row")
    text = F.col("row").getField(text_col)
    cut = F.when(F.size("hits") > 0, F.udf(remove_spans, "string")(text, "hits")).otherwise(text)
    return found.select(*[(cut if c == text_col else F.col("row").getField(c)).alias(c) for c in documents.columns])


def cut_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the text of every document without the words inside benchmark windows."""
    found = find_contamination(documents, benchmark, id_col, text_col).filter("size(hits) > 0").select(F.col(id_col).alias("id"), "hits")
    cut = F.udf(remove_spans, "string")
    return (documents.select(id_col, text_col).join(found, F.col(id_col) == F.col("id"), "left")
            .select(id_col, F.when(F.col("hits").isNull(), F.col(text_col)).otherwise(cut(text_col, "hits")).alias(text_col)))


def remove_spans(text: str | None, hits: list | None) -> str | None:
    """The text without the hit words and what stands between neighbours among them."""
    if not hits:
        return text
    kept, end, word = [], 0, -2
    for hit in hits:
        if hit["word"] != word + 1:
            kept.append(text[end:hit["start"]])
        word, end = hit["word"], hit["end"]
    return "".join([*kept, text[end:]])

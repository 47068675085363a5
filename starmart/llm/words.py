"""Hashes of words and word runs, computed over whole Arrow batches of text.

Python loops over words are the slow part of corpus jobs, so the functions here work on
the UTF-8 bytes of many texts at once. All word classes used in this package separate
words by ASCII characters only, which makes the byte view exact.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 21
TEXTS_AT_ONCE = 1000


def byte_class(separators: bytes) -> np.ndarray:
    """A table of 256 booleans: true for every byte that belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


# Letters, digits and every non-ASCII character.
ALNUM = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
# Everything but white space.
VISIBLE = byte_class(b" \t\n\v\f\r")
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_WEIGHTS = (np.random.default_rng(20_240_501).integers(0, 2**63, 64, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for factor in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection, so it adds no collisions)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


_KEPT: dict[str, Callable] = {}


def kept_between_tasks(make: Callable) -> Callable:
    """Like ``functools.cache``, for what a Python worker keeps until it gets a task of another kind."""
    _KEPT[make.__name__] = cache(make)
    return _KEPT[make.__name__]


def forget_others(kept: str | None) -> None:
    """Free what earlier tasks of this worker kept, but for ``kept``."""
    for name, made in _KEPT.items():
        if name != kept:
            made.cache_clear()


def tidy(function: Callable, keeps: str | None = None) -> Callable:
    """The function for ``mapInArrow``, returning freed memory to the system when a task ends.

    Python workers live on between tasks, beside others on the same machine. ``keeps`` names what the function
    made with ``kept_between_tasks`` and uses again in its next task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others(keeps)
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
        if trim:
            trim(0)

    return run


def prepare_session(spark: SparkSession) -> None:
    """Settings for tables of texts: Python workers find this package, and take few rows at a time.

    Rows of text are thousands of times larger than those that Arrow's default of 10,000 rows in a
    batch is made for. A session's own smaller number stays.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = spark.sparkContext.environment.get("PYTHONPATH") or os.environ.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, known]))
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= TEXTS_AT_ONCE:
        spark.conf.set(rows, TEXTS_AT_ONCE)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Words of the rows ``first`` to ``last`` (exclusive) of a batch.

    ``hashes``, ``starts`` and ``ends`` (bytes, relative to ``base``) have an entry for each
    word; the words of row ``first + i`` are ``bounds[i]`` to ``bounds[i + 1]``.
    """

    first: int
    last: int
    base: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Iterator[Words]:
    """Split texts into words of lower-cased (A-Z) characters of a ``byte_class``.

    Rows come in chunks of about ``CHUNK_BYTES``, so memory does not grow with the batch;
    a longer text is a chunk of its own.
    """
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        base = int(offsets[first])
        part = data[base:int(offsets[last])]
        cuts = offsets[first:last + 1] - base
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = kind[part]
        begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        at = cuts[(cuts > 0) & (cuts < len(part))]
        at = at[inside[at] & inside[at + 1]]  # a word ends where its text ends
        begins[at] = stops[at] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        power, inverse = _powers(1 << max(21, int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_LOWER[part] * power[:len(part)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
        yield Words(first, last, base, hashes, starts, ends, np.searchsorted(starts, cuts))
        first = last


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words, by the run's first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total += hashes[i:i + count] * _WEIGHTS[i]
    return mix(total)

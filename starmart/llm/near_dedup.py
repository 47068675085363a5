"""Near-duplicate detection with one-permutation MinHash.

One hash per shingle fills all bins of a signature (optimal densification lends empty bins
the value of another bin), bins are banded into buckets, and each bucket proposes a star of
links around its smallest document, so the number of proposals grows with the bucket and not
with its square. Proposals are confirmed on full shingle sets. Where stars leave several
groups in one bucket, the pairs across groups are compared inside the join, and only those that
can be links leave it, to be confirmed too. No bucket is capped.

Sets are compared by parity sketches first: each shingle flips one bit, so the bits in which two
sketches differ are a lower bound on the shingles that only one set has. This turns away nearly all
other pairs and never a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.words import VISIBLE, mix, runs, tidy, utf8, words
from starmart.sources.sinks import Stored, discard, materialize

SHINGLE = 5
SIMILARITY_PERCENT = 75
BINS, BAND_ROWS = 128, 4
SKETCH_BITS = 2048
# Ids of up to this many documents (about 16 MB) are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The first row of each chunk of texts, and the sorted distinct shingle hashes of its rows."""
    data, offsets = utf8(column)
    for part in words(data, offsets, VISIBLE):
        hashed, sets = runs(part.hashes, SHINGLE), []
        for low, high in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist(), strict=True):
            if high - low >= SHINGLE:
                sets.append(np.unique(hashed[low:high - SHINGLE + 1]))
            else:
                sets.append(runs(part.hashes[low:high], high - low) if high > low else hashed[:0])
        yield part.first, sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One-permutation MinHash: the least hash of each bin; an empty bin borrows another's.

    Rows of empty sets hold zeros.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    cell = np.repeat(np.arange(len(sets)), sizes) * BINS + (flat >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))  # sets are sorted, so a bin's first hash is its least
    out = np.zeros(len(sets) * BINS, np.uint64)
    full = np.zeros(len(sets) * BINS, bool)
    out[cell[first]], full[cell[first]] = flat[first], True
    empty = np.flatnonzero(~full & np.repeat(sizes > 0, BINS))
    turn = 0
    while len(empty):
        turn += 1
        probe = mix((empty % BINS).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) % np.uint64(BINS)
        source = empty // BINS * BINS + probe.astype(np.int64)
        found = full[source]
        out[empty[found]] = out[source[found]]
        empty = empty[~found]
    return out.reshape(len(sets), BINS)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, which of ``SKETCH_BITS`` bits an odd number of its shingles fall on."""
    sizes = [len(s) for s in sets]
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    cell = np.repeat(np.arange(len(sets)), sizes) * SKETCH_BITS + (flat & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    odd = np.bincount(cell, minlength=len(sets) * SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(odd.reshape(len(sets), SKETCH_BITS), axis=1).view(np.uint64)


def _longs(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(values.astype(np.uint64).view(np.int64).ravel()))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in shingle_sets(batch.column(1)):
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            bins = signatures(sets)
            weights = np.array([0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
            grouped = bins.reshape(len(sets), -1, BAND_ROWS)
            bands = mix((grouped * weights).sum(axis=2, dtype=np.uint64) + np.arange(grouped.shape[1], dtype=np.uint64))
            ids = np.zeros((2, len(sets)), np.uint64)
            for i, s in enumerate(sets):
                ids[0, i], ids[1, i] = s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s)) if len(s) else 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), pa.array(sizes), pa.array(ids[0].view(np.int64)), pa.array(ids[1].view(np.int64)), _longs(bands), _longs(sketches(sets))],
                ["id", "n", "set_a", "set_b", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in shingle_sets(batch.column(1)):
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))], ["id", "shingles"])


def _may_link() -> F.Column:
    """Whether rows ``a`` and ``b`` can be similar enough, by their sizes and sketches."""
    differ = " + ".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(SKETCH_BITS // 64))
    return F.expr(f"{100 + SIMILARITY_PERCENT} * greatest(abs(n_a - n_b), {differ}) <= {100 - SIMILARITY_PERCENT} * (n_a + n_b)")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(one, "a").join(two, "b")
            .filter(100 * shared >= SIMILARITY_PERCENT * (F.size("sa") + F.size("sb") - shared)).select("a", "b"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

    Words are runs without white space, compared without ASCII case; a text of fewer than five
    words is one shingle. Returns for every row ``id_col`` (a long), ``n_shingles`` and
    ``component_id``, the least id reachable over links. Texts that are null or without words
    are linked with nothing. A row without an id has no component. Rows that share an id
    count as one document. Other columns are ignored.
    """
    narrow = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marks = materialize(narrow.mapInArrow(tidy(_fingerprints), "id long, n long, set_a long, set_b long, bands array<long>, sketch array<long>"), "fingerprints").df
    known = marks.filter("id is not null and n > 0")
    # Exact copies of a set are one node from here on, named by the least id.
    copies = materialize(known.groupBy("set_a", "set_b", "n").agg(F.min("id").alias("node")), "copies").df
    nodes = known.join(copies.select(F.col("node").alias("id"), "set_a", "set_b", "n"), ["id", "set_a", "set_b", "n"]).dropDuplicates(["id", "set_a", "set_b"])
    # Every node of a bucket, if the bucket has others.
    banded = nodes.select("id", F.explode("bands").alias("bucket"))
    heads = banded.groupBy("bucket").agg(F.min("id").alias("head"), F.max("id").alias("last")).filter("head < last").drop("last")
    members = materialize(banded.join(heads, "bucket"), "buckets")

    def known_as(name: str) -> DataFrame:
        return nodes.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    ids = materialize(members.df.select("id").distinct(), "bucketed")
    wanted = F.broadcast(ids.df) if ids.rows <= BROADCAST_IDS else ids.df
    sets = materialize(narrow.join(wanted, "id", "left_semi").mapInArrow(tidy(_sets), "id long, shingles array<long>"), "sets")

    def confirm(pairs: DataFrame, tag: str) -> Stored:
        likely = pairs.join(known_as("a"), "a").join(known_as("b"), "b").filter(_may_link()).select("a", "b")
        return materialize(_confirmed(likely, sets.df), tag)

    def grouped(found: DataFrame) -> Stored:
        return materialize(connected_components(found), "groups")

    # A document tries its least bucket head first, and the other heads only if they are in other groups by then.
    stars = members.df.filter("id <> head")
    links = confirm(stars.groupBy("id").agg(F.min("head").alias("a")).select("a", F.col("id").alias("b")), "star-links").df
    groups = grouped(links)
    group = lambda name: groups.df.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
    apart = (stars.select("head", "id").distinct().join(group("head"), "head", "left").join(group("id"), "id", "left")
             .filter("coalesce(of_head, head) <> coalesce(of_id, id)").select(F.col("head").alias("a"), F.col("id").alias("b")))
    more = confirm(apart, "star-links")
    if more.rows:
        links = links.unionByName(more.df)
        groups = grouped(links)

    # Buckets that the stars left in several groups: pairs across groups.
    placed = members.df.join(groups.df, F.col("id") == F.col("node"), "left").select("bucket", "id", F.coalesce("component", "id").alias("group"))
    split = placed.groupBy("bucket").agg(F.min("group").alias("g"), F.max("group").alias("h")).filter("g < h").select("bucket")
    rest = materialize(placed.join(split, "bucket").join(nodes.select("id", "n", "sketch"), "id"), "split-buckets")
    side = lambda name: rest.df.select(F.col("bucket").alias(f"bucket_{name}"), F.col("group").alias(f"group_{name}"), F.col("id").alias(name),
                                       F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    across = side("a").join(side("b"), F.expr("bucket_a = bucket_b and group_a < group_b") & _may_link()).select("a", "b").distinct()
    more = materialize(_confirmed(across, sets.df), "cross-links")
    if more.rows:
        groups = grouped(links.unionByName(more.df))
    for table in (members, ids, sets, rest):
        discard(table)
    component = (copies.withColumnRenamed("node", "least").join(groups.df, F.col("least") == F.col("node"), "left")
                 .select("set_a", "set_b", "n", F.coalesce("component", "least").alias("component_id")))
    return (marks.select("id", "n", "set_a", "set_b").join(component, ["set_a", "set_b", "n"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the least id.

    All columns stay. Of rows that share an id one stays too. Rows without an id are all kept.
    """
    groups = near_duplicates(documents, id_col, text_col).select(F.col(id_col).alias("id"), "component_id").filter("id is not null")
    seen = materialize(groups.groupBy("id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("rows")).filter("id <> component_id or rows > 1"), "dropped")
    side = F.broadcast(seen.df) if seen.rows <= BROADCAST_IDS else seen.df
    same = F.col(id_col).cast("long") == side["id"]
    kept = documents.join(side, same, "left_anti")
    repeated = side.filter("id = component_id")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(documents.join(repeated, F.col(id_col).cast("long") == repeated["id"], "left_semi").dropDuplicates([id_col]))

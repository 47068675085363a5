"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised by its own centroids, and a pair of centroids is a cell. A query
walks the pairs by summed distance with a heap until the cells it has passed hold a set share
of all rows, and the rows of these cells are ranked by their exact distance. The share is set on the
sample that also gives the centroids, so that the cells passed hold nearly all true neighbours.

Rows and queries meet in blocks: all cells of one first-half centroid, split where they hold many
rows, against at most ``BLOCK_QUERIES`` queries. No task's work grows with the table.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.words import tidy
from starmart.sources.sinks import materialize

NEIGHBOURS = 10
# Rows that the centroids and the share are fitted on; every row is indexed.
SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 200
# Share of the sample's true neighbours that must lie in the cells passed.
COVERED = 0.98
BLOCK_ROWS, BLOCK_QUERIES = 10_000, 2_000


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1), 0)


def centroids(rows: np.ndarray, count: int, turns: int = 12) -> np.ndarray:
    """K-means from evenly spaced rows; an empty cluster keeps its centre."""
    centres = rows[np.linspace(0, len(rows) - 1, count).astype(int)].copy()
    for _ in range(turns):
        own = squared_distances(rows, centres).argmin(1)
        for k in np.unique(own):
            centres[k] = rows[own == k].mean(0)
    return centres


def walk(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of places by rising sum of their distances (multi-sequence traversal)."""
    one, two = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    heap, seen = [(first[one[0]] + second[two[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield one[i], two[j]
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(one) and b < len(two) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (first[one[a]] + second[two[b]], a, b))


class MultiIndex:
    """The centroids of both halves, and the share of rows a query has to pass."""

    def __init__(self, sample: np.ndarray, count: int):
        self.half = max(1, sample.shape[1] // 2)
        self.centres = [centroids(part, min(count, len(sample))) for part in self._halves(sample)]
        cells = self.cells(sample)
        held = self.held(cells)
        needed = []
        for at in np.linspace(0, len(sample) - 1, min(SAMPLE_QUERIES, len(sample))).astype(int):
            near = squared_distances(sample[at:at + 1], sample)[0]
            near[at] = np.inf
            near = cells[np.argpartition(near, min(NEIGHBOURS, len(near) - 1))[:NEIGHBOURS]]
            passed, before = {}, 0
            for i, j in walk(*self.query(sample[at:at + 1])):
                passed[i * len(self.centres[1]) + j] = before
                before += held[i, j]
            needed += [passed[c] for c in near.tolist()]
        self.share = float(np.quantile(needed, COVERED)) / len(sample)

    def _halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, :self.half], rows[:, self.half:]

    def query(self, row: np.ndarray) -> list[np.ndarray]:
        return [squared_distances(part, c)[0] for part, c in zip(self._halves(row), self.centres, strict=True)]

    def cells(self, rows: np.ndarray) -> np.ndarray:
        one, two = (squared_distances(part, c).argmin(1) for part, c in zip(self._halves(rows), self.centres, strict=True))
        return one * len(self.centres[1]) + two

    def held(self, cells: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
        """Rows in each cell."""
        shape = [len(c) for c in self.centres]
        return np.bincount(cells, counts, minlength=shape[0] * shape[1]).reshape(shape)


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", neighbours: int = NEIGHBOURS) -> DataFrame:
    """For each row that ``is_query`` chooses, its nearest other rows by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` (the distance in double precision),
    nearest first, ties to the smaller id. Rows take no part if their id or vector is null, if all components
    are 0, if one is null or not finite, or if the vector's length is not the table's commonest. With
    no such rows, or a single one, the result is empty. Other columns are ignored.
    """
    valid = vectors.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).filter(
        "forall(vector, x -> x is not null and abs(x) < double('Infinity')) and exists(vector, x -> x <> 0)")
    sizes = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"query_id {kind}, rank int, id {kind}, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    width, total = sizes[0]
    valid = valid.filter(F.size("vector") == width)
    sample = np.stack([np.array(r[0]) for r in valid.orderBy(F.xxhash64("id"), "vector").select("vector").limit(SAMPLE_ROWS).collect()])
    index = MultiIndex(sample, 2 ** max(2, min(10, round(math.log2(2 * total**0.25)))))
    shared = vectors.sparkSession.sparkContext.broadcast(index)
    seconds = len(index.centres[1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.cells(rows), pa.int64())], ["id", "vector", "asks", "cell"])

    placed = materialize(valid.mapInArrow(tidy(place), f"id {kind}, vector array<double>, asks boolean, cell long"), "vectors").df
    counts = placed.groupBy("cell").agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).toPandas()  # a row for each cell
    held = index.held(counts["cell"].to_numpy(), counts["n"].to_numpy())
    blocks = np.maximum(1, np.ceil(held.sum(axis=1) / BLOCK_ROWS)).astype(int).tolist()
    groups = max(1, math.ceil(int(counts["asking"].sum()) / BLOCK_QUERIES))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each query and first-half centroid whose cells it passes."""
        index = shared.value
        for batch in batches:
            rows, passed = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, width), []
            for at in range(len(rows)):
                lists, before = {}, 0.0
                for i, j in walk(*index.query(rows[at:at + 1])):
                    # Enough for all asked neighbours, and the query itself, whatever the share.
                    if before > max(index.share * total, neighbours + 1):
                        break
                    before += held[i, j]
                    if held[i, j]:
                        lists.setdefault(i, []).append(i * seconds + j)
                passed += [(at, i, cells) for i, cells in lists.items()]
            at, unit, cells = zip(*passed, strict=True) if passed else ((), (), ())
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(at, pa.int64())) for c in batch.columns), pa.array(unit, pa.int32()), pa.array(cells, pa.list_(pa.int64()))], ["query_id", "vector", "unit", "cells"])

    every = lambda c: F.explode(F.sequence(F.lit(0), c - 1))
    parts = F.get(F.array(*map(F.lit, blocks)), F.col("unit"))
    own = lambda column, count: F.pmod(F.xxhash64(column), count).cast("int")
    asking = (placed.filter("asks").select("id", "vector").mapInArrow(tidy(visit), f"query_id {kind}, vector array<double>, unit int, cells array<long>")
              .withColumn("asked", own("query_id", F.lit(groups))).withColumn("block", every(parts)))
    held_rows = (placed.select("id", "vector", "cell", (F.col("cell") / seconds).cast("int").alias("unit"))
                 .withColumn("block", own("id", parts)).withColumn("asked", every(F.lit(groups))))

    def rank(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            rows = rows.sort_values(["cell", "id"])
            ids, cell, points = rows["id"].to_numpy(), rows["cell"].to_numpy(), np.stack(rows["vector"])
            for query, vector, cells in zip(queries["query_id"], queries["vector"], queries["cells"], strict=True):
                at = np.flatnonzero(np.isin(cell, cells) & (ids != query))
                score = np.sqrt(((points[at] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], score))[:neighbours]
                found.append(pd.DataFrame({"query_id": query, "id": ids[at][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["unit", "block", "asked"]
    near = held_rows.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(rank, f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias(id_col), "score")

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.sources.sinks import Stored, discard, materialize


def _towards_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and itself.

    ``larger`` moves the neighbours above the node; otherwise the ones below it and the
    node itself move. Both keep the graph's components.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger \
        else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    joined = both.join(least, F.col("a") == F.col("node"))
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("m").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the least node reachable, for every linked node.

    ``links`` has two columns of ids in either order. Links are replaced in turns by links to
    smaller nodes until only stars around each component's least node are left; the number of
    turns grows with the logarithm of the longest chain. Each turn is stored, so a lost
    executor repeats one turn at most. The least node itself is part of the result; an id
    linked only to itself, or to a null, is not.
    """
    def store(found: DataFrame) -> tuple[Stored, dict]:
        """The stored links, and marks that tell whether two tables of links are the same."""
        seen = Observation(f"links-{uuid.uuid4().hex}")
        marks = F.expr("bit_xor(xxhash64(a, b))").alias("mark"), F.sum(F.expr("xxhash64(b, a) % 1000003")).alias("total")
        return materialize(found.observe(seen, F.count("*").alias("rows"), *marks), "links"), seen.get

    a, b = links.columns
    current, state = store(links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b")
                           .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while current.rows:
        after, now = store(_towards_least(_towards_least(current.df, True), False))
        discard(current)
        current = after
        if now == state:
            break
        state = now
    stars = current.df
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

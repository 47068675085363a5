"""Trees of any depth in few rounds, and subtrees as ranges of numbers.

A walk down needs a join for each level. Here every node keeps a link to an ancestor instead, and each round follows
two links at once, so the distance doubles: a chain of 10,000 nodes takes 15 rounds. No paths are stored; a row stays
as narrow as it began. Ids are taken as unique; of a repeated one only the row with the least parent counts.

Numbered in the order of a walk that finishes each branch before the next, everyone below a node fills one range. A
question about a subtree is then a filter on a stored column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.sinks import discard, materialize

# Bits of monotonically_increasing_id() that hold the row number inside a partition.
_ROW_BITS = 33


def climb(nodes: DataFrame, id_col: str, parent_col: str, value_col: str | None = None) -> DataFrame:
    """Follow every node's chain of parents up to its root.

    Returns the nodes that hang from a root (a row without a parent): ``id_col``, ``parent_col``, ``depth`` (1 at a
    root), ``root_id``, ``size`` (nodes in its subtree, itself included) and ``total``, the sum of ``value_col`` over
    the chain, both ends included. Nodes on a loop, with a missing parent or below such nodes are left out.

    A node with a huge number of others below it is no hot spot: their sizes are summed in each task first, and Spark
    splits the join on their common ancestor.
    """
    least = F.min(F.struct(F.col(parent_col).alias("parent"), (F.col(value_col) if value_col else F.lit(0)).cast("long").alias("value")))
    state = nodes.groupBy(F.col(id_col).alias("id")).agg(least.alias("row")).select(
        "id", "row.parent", F.col("row.parent").alias("up"), F.col("id").alias("root"), F.lit(1).alias("depth"),
        F.lit(1).cast("long").alias("size"), F.col("row.value").alias("total"))
    stored, done = materialize(state, "tree-links"), -1
    while True:
        finished = stored.df.filter("up IS NULL").count()
        if finished in (done, stored.rows):
            break
        done = finished
        rows = stored.df
        going = rows.filter("up IS NOT NULL")
        above = rows.select(F.col("id").alias("_id"), F.col("up").alias("_up"), F.col("root").alias("_root"),
                            F.col("depth").alias("_depth"), F.col("total").alias("_total"))
        moved = going.join(above, F.col("up") == F.col("_id")).select(
            "id", "parent", F.col("_up").alias("up"), F.col("_root").alias("root"), (F.col("depth") + F.col("_depth")).alias("depth"),
            "size", (F.col("total") + F.col("_total")).alias("total"))
        # A link spans as many levels as a node has counted below it, so the next ones are exactly those that link to it.
        gained = going.groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("_more"))
        after = rows.filter("up IS NULL").unionByName(moved).join(gained, "id", "left").withColumn(
            "size", F.col("size") + F.coalesce("_more", F.lit(0))).drop("_more")
        before, stored = stored, materialize(after, "tree-links")
        discard(before)
    return stored.df.filter("up IS NULL").select(F.col("id").alias(id_col), F.col("parent").alias(parent_col), "depth",
                                                 F.col("root").alias("root_id"), "size", "total")


def running_total(rows: DataFrame, order_by: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows before each one in the order of ``order_by``.

    Sums run inside range partitions; what comes before a partition is broadcast, one row for each.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    stored = materialize(ordered.withColumn("_at", F.monotonically_increasing_id()), "running-total").df.withColumn(
        "_part", F.shiftright("_at", _ROW_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("_part").agg(F.sum(value).alias("_sum")).select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = F.sum(value).over(Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1))
    return (stored.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(F.broadcast(parts), "_part")
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_part", "_at", "_before", "_inside"))


def subtree_ranges(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Number the nodes so that everyone below a node follows it at once.

    Returns ``id_col``, ``depth``, ``position`` (from 1, without gaps) and ``last_position``, the greatest position in the
    node's subtree. Nodes of one parent, and the roots, come in ascending order of ids. Node b is below node a exactly
    if its position is above a's position and at most a's ``last_position``.
    """
    tree = climb(nodes, id_col, parent_col).drop("total")
    # A node comes one place after its parent and after the subtrees of the nodes before it with the same parent.
    ordered = running_total(tree, [parent_col, id_col], "size", "_sum")
    first = ordered.groupBy(F.col(parent_col).alias("_parent")).agg(F.min("_sum").alias("_first"))
    placed = ordered.join(first, F.col(parent_col).eqNullSafe(F.col("_parent"))).withColumn("_step", F.col("_sum") - F.col("_first") + 1)
    return climb(placed, id_col, parent_col, "_step").select(
        id_col, "depth", F.col("total").alias("position"), (F.col("total") + F.col("size") - 1).alias("last_position"))


def subtree(ranges: DataFrame, id_col: str, node_id: int) -> DataFrame:
    """The rows of a node and of everyone below it; none if the tree lacks the node.

    Only the node's own range passes through the Spark driver; the filter on positions reaches the scan.
    """
    own = ranges.filter(F.col(id_col) == node_id).select("position", "last_position").first()
    return ranges.filter(F.col("position").between(*own) if own else F.lit(False))


def chain_above(ranges: DataFrame, id_col: str, node_id: int) -> DataFrame:
    """The rows of a node and of everyone above it."""
    own = ranges.filter(F.col(id_col) == node_id).select("position").first()
    return ranges.filter((F.col("position") <= own[0]) & (F.col("last_position") >= own[0]) if own else F.lit(False))

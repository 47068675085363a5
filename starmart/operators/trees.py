"""Walks over trees stored as adjacency lists (``id``, nullable ``parent``).

Spark has no recursive DataFrame operator that copes with large or damaged trees, so
the walks here are frontier loops: one join per tree level between the current level
(the frontier) and the edge table. Each frontier is stored as a Parquet table in the
shared checkpoint folder (``materialize``), which cuts the lineage (no plan grows with
the depth) and keeps the finished levels safe if an executor is lost. The loop stops
when a level comes back empty; the only value that reaches the Spark driver per level
is the frontier's row count, observed on the write itself.

Each level is a stored table of known size, so Spark chooses the join of each step itself:
a small level is broadcast, a large one is shuffled on the parent key, where adaptive
execution splits a parent with a huge number of children. The edge table is never
collected or copied: each level re-reads its narrow projection from the source.

A walk has no depth limit. A downward walk from the roots (rows with a null parent) cannot
enter a cycle when ids are unique, because a node on a cycle has no root above it.
Self-parents, cycles, missing parents and everything below them are therefore never
reached. Where ids repeat, every row of a repeated id is a node, its children are taken
once per level, and a branch ends at an id that is already on its path, so loops end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.sinks import materialize


def _dedupe(names: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    return seen


def has_repeated_ids(nodes: DataFrame, id_col: str) -> bool:
    """Whether an id occurs twice (one small aggregate job)."""
    return not nodes.groupBy(id_col).count().filter(F.col("count") > 1).isEmpty()


def walk_down(nodes: DataFrame, id_col: str, parent_col: str, label_col: str | None = None,
              keep: Sequence[str] = (), parent_attrs: Sequence[str] = (),
              root_attrs: Sequence[str] = (), start_ids: Sequence[int] | None = None) -> DataFrame:
    """Walk from every root down to its descendants, one level at a time.

    With ``start_ids``, the walk starts from those nodes instead of the roots (depth 1,
    paths and ``root_id`` relative to them); the caller must know they are not on a loop.

    Returns one row per reached node with the columns ``id_col``, ``parent_col``, the
    ``keep`` columns, ``depth`` (1 at a root), ``path_ids`` (root-first array of ids),
    ``path_labels`` (root-first array of ``label_col`` values, when given), ``root_id``,
    ``root_<a>`` for each of ``root_attrs`` (taken from the root) and ``parent_<a>`` for
    each of ``parent_attrs`` (taken from the direct parent; null at a root).
    """
    attrs = _dedupe(list(keep) + list(parent_attrs) + list(root_attrs))
    label = [F.col(label_col).alias("_label")] if label_col else []
    edges = nodes.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_parent"),
                         *label, *[F.col(a) for a in attrs if a not in (id_col, parent_col)])
    repeats = has_repeated_ids(edges, "_id")

    own_attrs = [a for a in attrs if a not in (id_col, parent_col)]
    renamed = {id_col: "_id", parent_col: "_parent"}
    starts = (F.col("_parent").isNull() if start_ids is None
              else F.col("_id").isin([int(i) for i in start_ids]))
    roots = edges.filter(starts).select(
        "_id", "_parent", *own_attrs,
        F.lit(1).alias("depth"),
        F.array(F.col("_id")).alias("path_ids"),
        *([F.array(F.col("_label")).alias("path_labels")] if label_col else []),
        F.col("_id").alias("root_id"),
        *[F.col(renamed.get(a, a)).alias(f"root_{a}") for a in root_attrs],
        *[F.lit(None).cast(nodes.schema[a].dataType).alias(f"parent_{a}")
          for a in parent_attrs],
    )
    frontier, rows, _ = materialize(roots, "walk-level")
    levels = [frontier]
    carried_root = [f"root_{a}" for a in root_attrs]
    while rows > 0:
        above = frontier.dropDuplicates(["_id"]) if repeats else frontier
        parents = above.select(
            F.col("_id").alias("_pid"), F.col("depth").alias("_pdepth"),
            F.col("path_ids").alias("_pids"),
            *([F.col("path_labels").alias("_plabels")] if label_col else []),
            "root_id", *carried_root,
            *[F.col(renamed.get(a, a)).alias(f"_pa_{a}") for a in parent_attrs],
        )
        joined = edges.join(parents, edges["_parent"] == parents["_pid"], "inner")
        if repeats:
            joined = joined.filter(~F.array_contains("_pids", F.col("_id")))
        children = joined.select(
            "_id", "_parent", *own_attrs,
            (F.col("_pdepth") + 1).alias("depth"),
            F.array_append(F.col("_pids"), F.col("_id")).alias("path_ids"),
            *([F.array_append(F.col("_plabels"), F.col("_label")).alias("path_labels")]
              if label_col else []),
            "root_id", *carried_root,
            *[F.col(f"_pa_{a}").alias(f"parent_{a}") for a in parent_attrs],
        )
        frontier, rows, _ = materialize(children, "walk-level")
        if rows > 0:
            levels.append(frontier)
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    renames = {"_id": id_col, "_parent": parent_col}
    return out.select(*[F.col(c).alias(renames.get(c, c)) for c in out.columns])


def walk_up(nodes: DataFrame, id_col: str, parent_col: str, start: DataFrame | Sequence[int],
            keep: Sequence[str] = ()) -> DataFrame:
    """Follow parent links upward from the ids in ``start``.

    ``start`` is a one-column DataFrame of ids, or a short list of ids; a list becomes a
    filter on the first level, which reaches the Parquet scan as a pushed-down ``In``.

    Returns ``start_id``, ``id_col``, ``parent_col``, the ``keep`` columns and ``level``
    (1 for the start node, 2 for its parent, ...). A chain stops after a node whose
    parent is null, names no node, or names a node already on the chain, so loops end.
    """
    keep = [k for k in keep if k not in (id_col, parent_col)]
    edges = nodes.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_parent"), *keep)
    if isinstance(start, DataFrame):
        first = start.select(F.col(start.columns[0]).alias("_start"))
        begin = edges.join(first, edges["_id"] == first["_start"], "inner")
    else:
        ids = [int(i) for i in start]
        begin = (nodes.filter(F.col(id_col).isin(ids))
                 .select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_parent"), *keep)
                 .withColumn("_start", F.col("_id")))
    frontier, rows, _ = materialize(begin.select(
        "_start", "_id", "_parent", *keep, F.lit(1).alias("level"),
        F.array(F.col("_id")).alias("_seen")), "walk-up-level")
    levels = [frontier]
    while rows > 0:
        step = frontier.filter(F.col("_parent").isNotNull()).select(
            "_start", F.col("_parent").alias("_next"), F.col("level").alias("_plevel"), "_seen")
        joined = edges.join(step, edges["_id"] == step["_next"], "inner")
        nxt = joined.filter(~F.array_contains(F.col("_seen"), F.col("_id"))).select(
            "_start", "_id", "_parent", *keep, (F.col("_plevel") + 1).alias("level"),
            F.array_append(F.col("_seen"), F.col("_id")).alias("_seen"))
        frontier, rows, _ = materialize(nxt, "walk-up-level")
        if rows > 0:
            levels.append(frontier)
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out.select(F.col("_start").alias("start_id"), F.col("_id").alias(id_col),
                      F.col("_parent").alias(parent_col), *keep, "level")


def unreached_nodes(nodes: DataFrame, reached: DataFrame, id_col: str,
                    parent_col: str) -> DataFrame:
    """Nodes that a downward walk did not reach, each with one reason.

    Reasons, first match wins: ``self_reference`` (the parent is the node itself),
    ``missing_parent`` (the parent id names no node), ``unreachable`` (on a loop or below
    a broken node).
    """
    ids = nodes.select(F.col(id_col).alias("_known")).distinct()
    unreached = nodes.select(id_col, parent_col).join(
        reached.select(id_col), on=id_col, how="left_anti")
    with_parent = unreached.join(ids, unreached[parent_col] == ids["_known"], "left")
    reason = (F.when(F.col(parent_col) == F.col(id_col), F.lit("self_reference"))
              .when(F.col("_known").isNull(), F.lit("missing_parent"))
              .otherwise(F.lit("unreachable")))
    return with_parent.select(id_col, parent_col, reason.alias("reason"))


def subtree_totals(reached: DataFrame, id_col: str, measures: dict) -> DataFrame:
    """Aggregate measures of every reached node over its whole subtree, itself included.

    Each node contributes to every id on its root-first path, so the work is one explode
    (as many rows as the sum of depths) and one aggregate with map-side combining; a root
    with a third of all nodes below it is pre-aggregated in every task.
    ``measures`` maps output names to aggregate expressions over the node's columns.
    """
    exploded = reached.select(F.explode("path_ids").alias(id_col), *[
        c for c in reached.columns if c not in (id_col, "path_ids", "path_labels")])
    return exploded.groupBy(id_col).agg(*[e.alias(n) for n, e in measures.items()])

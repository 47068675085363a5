"""Merkle manifest of a table: a digest of every row, of every part and of the whole, with a proof for each row.

Each row is a leaf. The leaves of a part stand in the order of their ids; two neighbours at a time become one node,
level by level, until the part's own digest is left, and the digests of the parts become the root in the same way.
Whoever holds the root can check a single row with the siblings on its way up, without the other rows.

Leaves are grouped by superblocks, stretches of the tree that one task reduces. Their tops are the leaves of the next
round, so a few rounds are enough for any table. Then every superblock meets the outer nodes that its rows need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.loading import number_rows
from starmart.sources.sinks import materialize

# A superblock has 2 ** LEVELS leaves.
LEVELS = 10
# Shares into which the rows of a part are split where they meet the part's totals.
SHARES = 128
NODES = "part string, at long, total long, digest string"
OUTER = "part string, at long, path array<string>, subroot string, root string"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values: F.Column) -> F.Column:
    """SHA-256 of the values in order: each ``-`` if null, else its length in UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def climb(nodes: list[str], levels: int, whole: bool) -> list[list[str]]:
    """The nodes of a superblock level by level; ``whole`` if its tree has no other, so that one node ends it."""
    rows = [nodes]
    while len(rows[-1]) > 1 if whole else len(rows) <= levels:
        rows.append([_digest("".join(rows[-1][i:i + 2])) for i in range(0, len(rows[-1]), 2)])
    return rows


def way_up(rows: list[list[str]], at: int) -> list[str]:
    """The siblings of leaf ``at``: ``<`` and a digest on its left, ``>`` on its right, ``-`` where a node has none."""
    path = []
    for row in rows[:-1]:
        other = at ^ 1
        path.append("-" if other >= len(row) else ("<" if at & 1 else ">") + row[other])
        at >>= 1
    return path


def fold(digest: str, path: Iterable[str]) -> str:
    """The root that a leaf's digest leads to with the siblings of its path."""
    for step in path:
        digest = _digest(step[1:] + digest if step[0] == "<" else digest + step[1:])
    return digest


def _reduce(nodes: DataFrame, levels: int) -> DataFrame:
    """The top of every superblock, numbered as leaves of the next round."""
    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = int(rows["total"].iloc[0])
        digest = climb(rows.sort_values("at")["digest"].tolist(), levels, total <= 1 << levels)[-1][0]
        return pd.DataFrame([(key[0], key[1], -(-total >> levels), digest)], columns=["part", "at", "total", "digest"])

    return nodes.select("part", "at", "total", "digest", F.shiftright("at", levels).alias("block")).groupBy("part", "block").applyInPandas(top, NODES)


def _rounds(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes of each round, up to one node for each part."""
    most = leaves.agg(F.max("total")).first()[0] or 0
    rounds = [leaves]
    while len(rounds) == 1 or most > 1:
        rounds.append(materialize(_reduce(rounds[-1], levels), "manifest-nodes").df)
        most = -(-most >> levels)
    return rounds


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's place ``at`` in its part, from 0, and the part's ``total``."""
    rows = number_rows(nodes, "_row", ["part", *order], -1)
    # A part may hold most rows, so each part's line is repeated for every share of them.
    parts = rows.groupBy("part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("total")).withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    shared = rows.withColumn("_share", (F.col("_row") % SHARES).cast("int"))
    return shared.join(parts, ["part", "_share"]).withColumn("at", F.col("_row") - F.col("_first")).drop("_row", "_first", "_share")


def _outer(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """Join the outer nodes of every superblock to its own ones: what each node needs from outside its tree."""
    def extend(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own, above = own.sort_values("at"), above.iloc[0]
        rows = climb(own["digest"].tolist(), levels, own["total"].iloc[0] <= 1 << levels)
        return pd.DataFrame({"part": own["part"], "at": own["at"], "path": [[*way_up(rows, i), *above["path"]] for i in range(len(own))],
                             "subroot": above["subroot"], "root": above["root"]})

    return _blocks(nodes, levels).cogroup(outer.groupBy("part", "at")).applyInPandas(extend, OUTER)


def _blocks(nodes: DataFrame, levels: int):
    return nodes.withColumn("block", F.shiftright("at", levels)).groupBy("part", "block")


def prove_rows(rows: DataFrame, id_col: str, part_col: str, columns: Sequence[str], received: dict[str, str] | None = None,
               with_paths: bool = False, levels: int = LEVELS) -> DataFrame:
    """Digest and prove every row, and check it as it was received.

    ``columns`` make the leaf, in this order. ``received`` names, for columns that were sent along, the columns that
    hold them as they arrived; the others count as arrived unchanged. Parts are the values of ``part_col``, ordered
    by their UTF-8 bytes, null first. Returns ``id_col``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of the
    siblings from the leaf to the root, left to right), ``folded_root`` (from the leaf as received) and ``verified``;
    ``with_paths`` adds the siblings themselves.

    Nulls are values of their own in every column. A row without an id comes first in its part. Rows that share an id
    follow each other by their leaves; equal rows are leaves of their own. Other columns are not read, whatever their
    names. An empty table gives an empty result.
    """
    got = [F.col((received or {}).get(c, c)) for c in columns]
    # A part's name, made so that null comes before every text.
    part = F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit(""))
    leaves = _numbered(rows.select(F.col(id_col).alias("id"), part.alias("part"), row_digest(*map(F.col, columns)).alias("digest"),
                                   row_digest(*got).alias("arrived")), ["id", "digest"])
    rounds = _rounds(leaves, levels)
    parts = _numbered(rounds[-1].select(F.lit("").alias("part"), F.col("part").alias("name"), "digest"), ["name"])
    above = _rounds(parts, levels)
    outer = above[-1].select("part", "at", F.array().cast("array<string>").alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(above[:-1]):
        outer = _outer(nodes, outer, levels)
    outer = outer.drop("part", "subroot").join(parts.select("at", "name", "digest"), "at").select(
        F.col("name").alias("part"), F.lit(0).cast("long").alias("at"), "path", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(rounds[1:-1]):
        outer = _outer(nodes, outer, levels)

    def finish(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own, above = own.sort_values("at"), above.iloc[0]
        tree = climb(own["digest"].tolist(), levels, own["total"].iloc[0] <= 1 << levels)
        paths = [[*way_up(tree, i), *above["path"]] for i in range(len(own))]
        folded = [fold(leaf, path) for leaf, path in zip(own["arrived"], paths, strict=True)]
        out = pd.DataFrame({"id": own["id"], "leaf": own["digest"], "subroot": above["subroot"], "root": above["root"],
                            "proof_sha256": [_digest("".join(step[1:] for step in path)) for path in paths],
                            "folded_root": folded, "verified": [x == above["root"] for x in folded]})
        return out.assign(path=paths) if with_paths else out

    kind = rows.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    proved = _blocks(leaves, levels).cogroup(outer.groupBy("part", "at")).applyInPandas(finish, schema + ", path array<string>" * with_paths)
    return proved.withColumnRenamed("id", id_col)

"""Manifests: every digest equals that of a plain tree, and altered rows are found."""

from __future__ import annotations

import hashlib
import random

import pytest

from starmart.llm.manifest import fold, prove_rows


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top node, and for each leaf its siblings from left to right, level by level."""
    proofs: list[list[str]] = [[] for _ in nodes]
    groups = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        after, joined = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i:i + 2]
            for k in range(len(run)):
                for member in groups[i + k]:
                    proofs[member] += run[:k] + run[k + 1:]
            after.append(digest("".join(run)))
            joined.append([m for g in groups[i:i + 2] for m in g])
        nodes, groups = after, joined
    return nodes[0], proofs


def expected(rows: list[tuple]) -> dict:
    parts = sorted({r[1] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    own = {}
    for part in parts:
        members = sorted((r for r in rows if r[1] == part), key=lambda r: (r[0] is not None, r[0] or 0))
        leaves = [leaf(*r[:3]) for r in members]
        own[part] = (members, leaves, *tree(leaves))
    root, outer = tree([own[p][2] for p in parts])
    return {r[0]: (own[p][1][i], own[p][2], root, digest("".join(own[p][3][i] + outer[k])))
            for k, p in enumerate(parts) for i, r in enumerate(own[p][0])}


@pytest.mark.parametrize("levels", [2, 10])
def test_equals_a_plain_tree(spark, levels):
    rng = random.Random(levels)
    names = [None, "", "en", "é", "z", "Z", "\U0001f600", "￿"]
    rows = [(i, rng.choice(names[:rng.choice([3, 8])]), rng.choice([None, "", "text é", "x" * 50_000]), None if i % 11 == 0 else i) for i in rng.sample(range(1000), 90)] + [(None, "en", "no id", 5)]
    rows = [(*r, r[3] if r[3] is None or r[0] is None or r[0] % 5 else r[3] + 1) for r in rows]
    table = spark.createDataFrame(rows, "id long, part string, text string, n long, digest long").repartition(4)
    found = prove_rows(table, "id", "part", ["id", "part", "text"], with_paths=True, levels=levels).collect()
    plain = expected(rows)
    assert {r["id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found} == plain
    assert all(r["verified"] and r["folded_root"] == fold(r["leaf"], r["path"]) == r["root"] for r in found)
    altered = prove_rows(table, "id", "part", ["id", "n"], {"n": "digest"}, levels=levels).collect()
    assert {r["id"] for r in altered if not r["verified"]} == {r[0] for r in rows if r[3] != r[4]}


def test_few_rows(spark):
    """No rows, one row, and equal rows."""
    assert prove_rows(spark.createDataFrame([], "id long, part string"), "id", "part", ["id"]).collect() == []
    one = prove_rows(spark.createDataFrame([(1, "a")], "id long, part string"), "id", "part", ["id"]).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] == leaf(1) and one["proof_sha256"] == digest("")
    three = prove_rows(spark.createDataFrame([(1, "a")] * 3, "id long, part string"), "id", "part", ["id"]).collect()
    assert len(three) == 3 and all(r["verified"] and r["root"] == tree([leaf(1)] * 3)[0] for r in three)

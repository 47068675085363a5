"""Trees in few rounds: depths, sizes and ranges equal those of a plain walk, however deep the tree is."""

from __future__ import annotations

import random
import sys

import pytest

from starmart.operators import hierarchy, tree_ranges
from starmart.plans import hierarchies


def walk(rows: list[tuple[int, int | None]]) -> dict[int, tuple[int, int, int, int]]:
    """Depth, root, position and last position of every node that a root reaches."""
    below: dict[int | None, list[int]] = {}
    for node, parent in sorted(rows):
        below.setdefault(parent, []).append(node)
    out, at = {}, 0

    def visit(node: int, depth: int, root: int) -> None:
        nonlocal at
        at += 1
        own = at
        for child in below.get(node, []):
            visit(child, depth + 1, root)
        out[node] = (depth, root, own, at)

    for root in below.get(None, []):
        visit(root, 1, root)
    return out


def forest(seed: int, size: int) -> list[tuple[int, int | None]]:
    """Trees with a hub that holds a third of all nodes, a long chain, loops and missing parents."""
    rng = random.Random(seed)
    ids = rng.sample(range(10 * size), size)
    rows = [(ids[0], None)]
    for i in range(1, size):
        parent = None if rng.random() < 0.02 else ids[0] if i % 3 == 0 else ids[i - 1] if i < size // 3 else rng.choice(ids[:i])
        rows.append((ids[i], parent))
    rows += [(-1, -1), (-2, -3), (-3, -2), (-4, -3), (-5, -99), (-6, -5)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_ranges_match_a_plain_walk(spark, seed):
    rows = forest(seed, 300)
    nodes = spark.createDataFrame(rows, "node int, boss int").repartition(3)
    plain = walk(rows)
    ranges = tree_ranges.subtree_ranges(nodes, "node", "boss").cache()
    assert {r["node"]: (r["depth"], r["position"], r["last_position"]) for r in ranges.collect()} == {n: (d, a, b) for n, (d, _, a, b) in plain.items()}
    climbed = {r["node"]: (r["depth"], r["root_id"], r["size"]) for r in tree_ranges.climb(nodes, "node", "boss").collect()}
    assert climbed == {n: (d, root, b - a + 1) for n, (d, root, a, b) in plain.items()}
    for node in random.Random(seed).sample(sorted(plain), 5):
        _, _, low, high = plain[node]
        assert {r["node"] for r in tree_ranges.subtree(ranges, "node", node).collect()} == {n for n, p in plain.items() if low <= p[2] <= high}
        assert {r["node"] for r in tree_ranges.chain_above(ranges, "node", node).collect()} == {n for n, p in plain.items() if p[2] <= low <= p[3]}
    assert tree_ranges.subtree(ranges, "node", -1).isEmpty() and tree_ranges.chain_above(ranges, "node", -99).isEmpty()


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    stored = []
    plain = tree_ranges.materialize
    monkeypatch.setattr(tree_ranges, "materialize", lambda df, tag: stored.append(tag) or plain(df, tag))
    chain = spark.range(1, 10_001).selectExpr("id AS node", "nullif(id - 1, 0) AS boss")
    last = tree_ranges.climb(chain, "node", "boss").orderBy("node", ascending=False).first()
    assert (last["node"], last["depth"], last["root_id"], last["size"]) == (10_000, 10_000, 1, 1)
    assert len(stored) <= 15 and sys.getrecursionlimit() < 10_000  # a walk by levels would take 10,000


def test_empty_and_repeated_nodes(spark):
    assert tree_ranges.subtree_ranges(spark.createDataFrame([], "node long, boss long"), "node", "boss").isEmpty()
    twice = spark.createDataFrame([(1, None), (2, 1), (2, 1), (3, 2)], "node long, boss long")
    assert sorted(map(tuple, tree_ranges.subtree_ranges(twice, "node", "boss").collect())) == [(1, 1, 1, 3), (2, 2, 2, 3), (3, 3, 3, 3)]


def test_stored_branches_equal_walks(spark, sf_small, tmp_path):
    hierarchies.employee_subtree_ranges(spark, sf_small, f"{tmp_path}/ranges")
    stored = spark.read.parquet(f"{tmp_path}/ranges")
    employees = spark.read.parquet(f"{sf_small}/raw_employees.parquet")
    for node in (1, 2, 40):
        walked = {(r["employee_id"], r["depth"]) for r in hierarchy.employee_descendants(employees, node).collect()}
        assert {(r["employee_id"], r["depth"]) for r in tree_ranges.subtree(stored, "employee_id", node).collect()} == walked

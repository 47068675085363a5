"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starmart.llm.components import connected_components
from starmart.llm.near_dedup import drop_near_duplicates, near_duplicates, signatures, sketches


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in texts.items()}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if i < j and a and 100 * len(a & b) >= 75 * len(a | b) and least[i] != least[j]:
                    least[i] = least[j] = min(least[i], least[j])
                    changed = True
    return least


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "ONE  two", 5: "one two three", 6: "É x", 7: "é x"}
    base = [word() for _ in range(60)]
    passage = [word() for _ in range(50)]
    for i in range(10, 50):  # copies of one text with more and more changes, so chains occur
        own = list(base)
        for _ in range(rng.randint(0, 3)):
            own[rng.randrange(len(own))] = word()
        out[i] = " ".join(own)
    for i in range(50, 80):  # different texts that share a long passage
        out[i] = " ".join([word() for _ in range(40)] + passage)
    out[90] = "\n".join(base).upper()
    return out


def test_groups_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, component_id string, n long").repartition(3)
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == groups(texts)
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(shingles(t)) for i, t in texts.items()}


def test_one_document_of_each_group_stays(spark, texts):
    rows = [*texts.items(), (3, texts[3]), (None, "one two"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r["doc_id"] for r in drop_near_duplicates(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted({i for i, c in groups(texts).items() if i == c})
    assert kept.count(None) == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0 and drop_near_duplicates(docs).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 900, dtype=np.uint64) * np.uint64(2)
    bins = signatures([np.sort(pool[:600]), np.sort(pool[300:]), np.sort(pool[:2]), pool[:0]])
    assert abs((bins[0] == bins[1]).mean() - 300 / 900) < 0.15
    assert set(bins[2]) == set(pool[:2]) and not bins[3].any()


def test_sketches_bound_the_difference():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2**63, 500, dtype=np.uint64)
    for size in (0, 1, 30, 400):
        a, b = sketches([pool[:450], np.concatenate([pool[size:450], pool[450:]])])
        differ = np.unpackbits((a ^ b).view(np.uint8)).sum()
        assert 0.8 * (size + 50) <= differ <= size + 50


def test_long_chain_and_star_are_one_component_each(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}

"""Languages, scores, shards and nearest vectors: held-out accuracy and comparisons with plain code."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import language_id, lm_scoring, nearest, sharding

SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "sul"], "bb": ["thr", "ock", "ing", "wel", "ard"], "cc": ["éu", "ñor", "lla", "ció", "que"]}


def text(rng: random.Random, language: str, words: int = 40) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def pages(spark):
    rng, rows = random.Random(8), []
    for i in range(600):  # one declaration in ten is wrong
        own = rng.choice([*SYLLABLES])
        said = own if i % 10 else rng.choice([*SYLLABLES])
        rows.append((i, text(rng, own), said.upper() + "-XX", f"{own}{i % 3}.example", own, own))
    rows += [(1000, None, "aa", None, None, "und"), (1001, "1234 ...", "aa", "aa0.example", "aa", "und"), (1002, "zqxjzv " * 30, None, None, None, "und"),
             (1003, text(rng, "bb"), None, None, None, "bb"), (1003, text(rng, "bb"), "?!", "new.example", "bb", "bb"), (1004, "x", None, "cc1.example", "cc", "cc")]
    return spark.createDataFrame(rows, "id long, text string, declared string, host string, language string, truth string").repartition(4)


def test_languages_are_right_despite_wrong_declarations(pages):
    found = language_id.identify_languages(pages, "text", "declared", "host", F.substring_index("host", ".", -1))
    assert found.columns == ["id", "text", "declared", "host", "truth", "language", "language_probability", "language_known"]
    rows = found.collect()
    assert len(rows) == 606 and [r["id"] for r in rows if r["language"] != r["truth"]] == []
    assert all(r["language_known"] == (r["truth"] != "und") for r in rows)
    bare = language_id.identify_languages(pages, "text")
    assert {r["language"] for r in bare.collect()} == {"und"} and bare.limit(0).count() == 0
    assert language_id.identify_languages(pages.limit(0), "text", "declared", "host").count() == 0


@pytest.mark.parametrize("others", [600, 1500])
def test_rarely_declared_languages_keep_their_label(spark, others, monkeypatch):
    """Whatever the size of the corpus, and beside more codes than there may be models."""
    rng = random.Random(others)
    rows = [(i, text(rng, "aa"), "aa") for i in range(others)] + [(-1 - i, text(rng, "aa", 20), "sco-GB") for i in range(4)]
    rows += [(10_000 + i, text(rng, "aa"), "".join(rng.choices("qxz", k=3))) for i in range(300)]
    monkeypatch.setattr(language_id, "MODELS", 3)
    docs = spark.createDataFrame(rows, "id long, text string, lang string").repartition(4)
    found = {r["id"]: r for r in language_id.identify_languages(docs, "text", "lang").collect()}
    assert all(found[-1 - i]["language"] == "sco" and not found[-1 - i]["language_known"] for i in range(4))
    assert all(found[i]["language"] == "aa" and found[i]["language_known"] for i in range(others)) and len(found) == len(rows)


def test_rare_languages_have_models(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, "aa"), "aa") for i in range(2000)] + [(i, text(rng, "cc"), "cc" if i < 2006 else None) for i in range(2000, 2008)]
    rows += [(3000 + i, text(rng, "aa"), "und") for i in range(30)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string").repartition(3)
    found = {r["id"]: r["language"] for r in language_id.identify_languages(docs, "text", "lang").collect()}
    assert found == {i: "cc" if 2000 <= i < 2008 else "aa" for i in found} and len(found) == len(rows)


def test_scores_separate_held_out_documents(spark):
    rng, rows, good = random.Random(9), [], []
    for i in range(600):
        kind = "aa" if i % 2 else "bb"
        rows.append((i, text(rng, kind)))
        if i % 2 and i < 300:
            good.append((i,))
    rows += [(900, None), (901, " "), (902, "once"), (1, rows[1][1])]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, difference double").repartition(3)
    wanted = spark.createDataFrame([*good, (None,), good[0]], "doc_id long")
    scores = lm_scoring.score_documents(docs, wanted).collect()
    assert len(scores) == len(rows)
    by_id = {r["doc_id"]: r["difference"] for r in scores}
    assert max(by_id[i] for i in range(301, 600, 2)) < min(by_id[i] for i in range(300, 600, 2))
    assert by_id[900] is None and by_id[901] is None and by_id[902] is not None
    assert lm_scoring.score_documents(docs.limit(0), wanted).count() == 0
    assert all(r["target_loss"] is not None for r in lm_scoring.score_documents(docs, wanted.limit(0)).filter("n_words > 0").collect())


def test_losses_equal_those_of_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", 3000)
    rng = random.Random(4)
    docs = {i: text(rng, "aa" if i % 3 else "bb", rng.randint(1, 60)).split() for i in range(80)}
    good = {i for i in docs if i % 4 == 0}
    count = lambda ids: (Counter(w for i in ids for w in docs[i]), Counter(p for i in ids for p in zip([None, *docs[i]], docs[i], strict=False)))
    vocabulary, size = len(count(docs)[0]), sum(len(docs[i]) for i in good)

    def loss(i: int, ids: set) -> float:
        (word, pair), total, scale = count(ids - {i}), 0.0, size / sum(len(docs[j]) for j in ids)
        for a, b in zip([None, *docs[i]], docs[i], strict=False):
            single = (word[b] * scale + 0.5) / (size + 0.5 * vocabulary)
            before = word[a] * scale
            total -= np.log(0.4 * single + 0.6 * (min(pair[a, b] * scale, before) + 0.5 * single) / (before + 0.5))
        return total / len(docs[i])

    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string").repartition(3)
    scores = lm_scoring.score_documents(rows, spark.createDataFrame([(i,) for i in good], "doc_id long")).collect()
    assert sorted(r["doc_id"] for r in scores) == [*docs]
    for r in scores:
        assert (r["target_loss"], r["background_loss"]) == pytest.approx((loss(r["doc_id"], good), loss(r["doc_id"], {*docs})))


def test_shards_are_even_and_move_little():
    names = [f"s{i}" for i in range(20)]
    table = sharding.fill_table(names)
    assert table == sharding.fill_table(names[::-1])
    counts = Counter(table)
    assert max(counts.values()) - min(counts.values()) <= 1
    fewer = sharding.fill_table(names[1:])
    assert sum(a != b for a, b in zip(table, fewer, strict=True) if a != "s0") < 0.15 * len(table)
    for wrong in ([], names * 1):
        with pytest.raises(ValueError):
            sharding.fill_table(wrong, 100)


def test_documents_with_one_key_share_a_shard(spark, tmp_path):
    docs = spark.createDataFrame([(i % 50, "t", "old") for i in range(100)] + [(None, None, None)] * 2, "doc_id long, text string, shard string")
    placed = sharding.place_documents(docs, ["a", "b", "c"])
    assert placed.columns == ["doc_id", "text", "slot", "shard"] and placed.count() == 102
    assert placed.groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).filter("n <> 1").isEmpty()
    assert sharding.place_documents(docs.limit(0), ["a"]).count() == 0
    sharding.write_shards(docs, str(tmp_path / "shards"), ["a", "b", "c"])
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 3


def test_cells_are_walked_by_rising_distance():
    rng = np.random.default_rng(1)
    one, two = rng.random(7), rng.random(5)
    order = [*nearest.walk(one, two)]
    assert len(set(order)) == 35
    sums = [one[i] + two[j] for i, j in order]
    assert sums == sorted(sums)


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 300)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(6)
    points = rng.normal(size=(30, 8))[rng.integers(0, 30, 2000)] + rng.normal(size=(2000, 8)) * 0.3
    points[500:900] = points[500]  # many copies of one vector
    points = points.astype(np.float32)
    odd = [(5000, None), (5100, [0.0] * 8), (5200, [1.0] * 7 + [None]), (5300, [float("nan")] * 8), (5400, [1.0, float("inf")] * 4), (5500, [1.0] * 3), (None, [1.0] * 8)]
    vectors = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)] + [(*o, 1) for o in odd], "vec_id long, embedding array<float>, rank int").repartition(3)
    got: dict[int, list] = {}
    for r in nearest.nearest_neighbours(vectors, F.expr("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    assert sorted(got) == [*range(0, 2000, 20)]
    found = 0
    for query, near in got.items():
        distance = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        true = sorted((d, i) for i, d in enumerate(distance.tolist()) if i != query)[:10]
        assert len(near) == 10 and near == sorted(near)
        assert all(d == distance[i] for d, i in near)
        found += len({i for _, i in near} & {i for _, i in true})
    assert found >= 0.95 * 10 * len(got)
    assert got[600] == [(0.0, i) for i in range(500, 510)]
    few = nearest.nearest_neighbours(vectors.filter("vec_id < 4"), F.col("vec_id") == 0)
    assert sorted(r["vec_id"] for r in few.collect()) == [1, 2, 3]
    for none in (vectors.filter("vec_id = 7"), vectors.filter("vec_id >= 5000"), vectors.limit(0)):
        assert nearest.nearest_neighbours(none, F.lit(True)).count() == 0

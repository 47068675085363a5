"""The corpus pipeline on a small table made for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices(["ta", "ri", "mo", "nel", "os"], k=rng.randint(1, 3)))
    text = lambda n: " ".join(word() for _ in range(n))
    clean = {i: text(60) for i in range(30)}
    leak = text(20)
    rows = [(i, t, "en", "a", len(t)) for i, t in clean.items()]
    rows += [(100, clean[3] + " extra", "en", "b", 1), (101, text(30) + " " + leak, "en", "b", 1), (102, "?!", "en", "b", 2), (103, None, None, None, None),
             (104, text(30) + " mail jo@mail.example.com", None, "a", 1)]  # an invented address
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept == [{*clean, 100, 101, 104}, {*clean, 101, 104}, {*clean, 104}, {*clean, 104}]
    last = docs.filter("doc_id = 104").first()
    assert last["text"].endswith(" mail [EMAIL]") and last["n_chars"] == len(last["text"]) and last["lang"] == "en"
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {i for r in packed for i in r["doc_ids"]} == {*clean, 104}


def test_documents_stay_when_no_model_can_judge_them(spark):
    rows = [(1, "some words", None), (2, "слова на другом языке " * 9, None), (3, "12 ... \u2014", None), (4, None, None)]
    schema = "doc_id long, text string, lang string, source string"
    docs = spark.createDataFrame([(*r, "a") for r in rows], schema)
    assert {r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 2}
    more = docs.unionByName(spark.createDataFrame([(i, "plain words of the common language", "en", "b") for i in range(10, 90)], schema))
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, more, "").collect()}
    assert kept == {1: "en", 2: None} | dict.fromkeys(range(10, 90), "en")


def test_sequences_hold_documents_of_one_identified_language(spark):
    rng = random.Random(2)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    kinds = {"en": ["the", "wha", "ough", "ing"], "es": ["ci\u00f3", "llo", "que", "ado"]}
    rows = [(i, text(kinds[lang]), lang, "a", 1) for i, lang in enumerate(["en", "es"] * 30)]
    rows += [(100, text(kinds["es"]), "en", "a", 1), (101, text(kinds["en"]), None, "a", 1)]  # declared wrongly, and not at all
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    packed = corpus_pipeline.pack_sequences(spark, corpus_pipeline.identify_language(spark, docs, ""), "").collect()
    want = {r[0]: r[2] for r in rows} | {100: "es", 101: "en"}
    assert {i: r["lang"] for r in packed for i in r["doc_ids"]} == want
    assert len({r["sequence_id"] for r in packed}) == len(packed)

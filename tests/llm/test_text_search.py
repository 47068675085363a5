"""Benchmark passages and personal data against plain regular expressions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from starmart.llm import decontamination, pii, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("at_once", [decontamination.WINDOWS_AT_ONCE, 15])
def test_contamination_matches_a_plain_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", at_once)
    item = "The quick brown fox jumps over the lazy dog, and then it sleeps for ñ days."
    items = [("a", item), ("b", "Tiny item"), ("c", None), ("d", "..."), ("a", item), (None, "eleven words that stand in no other item of this benchmark table")]
    docs = [(1, "x " + item.upper().replace("Ñ", "ñ") + " y"), (2, "the quick brown fox jumps over the lazy cat"), (3, "a tiny-item, TINY; item"), (4, None), (5, ""),
            (6, item[:55] + " " + item), (7, "z " * 5000 + item), (1, "a tiny item"), (8, "É " + items[-1][1])]
    found = decontamination.find_contamination(spark.createDataFrame([(*d, "q") for d in docs], "doc_id int, text string, hits string").repartition(2),
                                               spark.createDataFrame(items, "item_id string, text string"))
    windows: dict[tuple, set] = {}
    for name, text in items:
        words = WORD.findall(lower(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(name)
    want = []
    for name, text in docs:
        places = [*WORD.finditer(lower(text))]
        words, hit, items_hit = [m[0] for m in places], set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    items_hit |= names
        want.append((name, len(words), [(i, *places[i].span()) for i in sorted(hit)], sorted(n for n in items_hit if n)))
    assert sorted((r["doc_id"], r["n_words"], [*map(tuple, r["hits"])], r["items"]) for r in found.collect()) == sorted(want)


def test_contaminated_documents_or_passages_go(spark):
    bench = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "A. One two three four five six seven eight nine ten! B"), (2, "clean"), (None, None), (2, "clean")], "doc_id long, text string")
    assert sorted(map(repr, decontamination.drop_contaminated(docs, bench).collect())) == sorted(map(repr, docs.collect()[1:]))
    cut = {r["doc_id"]: r["text"] for r in decontamination.cut_contamination(docs, bench).collect()}
    assert cut == {1: "A. ! B", 2: "clean", None: None}
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == 4
    assert decontamination.find_contamination(docs.limit(0), bench).count() == 0


PATTERNS = [re.compile(p) for p in (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")]


def plain_spans(text: str) -> list:
    def valid(kind: int, own: str) -> bool:
        digits = re.sub("[^0-9]", "", own)
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return (True, lambda: all(int(p) <= 255 for p in own.split(".")), lambda: 14 <= len(digits) <= 19 and total % 10 == 0, lambda: 10 <= len(digits) <= 15)[kind] is True or (
            kind > 0 and (None, lambda: all(int(p) <= 255 for p in own.split(".")), lambda: 14 <= len(digits) <= 19 and total % 10 == 0, lambda: 10 <= len(digits) <= 15)[kind]())
    return sorted((*m.span(), k) for k, p in enumerate(PATTERNS) for m in p.finditer(text) if valid(k, m[0]))


def test_short_items_are_cut_and_their_documents_stay(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "We flew to New York, then home", 5), (1, "nothing here", 6), (None, f"so {passage} end", 7), (4, None, 8)], "doc_id long, text string, n int")
    bench = spark.createDataFrame([("a", "new york"), ("b", passage), ("c", None), ("d", "?")], "item_id string, text string")
    left = decontamination.drop_contaminated(docs, bench)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=lambda r: r[2]) == [(1, "We flew to , then home", 5), (1, "nothing here", 6), (4, None, 8)]


def test_exact_patterns_match_plain_search():
    rng = random.Random(5)  # random strings, no real data
    for _ in range(5000):
        text = "".join(rng.choice("ab1290.@+-( )é 4@..") for _ in range(rng.randint(0, 40)))
        assert pii.base_spans(text) == plain_spans(text), text
    assert pii.base_spans("+1 (555) 010-0199, 4111 1111 1111 1111") == plain_spans("+1 (555) 010-0199, 4111 1111 1111 1111") != []
    assert pii.base_spans("9" * 200_000 + "a" * 200_000 + "@") == []  # long runs take linear time


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Invented addresses and numbers. The first text has a card number and an address from the same place on.
    texts = ["4111111111111111@mail.example.com", "call +1 (555) 010-0199, +1 (555) 010-0198 or é jo@mail.example.com", "from 10.0.0.1 and 10.0.0.2, 10.0.0.3", "999.1.1.1", "", None]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in queries.personal_data(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for at, text in enumerate(texts):
        found = sorted((low, kind, high) for low, high, kind in plain_spans(text or ""))
        digest = hashlib.sha256(",".join(f"{pii.KINDS[kind]}:{low}:{high}" for low, kind, high in found).encode()).hexdigest()
        assert [got[at][f"n_{name}"] for name in pii.KINDS] == [sum(s[1] == i for s in found) for i in range(4)]
        assert got[at]["base_sha256"] == digest


def test_votes_tell_spelled_out_addresses_from_plain_text(spark):
    # Invented people and addresses.
    rows = [(i, f"write to p{i}@mail.example.com now") for i in range(60)] + [(i, f"call +1 (555) 010-{i:04}") for i in range(60, 120)]
    rows += [(200, "e-mail: jo.doe (at) example (dot) com"), (201, "we met at noon, dot by dot"), (202, None), (203, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    got = {r["doc_id"]: [(s["kind"], s["base"]) for s in r["spans"]] for r in pii.find_personal_data(docs).collect()}
    assert len(got) == len(rows) and got[0] == [(0, True)] and got[60] == [(3, True)]
    assert got[200] == [(0, False)] and got[201] == got[202] == got[203] == []
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns
    text = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert text[0] == "write to [EMAIL] now" and text[60] == "call [PHONE]" and text[200] == "e-mail: [EMAIL]"
    assert text[201] == rows[121][1] and text[202] is None and text[203] == ""
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_reliabilities_find_the_good_labelers():
    rng = np.random.default_rng(2)
    truth = rng.random(4000) < 0.4
    votes = np.stack([np.where(rng.random(4000) < right, truth, ~truth) for right in (0.95, 0.9, 0.6)], axis=1).astype(int)
    belief = pii.reliabilities(votes, np.ones(4000))
    assert ((belief > 0.5) == truth).mean() > 0.93
    chance = pii.train_classifier(votes[:2000], belief[:2000], np.ones(2000))(votes[2000:])
    assert ((chance > 0.5) == truth[2000:]).mean() > 0.93

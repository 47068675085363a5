"""Exact copies: groups equal those of a plain dictionary, whatever the size of keys and buckets."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from starmart.llm.exact_dedup import KEY_BITS, Text, exact_copies, one_space, split_buckets

SPACES = re.compile(r"[\x20\x09-\x0D]+")


def expected(rows: list[tuple]) -> set[tuple]:
    groups = defaultdict(list)
    for at, text in rows:
        groups[SPACES.sub(" ", text or "")].append(at)
    return {(at, min(ids), len(ids), at == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for at in ids}


@pytest.mark.parametrize(("key_bits", "bucket_bytes"), [(KEY_BITS, 1 << 22), (3, 1), (10, 200)])
def test_equals_a_plain_dictionary(spark, key_bits, bucket_bytes):
    rng = random.Random(key_bits)
    texts = [None, "", " ", "\n\n", "a b", "a  b", "a\tb", " a b", "a b\r\n", "a\x00b", "a\x0bb", "a\x1cb", "a b", "é", "é", "x" * 100_000] + [f"text {i}" for i in range(200)]
    rows = [(i, rng.choice(texts) if i % 3 else "the same text") for i in range(900)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(a, b, 1, "k") for a, b in rows], "doc_id int, text string, slot int, key string").repartition(5)
    assert {tuple(r) for r in exact_copies(table, key_bits=key_bits, bucket_bytes=bucket_bytes).collect()} == expected(rows)


def test_missing_and_repeated_ids(spark, tmp_path):
    rows = [(None, "a"), (None, "a"), (2, "b"), (2, "b"), (None, "b"), (2, "c")]
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string"), f"{tmp_path}/index").collect()
    assert sorted((r["text_sha256"], r["keep_id"] or 0, r["group_size"]) for r in found) == sorted(
        (hashlib.sha256(t.encode()).hexdigest(), 0 if t == "a" else 2, {"a": 2, "b": 3, "c": 1}[t]) for _, t in rows)
    assert sum(r["kept"] for r in found) == 3
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_buckets_split_only_where_they_are_overfull():
    rng = random.Random(5)
    keys = sorted([rng.getrandbits(KEY_BITS) for _ in range(500)] + [rng.getrandbits(40) for _ in range(500)] + [7] * 30)
    buckets = [*split_buckets((Text(k, k, [k], [1], b"xx") for k in keys), 2, 40)]
    assert [t.key for _, _, texts in buckets for t in texts] == keys
    ends = 0
    for prefix, depth, texts in buckets:
        low, high = prefix << KEY_BITS - depth, prefix + 1 << KEY_BITS - depth
        assert low >= ends and all(low <= t.key < high for t in texts)
        assert len(texts) <= 20 or len({t.key for t in texts}) == 1
        inside = sum(low ^ 1 << KEY_BITS - depth <= k < (low ^ 1 << KEY_BITS - depth) + (1 << KEY_BITS - depth) for k in keys)
        assert depth == 2 or len(texts) + inside > 20  # it was split because both halves together were too large
        ends = high


def test_white_space():
    for text in ["", " ", " a", "a ", "\ta\n\nb\x0c", "a b", "  ", "\x1ca"]:
        assert one_space(text.encode()).decode() == SPACES.sub(" ", text)

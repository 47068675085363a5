"""Tokens, packing and token files: exact ids, tight packing, exact round trips."""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import packing, token_store
from starmart.llm.tokens import Encoder, tokenizer_path

ODD = ["", None, "  a  b ", " x", "a \n b\n\n c", "a<|endoftext|> b <|endoftext|>", "a\x1c b \x1c c", "\x85 q \x85w", " 　a it's 'll  don't  ", "é ​ b \xa0 c",
       "x" * 300 + " " + "é" * 99, "the same words the same words"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_gives_the_tokenizer_s_ids(plain):
    encoder = Encoder(tokenizer_path())
    for _ in range(3):  # pieces are kept from the second batch on
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(ODD)] == [*map(plain, ODD)]


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = packing.best_fit(np.array([6, 5, 4, 3, 2, 10]), 10)
    assert len(set(bins)) == 3 and bins[0] == bins[2] and offsets[2] == 6
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 101, 3000)
    bins, offsets = packing.best_fit(lengths, 100)
    open_bins: list[int] = []  # the same rule by a plain search
    for size in sorted(lengths.tolist(), reverse=True):
        fits = [i for i, left in enumerate(open_bins) if left >= size]
        if fits:
            open_bins[min(fits, key=open_bins.__getitem__)] -= size
        else:
            open_bins.append(100 - size)
    assert bins.max() + 1 == len(open_bins)
    for b in range(bins.max() + 1):
        own = sorted(zip(offsets[bins == b], lengths[bins == b], strict=True))
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 100


def test_packing_keeps_every_token(spark, plain):
    rows = [(i, t, 1) for i, t in enumerate([*ODD, "long words " * 3000])] + [(0, "twice", 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, piece int").repartition(3)
    pieces = packing.pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces["offset"] == pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]).all()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 2048
    long = pieces[pieces["doc_id"] == len(ODD)].sort_values("piece")
    ids = np.array([*plain("long words " * 3000), 0], "<u4")
    assert long["length"].tolist() == [len(ids) % 2048, *[2048] * (len(ids) // 2048)]
    assert long["ids_crc32"].tolist() == [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(long["start"], long["length"], strict=True)]
    sequences = packing.packed_sequences(docs).collect()
    tokens = sorted(t for r in sequences for t in r["tokens"])
    assert tokens == sorted(t for _, text, _ in rows for t in [*plain(text), 0])
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_code_lengths_are_optimal_and_limited():
    rng = np.random.default_rng(4)
    counts = (rng.pareto(0.5, 300) * 3).astype(np.int64)
    heap = [(int(c), i) for i, c in enumerate(counts[counts > 0])]
    heapq.heapify(heap)
    total = 0
    while len(heap) > 1:  # Huffman's own construction, without a limit
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        total += a[0] + b[0]
        heapq.heappush(heap, (a[0] + b[0], len(counts) + total))
    free = token_store.code_lengths(counts, 60)
    assert (free * counts).sum() == total
    short = token_store.code_lengths(counts, 9)
    assert short.max() <= 9 and (2.0 ** -short[counts > 0].astype(float)).sum() <= 1
    assert (short * counts).sum() >= total and not short[counts == 0].any()
    assert token_store.code_lengths(np.array([0, 5])).tolist() == [0, 1] and token_store.code_lengths(np.zeros(2, int)).tolist() == [0, 0]


def test_codes_round_trip():
    rng = np.random.default_rng(5)
    sizes = np.array([1, 256, 257, 3, 1000])
    ids = np.minimum(rng.pareto(0.4, sizes.sum()), 5000).astype(np.int64)
    bits = token_store.code_lengths(np.bincount(ids))
    payload, held, marks = token_store.encode_ids(ids, sizes, bits, token_store.code_words(bits))
    assert sum(held) == len(payload)
    assert (token_store.decode_ids(payload, sizes, held, marks, token_store.decoding_table(bits)) == ids).all()


def test_token_files_round_trip(spark, plain, tmp_path):
    rows = [(100 - i, t, 0) for i, t in enumerate([*ODD, "many words " * 5000])] + [(None, "no id", 0), (90, "the same id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    token_store.write_tokens(docs, str(tmp_path / "files"))
    got = token_store.read_tokens(spark, str(tmp_path / "files")).orderBy("start").collect()
    want = sorted((-1 if i is None else i, [*plain(t), 2]) for i, t, _ in rows)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["tokens"]) for r in got) == want
    assert [r["doc_id"] for r in got[1:]] == sorted(i for i, *_ in rows if i is not None)
    assert [r["start"] for r in got] == np.cumsum([0, *[r["n_tokens"] for r in got]])[:-1].tolist()
    assert all(zlib.crc32(np.array(r["tokens"], "<u4").tobytes()) == r["ids_crc32"] for r in got)
    token_store.write_tokens(docs.limit(0), str(tmp_path / "none"))
    assert token_store.read_tokens(spark, str(tmp_path / "none")).count() == 0

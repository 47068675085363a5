"""Aligned tokens: groups, links and counts equal those of a plain walk over both token lists."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm.alignment import PIECE_FILE, align_tokens
from starmart.llm.tokens import tokenizer_path

ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a\n b\n\n c ", "<|endoftext|> a<|endoftext|>", "<s> </s> <unk>", "a ▁ b", "▁", "naïve café 12345 don't", "日本語のテキスト　です", "\x00 \x1c x",
       "é" * 300, "word " * 500, "the cat\tsat  on   the mat.  ", "\U0001f600\U0001f468‍\U0001f469 ok", "<0x41> b"]


@pytest.fixture(scope="module")
def plain():
    """Tokens of a text as (id, bytes), by the first and the second tokenizer."""
    first, second = Tokenizer.from_file(tokenizer_path()), SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    first.encode_special_tokens = True
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:  # the same ids, with their bytes
        own = {int(i): base64.b64decode(token) for token, i in map(bytes.split, ranks)}

    def tokens(text: str) -> tuple[list, list]:
        a, b = [(i, own[i]) for i in first.encode(" " + text, add_special_tokens=False).ids], []
        for i in second.encode(text):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        return a, b

    return tokens


def expected(texts: list[str | None], tokens) -> list[tuple]:
    found, count = [], Counter()
    for text in texts:
        a, b = tokens(text) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            found.append((0, 0, [], []))
            continue
        spans, ends = [], []
        for side in (a, b):
            at = 0
            spans.append([(i, at, at := at + len(x)) for i, x in side])
            ends.append({e for _, _, e in spans[-1]})
        links, low = [], 0
        for i, s, e in spans[0]:
            while spans[1][low][2] <= s:
                low += 1
            k = low
            while k < len(spans[1]) and spans[1][k][1] < e:
                links.append((i, spans[1][k][0]))
                k += 1
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in spans))
            start = end
        found.append((len(a), len(b), groups, links))
        count.update(set(links))
    highest = defaultdict(int)
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    return [(a, b, len(groups), len(links), sum(count[x] == highest[x[0]] for x in links), sum(count[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, groups, links in found]


@pytest.mark.parametrize(("chunk_bytes", "runs_at_once"), [(1 << 24, 64), (400, 3)])
def test_equals_a_plain_walk(spark, sf_small, plain, chunk_bytes, runs_at_once):
    rng = random.Random(3)
    texts = ODD + [r["text"][:rng.choice([50, 3000])] for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").limit(60).collect() if r["text"]]
    rng.shuffle(texts)
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id int, text string, run int, part string").repartition(3)
    found = {r["doc_id"]: r for r in align_tokens(table, chunk_bytes=chunk_bytes, runs_at_once=runs_at_once).collect()}
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(found[i][n] for n in names) for i in range(len(texts))] == expected(texts, plain)


def test_empty_table_and_repeated_rows(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    twice = align_tokens(spark.createDataFrame([(None, "one word"), (None, "one word")], "doc_id long, text string")).collect()
    assert len(twice) == 2 and all(r["count_sum"] == 2 * r["n_links"] and r["n_best"] == r["n_links"] for r in twice)

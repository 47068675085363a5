"""How the tokens of two tokenizers line up on the same texts, and how many documents link each pair of ids.

Tokens are linked where their bytes overlap. Spaces before words cut both token streams, so each distinct word is
aligned once and documents are put together from words.

Pairs are counted as in an external sort. Each chunk of documents gives one compressed run of (first id, second id,
documents) for every residue of the first id. Runs are merged side by side, a limited number at a time, until one
merge per residue sees all documents of a pair. As pairs come in the order of their first id, the highest count of
that id is known as soon as its last pair has passed, and both go back to each run in the run's own order.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tokens import tokenizer_path
from starmart.llm.words import kept_between_tasks, tidy
from starmart.sources.sinks import materialize

PIECE_FILE = "piece_bpe_32k.model"
RESIDUES = 32
# Runs that one task merges, pairs in a block of a run, and bytes of text in a chunk.
RUNS_AT_ONCE = 64
BLOCK_PAIRS = 1 << 16
CHUNK_BYTES = 1 << 24
# Words that a Python process keeps aligned (about 350 bytes each).
KEPT_WORDS = 400_000
# A pair of ids as one number: the first id, then 24 bits of the second.
_SHIFT = 24
_CUT = re.compile(r"(?<! )(?= \S)")
_OPEN_SPACE = re.compile(r" (?:\s|$)")
TOTALS = ("n_a", "n_b", "n_groups", "n_links")
CHUNK = "run long, ids array<long>, " + "".join(f"{t} array<long>, " for t in TOTALS) + "groups_sha256 array<string>, pairs array<long>, entries binary, runs array<array<binary>>"
RUN = "run long, part int, blocks array<binary>"


def pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, compressed; bytes of one weight stand together, as most are alike."""
    plain = np.stack(columns).astype("<i8").view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return np.int64(plain.shape[2]).tobytes() + pa.compress(plain.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, columns: int) -> np.ndarray:
    """The columns that ``pack`` was given."""
    size = int(np.frombuffer(packed, "<i8", 1)[0])
    plain = np.frombuffer(pa.decompress(packed[8:], 8 * columns * size, codec="zstd"), np.uint8) if size else np.zeros(0, np.uint8)
    return np.ascontiguousarray(plain.reshape(columns, 8, size).transpose(0, 2, 1)).view("<i8").reshape(columns, size)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Aligner:
    """Aligns the tokens of a byte-level BPE file (first ids) with those of a SentencePiece model (second ids)."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._first, self._second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self._first.encode_special_tokens = True  # a special token's string in a text is plain text
        # Byte-level tokens write each byte as one character: printable bytes as themselves, the others from U+0100 on.
        plain = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        vocabulary = self._first.get_vocab(with_added_tokens=True)
        own = [b""] * (max(vocabulary.values()) + 1)
        for token, at in vocabulary.items():
            own[at] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        pieces = [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        other = [bytes([int(p[3:5], 16)]) if self._second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._bytes = own, other
        self._sizes = [np.array([*map(len, side)], np.int64) for side in self._bytes]
        # Every id as text, with each of the signs that may follow it.
        self._names = np.array([f"{i}{sign}" for sign in ",|;" for i in range(max(len(own), len(other)))], object)
        self._forget()

    def _forget(self) -> None:
        self._at: dict[str, int] = {}  # place of each known word; without its space
        self._groups: list[str | None] = []  # a word's groups as text; null if the tokens' bytes differ from it
        self._totals = np.zeros((len(TOTALS), 0), np.int64)
        self._pairs = np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Align new words, each with a space before it."""
        sizes = np.array([len(w.encode()) + 1 for w in words], np.int64)
        first = np.array(self._first.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids, np.int64)
        at = np.searchsorted(np.cumsum(sizes), np.cumsum(self._sizes[0][first]), "left")  # the word of each token
        second = self._second.encode(words, num_threads=1)
        lengths = np.array([*map(len, second)], np.int64)
        second = np.array([i for ids in second for i in ids], np.int64)
        text = " " + " ".join(words)
        good = np.ones(len(words), bool)
        if any(b"".join([side[i] for i in ids.tolist()]) != text.encode() for side, ids in zip(self._bytes, (first, second), strict=True)):
            bounds = [np.cumsum([0, *np.bincount(at, minlength=len(words))]), np.cumsum([0, *lengths])]
            for i, word in enumerate(words):
                good[i] = all(b"".join([side[k] for k in ids[b[i]:b[i + 1]]]) == b" " + word.encode() for side, ids, b in zip(self._bytes, (first, second), bounds, strict=True))
            first, at, second = first[good[at]], at[good[at]], second[np.repeat(good, lengths)]
            lengths = np.where(good, lengths, 0)
        ends, other = np.cumsum(self._sizes[0][first]), np.cumsum(self._sizes[1][second])
        low = np.searchsorted(other, ends - self._sizes[0][first], "right")
        high = np.searchsorted(other, ends, "left")
        linked = high - low + 1
        pairs = np.repeat(first << _SHIFT, linked) | second[_ranges(low, linked)]
        shut = other[high] == ends if len(ends) else np.zeros(0, bool)
        shut_other = ends[np.searchsorted(ends, other, "left")] == other if len(ends) else np.zeros(0, bool)
        count = lambda weights=None: np.bincount(at, weights, len(words)).astype(np.int64)
        totals = np.stack([count(), lengths, count(shut), count(linked)])

        # Tokens by group, the first tokenizer's before the second's.
        place = np.concatenate([2 * (np.cumsum(shut) - shut), 2 * (np.cumsum(shut_other) - shut_other) + 1])
        order = np.argsort(place, kind="stable")
        step = np.diff(place[order], append=place.max(initial=0) + 2)
        sign = np.where(step == 0, 0, np.where((step == 1) & (place[order] % 2 == 0), 1, 2))
        names = self._names[sign * (len(self._names) // 3) + np.concatenate([first, second])[order]].tolist()
        cuts = np.cumsum([0, *(totals[0] + totals[1])]).tolist()
        known = len(self._at)
        self._at.update(zip(words, range(known, known + len(words)), strict=True))
        self._groups += ["".join(names[a:b]) if ok else None for a, b, ok in zip(cuts[:-1], cuts[1:], good.tolist(), strict=True)]
        self._totals = np.concatenate([self._totals, totals], axis=1)
        self._pairs = np.concatenate([self._pairs, pairs])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Align whole texts, each with a space before it.

        Returns the totals of each text (rows as in ``TOTALS``), its groups as text, and all its links as pairs of ids,
        with the number of the text each link is from. A text that is null, empty or not the same as the bytes of its
        tokens has no tokens.
        """
        if len(self._at) > KEPT_WORDS:
            self._forget()
        split = []
        for text in texts:
            if not text:
                split.append([])
            elif _OPEN_SPACE.search(text) or text[0] == " ":
                split.append([piece[1:] for piece in _CUT.split(" " + text) if piece])
            else:
                split.append(text.split(" "))
        new = [*{word for words in split for word in words}.difference(self._at)]
        for low in range(0, len(new), 50_000):
            self._learn(new[low:low + 50_000])
        rows, groups = [], []
        for words in split:
            row = [self._at[word] for word in words]
            parts = [self._groups[i] for i in row]
            if None in parts:
                row, parts = [], []
            rows.append(row)
            groups.append("".join(parts)[:-1])
        flat, sizes = np.array([i for row in rows for i in row], np.int64), np.array([*map(len, rows)], np.int64)
        sums = np.concatenate([np.zeros((len(TOTALS), 1), np.int64), np.cumsum(self._totals[:, flat], axis=1)], axis=1)
        ends = np.cumsum(sizes)
        links = self._totals[3]
        starts = np.cumsum(links) - links
        return (sums[:, ends] - sums[:, ends - sizes], groups, self._pairs[_ranges(starts[flat], links[flat])],
                np.repeat(np.repeat(np.arange(len(texts)), sizes), links[flat]))


@kept_between_tasks
def aligner(first: str, second: str) -> Aligner:
    """The process's aligner for two tokenizer files."""
    return Aligner(first, second)


def _blocks(pairs: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A run's blocks; all pairs of a first id are in one block."""
    cuts, size = [0], len(pairs)
    while cuts[-1] < size:
        end = min(cuts[-1] + BLOCK_PAIRS, size)
        cuts.append(int(np.searchsorted(pairs, (pairs[end - 1] >> _SHIFT) + 1 << _SHIFT)))
    return [pack(np.diff(pairs[a:b], prepend=0), counts[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def merge(runs: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int]]]]:
    """Merge runs in the order of first ids, holding one block of each.

    Yields, for a stretch of first ids, the distinct pairs, the place among them of every pair of every run, the pairs'
    counts, and how many of them each run has.
    """
    rest = [iter(run) for run in runs]
    held: list[np.ndarray | None] = [None] * len(runs)
    heap: list[tuple[int, int]] = []

    def load(i: int) -> None:
        block = next(rest[i], None)
        if block is not None:
            pairs, counts = unpack(block, 2)
            held[i] = np.stack([np.cumsum(pairs), counts])
            heapq.heappush(heap, (int(held[i][0, -1]) >> _SHIFT, i))

    for i in range(len(runs)):
        load(i)
    while heap:
        cut = heap[0][0] + 1 << _SHIFT  # no run has pairs of these first ids beyond its block
        parts, taken = [], []
        for _, i in heap:
            size = int(np.searchsorted(held[i][0], cut))
            parts.append(held[i][:, :size])
            taken.append((i, size))
            held[i] = held[i][:, size:]
        while heap and heap[0][0] < cut >> _SHIFT:
            load(heapq.heappop(heap)[1])
        pairs, counts = np.concatenate(parts, axis=1)
        distinct, places = np.unique(pairs, return_inverse=True)
        yield distinct, places, counts, taken


def _sum(places: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Exact sums of the counts of each place."""
    order = np.argsort(places, kind="stable")
    return np.add.reduceat(counts[order], np.searchsorted(places[order], np.arange(size)))


def _answers(runs: pa.Table, above: list[bytes] | None) -> pa.Table:
    """For every run, block by block, each of its pairs' count over all documents and whether no pair of its first id has more.

    ``above`` has these for the merged run; without it, the runs are all there are.
    """
    given = iter(above or [])
    ready = np.zeros((2, 0), np.int64)
    out: list[list[bytes]] = [[] for _ in range(len(runs))]
    for distinct, places, counts, taken in merge(runs["blocks"].to_pylist()):
        if above is None:
            total = _sum(places, counts, len(distinct))
            firsts = np.flatnonzero(np.diff(distinct >> _SHIFT, prepend=-1))
            best = np.repeat(np.maximum.reduceat(total, firsts), np.diff(firsts, append=len(distinct)))
            known = np.stack([total, (total == best).astype(np.int64)])
        else:
            while ready.shape[1] < len(distinct):
                ready = np.concatenate([ready, unpack(next(given), 2)], axis=1)
            known, ready = ready[:, :len(distinct)], ready[:, len(distinct):]
        low = 0
        for i, size in taken:
            out[i].append(pack(*known[:, places[low:low + size]]))
            low += size
    return pa.table({"run": runs["run"], "part": runs["part"], "blocks": pa.array(out, pa.list_(pa.binary()))})


def _merged(key: tuple, runs: pa.Table) -> pa.Table:
    """One run from several."""
    blocks = [block for distinct, places, counts, _ in merge(runs["blocks"].to_pylist()) for block in _blocks(distinct, _sum(places, counts, len(distinct)))]
    return pa.table({"run": pa.array([key[1].as_py()], pa.int64()), "part": pa.array([key[0].as_py()], pa.int32()), "blocks": pa.array([blocks], pa.list_(pa.binary()))})


def _finish(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    """The rows of a chunk's documents, with what the counts of their links come to."""
    if not len(chunk):
        return pa.table({c: pa.array([], k) for c, k in _RESULT.items()})
    row = chunk.to_pylist()[0]
    known = [unpack(block, 2) for part in sorted(answers.to_pylist(), key=lambda r: r["part"]) for block in part["blocks"]]
    count, best = np.concatenate([np.zeros((2, 0), np.int64), *known], axis=1)
    places, uses = unpack(row["entries"], 2)
    places = np.cumsum(places)
    ends = np.cumsum(row["pairs"])
    sums = lambda values: np.concatenate([[0], np.cumsum(values)])
    total = lambda values: sums(values)[ends] - sums(values)[ends - row["pairs"]]
    columns = [row["ids"], *(row[t] for t in TOTALS), total(uses * best[places]), total(uses * count[places]), row["groups_sha256"]]
    return pa.table({c: pa.array(v, k) for (c, k), v in zip(_RESULT.items(), columns, strict=True)})


_RESULT = {c: pa.int64() for c in ("id", *TOTALS, "n_best", "count_sum")} | {"groups_sha256": pa.string()}


def align_tokens(documents: DataFrame, first: str | None = None, second: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 chunk_bytes: int = CHUNK_BYTES, runs_at_once: int = RUNS_AT_ONCE) -> DataFrame:
    """Align the tokens of a byte-level BPE file with those of a SentencePiece model on every whole text.

    Returns for each row ``id_col``; ``n_a`` and ``n_b``, its tokens; ``n_groups``, the stretches between bytes where
    tokens of both end; ``n_links``, the pairs of tokens whose bytes overlap; ``count_sum``, over its links, the number of
    documents in which such tokens are linked; ``n_best``, its links of which this number is the highest for the first
    id, ties included; ``groups_sha256``, the digest of the groups as ``1,2|3;4|5``.

    A text that is null, empty or changed by a tokenizer has no tokens: zeros, and an empty digest. Rows count
    apart even if they share an id or text. Other columns are not read. An empty table gives an empty result.
    ``second`` defaults to the model in the folder that ``TOKENIZER_DIR`` names, as ``first`` does.
    """
    first, second = tokenizer_path(first), second or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, totals, digests, sizes, pairs, uses, room = [], [], [], [], [], [], 0

        def chunk() -> pa.RecordBatch:
            every = np.concatenate(pairs)
            # Runs by residue of the first id, each in ascending order of pairs.
            distinct, places, documents = np.unique(every, return_inverse=True, return_counts=True)
            residue = (distinct >> _SHIFT) % RESIDUES
            order = np.argsort(residue, kind="stable")
            places = np.argsort(order)[places]
            cuts = np.searchsorted(residue[order], np.arange(RESIDUES + 1))
            runs = [_blocks(distinct[order[a:b]], documents[order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            longs = pa.list_(pa.int64())
            values = [number, ids, *np.concatenate(totals, axis=1).tolist(), digests, np.concatenate(sizes).tolist(), pack(np.diff(places, prepend=0), np.concatenate(uses)), runs]
            kinds = [pa.int64(), longs, *[longs] * len(TOTALS), pa.list_(pa.string()), longs, pa.binary(), pa.list_(pa.list_(pa.binary()))]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], [c.split()[0] for c in CHUNK.split(", ")])

        for batch in batches:
            low = 0
            while low < batch.num_rows:
                texts, high = [], low
                while high < batch.num_rows and high - low < 1000 and (high == low or room < chunk_bytes):
                    texts.append(batch.column(1)[high].as_py() or "")
                    room += len(texts[-1]) + 100  # empty texts take room too
                    high += 1
                ids += batch.column(0).slice(low, high - low).to_pylist()
                total, groups, links, of = aligner(first, second).align(texts)
                own, times = np.unique(of << 2 * _SHIFT | links, return_counts=True)
                totals.append(total)
                digests += [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                sizes.append(np.bincount(own >> 2 * _SHIFT, minlength=len(texts)))
                pairs.append(own & (1 << 2 * _SHIFT) - 1)
                uses.append(times)
                low = high
                if room >= chunk_bytes:
                    yield chunk()
                    number += 1
                    ids, totals, digests, sizes, pairs, uses, room = [], [], [], [], [], [], 0
        if ids:
            yield chunk()

    narrow = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    chunks = materialize(narrow.mapInArrow(tidy(align, "aligner"), CHUNK), "aligned-chunks")
    levels, count = [chunks.df.select("run", F.posexplode("runs").alias("part", "blocks"))], chunks.rows
    merges = []
    while count > runs_at_once:
        count = -(-count // runs_at_once)
        group = F.pmod(F.xxhash64("run"), F.lit(count)).alias("merged")
        merges.append(levels[-1].select("*", group))
        levels.append(materialize(merges[-1].groupBy("part", "merged").applyInArrow(_merged, RUN), "merged-runs").df)
    answers = levels[-1].groupBy("part").applyInArrow(lambda runs: _answers(runs, None), RUN)
    for runs in reversed(merges):
        answers = runs.groupBy("part", "merged").cogroup(answers.groupBy("part", "run")).applyInArrow(
            lambda own, above: _answers(own, above["blocks"].to_pylist()[0]), RUN)
    result = ", ".join(f"{c} {'string' if k == pa.string() else 'long'}" for c, k in _RESULT.items())
    found = chunks.df.drop("runs").groupBy("run").cogroup(answers.groupBy("run")).applyInArrow(_finish, result)
    return found.withColumnRenamed("id", id_col)

"""Token ids of whole texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from starmart.llm.words import kept_between_tasks

TOKENIZER_FILE = "byte_bpe_50k.json"
# Pieces kept in each Python process (about 80 MB); later ones are encoded anew in each batch.
KEPT_PIECES = 400_000
# Texts that callers should encode in one batch.
ENCODED_AT_ONCE = 2000
_PIECE_START = re.compile(r"(?= \S)")
_OPEN_SPACE = re.compile(r" (?:\s|$)")
_LONG_PIECE = 40


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the default one in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def squeeze(ids: bytes) -> bytes:
    """Token ids (unsigned 32-bit) in about a third of the bytes: each byte's place apart, then compressed."""
    planes = np.frombuffer(ids, np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def expand(squeezed: bytes, size: int) -> np.ndarray:
    """The ``size`` ids that ``squeeze`` was given."""
    planes = np.frombuffer(pa.decompress(squeezed, 4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view("<u4").ravel()


class Encoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``, faster.

    The tokenizer's own split pattern always starts a piece at a space that stands before a
    visible character. A text is therefore cut there and each distinct piece of a batch is
    encoded once. Pieces are kept for later batches; when half the room is taken, only those
    that came before. Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        # A byte-level token is written with one character for each of its bytes.
        self._sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, at in vocabulary.items():
            self._sizes[at] = len(token)
        self._words: dict[str, bytes] = {}  # by the piece without its leading space
        self._seen = bytearray(1 << 22)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> list[str]:
        """Add the ids of new pieces, encoded as one text and told apart by their bytes.

        Returns the pieces to forget after this batch.
        """
        known, seen, passing = self._words, self._seen, []
        room = KEPT_PIECES - len(known)
        for at in range(0, len(new), 50_000):
            part = new[at:at + 50_000]
            ids = np.array(self._tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.cumsum([len(w.encode()) + 1 for w in part])
            cuts = (4 * (np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1)).tolist()
            flat, low = ids.tobytes(), 0
            for word, high in zip(part, cuts, strict=True):
                known[word] = flat[low:high]
                low = high
                slot = hash(word) & 0x3FFFFF
                if (seen[slot] and room > 0 or room > KEPT_PIECES // 2) and len(word) <= _LONG_PIECE:
                    room -= 1
                else:
                    passing.append(word)
                seen[slot] = 1
        return passing

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a null is an empty text."""
        heads, rests, new = [], [], set()
        for text in texts:
            if not text:
                head, rest = "", []
            elif _OPEN_SPACE.search(text):
                head, *rest = _PIECE_START.split(text)
                rest = [piece[1:] for piece in rest]
            else:
                head, *rest = text.split(" ")
            heads.append(head)
            rests.append(rest)
            new.update(rest)
        new.difference_update(self._words)
        passing = self._learn([*new])
        get = self._words.__getitem__
        out = [b"".join([head, *map(get, rest)]) for head, rest in zip(self._ids(heads), rests, strict=True)]
        for word in passing:
            del self._words[word]
        return out


@kept_between_tasks
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file."""
    return Encoder(path)

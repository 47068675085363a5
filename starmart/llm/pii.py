"""Finding personal data by weak supervision.

Exact patterns find e-mail addresses, IP addresses, card and phone numbers; these spans always
stand. Looser patterns propose further spans (spelled-out addresses, numbers in local form).
Labelers vote on every span: its shape, lists of known endings, dialling codes and card ranges, and the
words before it. Expectation-maximisation estimates from all votes how reliable each labeler is,
and its beliefs train the classifier that decides on the proposed spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import tidy
from starmart.sources.sinks import materialize

KINDS = ("email", "ip", "card", "phone")
ACCEPT = 0.9
VOTES = 4
SPAN = "struct<start: long, end: long, kind: int, base: boolean, votes: int>"

_DIGIT = re.compile(r"[0-9]")
_SPELLED = re.compile(r"[\s\[({]dot[\s\])}]", re.I)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE = (
    ("email", re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9_%+-]{1,64}(?:\.[A-Za-z0-9_%+-]{1,64}){0,8}\s?(?:\[at\]|\(at\)|\{at\}|\sat\s|@)\s?[A-Za-z0-9-]{1,63}(?:\s?(?:\[dot\]|\(dot\)|\{dot\}|\sdot\s)\s?[A-Za-z0-9-]{2,63}){1,4}(?![A-Za-z0-9-])", re.I)),
    ("phone", re.compile(r"(?<![\w.+(-])(?:\([0-9]{2,5}\)|00[0-9]{1,3}|0?[0-9]{2,4})[ ./-][0-9]{3,4}[ .-][0-9]{3,5}(?![\w-]|\.[0-9])")),
)
_ENDINGS = re.compile(r"(?:com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu|ch|at|be|pl|us|ca)\Z", re.I)
_DIALLING = re.compile(r"(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])")
_CARDS = re.compile(r"(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|4|5)|35|3[068])")
_CONTEXT = {
    "email": re.compile(r"\b(?:e-?mails?|mail|contact|write|reach|correo|courriel|kontakt)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|login|client|adresse|dirección)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|payment|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono)\b", re.I),
}
_CONTEXT_CHARS = 40


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Each at sign is looked at once, so the time is linear."""
    end = 0
    for match in _DOMAIN.finditer(text):
        at = low = match.start()
        while low > end and (text[low - 1].isascii() and text[low - 1].isalnum() or text[low - 1] in "._%+-"):
            low -= 1
        if low < at:
            yield low, match.end()
            end = match.end()


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, end and kind of the spans of the exact patterns, in order."""
    found = []
    if "@" in text:
        found += [(a, b, 0) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
                found.append((*match.span(), 1))
        for match in _CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((*match.span(), 2))
        for match in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append((*match.span(), 3))
    return sorted(found)


def spans(text: str) -> list[tuple[int, int, int, bool, int]]:
    """All candidate spans: start, end, kind, whether an exact pattern found it, and the votes' bits."""
    base = base_spans(text)
    found = [(*s, True) for s in base]
    loose = [(k, p) for k, p in _LOOSE if (_SPELLED if k == "email" else _DIGIT).search(text)]
    taken = bytearray(len(text) if loose else 0)  # 1 for every character of a span
    for low, high, *_ in found if loose else ():
        taken[low:high] = b"\1" * (high - low)
    for kind, pattern in loose:
        for match in pattern.finditer(text):
            low, high = match.span()
            if taken.find(1, low, high) < 0:
                found.append((low, high, KINDS.index(kind), False))
                taken[low:high] = b"\1" * (high - low)
    return [(*s, _votes(text, *s)) for s in sorted(found)]


def _votes(text: str, low: int, high: int, kind: int, base: bool) -> int:
    """One bit for each labeler that takes the span for personal data."""
    own, name = text[low:high], KINDS[kind]
    digits = "".join(c for c in own if c.isdigit())
    listed = {"email": lambda: _ENDINGS.search(own), "ip": lambda: not own.startswith(("0.", "127.", "255.")),
              "card": lambda: _CARDS.match(digits), "phone": lambda: _DIALLING.match(own)}[name]()
    context = _CONTEXT[name].search(text[max(0, low - _CONTEXT_CHARS):low])
    size = {"email": 6 <= len(own) <= 80, "ip": len(own) >= 7, "card": len(digits) in (15, 16), "phone": 10 <= len(digits) <= 13}[name]
    return sum(1 << i for i, v in enumerate((base, listed, context, size)) if v)


def reliabilities(votes: np.ndarray, counts: np.ndarray, turns: int = 100) -> np.ndarray:
    """Belief that each pattern of votes (rows of 0 and 1) marks personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth. They start as better than chance, which
    settles which of the two classes is which.
    """
    votes, counts = votes.astype(float), counts.astype(float)
    right, false, share = np.full(votes.shape[1], 0.8), np.full(votes.shape[1], 0.2), 0.5
    for _ in range(turns):
        yes = share * np.prod(np.where(votes > 0, right, 1 - right), axis=1)
        no = (1 - share) * np.prod(np.where(votes > 0, false, 1 - false), axis=1)
        belief = yes / (yes + no)
        own, other = belief * counts, (1 - belief) * counts
        share = (own.sum() + 1) / (counts.sum() + 2)
        right = (own @ votes + 4) / (own.sum() + 5)
        false = (other @ votes + 1) / (other.sum() + 5)
    return belief


def train_classifier(votes: np.ndarray, belief: np.ndarray, counts: np.ndarray, turns: int = 50) -> Callable[[np.ndarray], np.ndarray]:
    """Logistic regression of the beliefs on the votes, by Newton's method with a small penalty."""
    inputs = lambda v: np.hstack([np.ones((len(v), 1)), v])
    x, share, weights = inputs(votes), counts / max(counts.sum(), 1), np.zeros(votes.shape[1] + 1)
    for _ in range(turns):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (share * (p - belief)) + 1e-3 * weights
        weights -= np.linalg.solve((x.T * (share * p * (1 - p))) @ x + 1e-3 * np.eye(len(weights)), slope)
    return lambda v: 1 / (1 + np.exp(-inputs(v) @ weights))


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col`` and ``spans`` for every row: structs of start, end (code points), kind and base.

    ``kind`` is a place in ``KINDS`` and ``base`` tells spans of the exact patterns. A null text has no
    spans. Other columns are ignored.
    """
    found = _candidates(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    accepted = accepted_votes(found)
    keep = F.filter("spans", lambda s: s["base"] | (s["kind"] * (1 << VOTES) + s["votes"]).isin(accepted))
    return found.select(F.col("id").alias(id_col), F.transform(keep, lambda s: F.struct(s["start"], s["end"], s["kind"], s["base"])).alias("spans"))


def _candidates(narrow: DataFrame) -> DataFrame:
    """``id`` and the candidate ``spans`` of each row of ``id`` and text, stored."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        struct = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()), ("base", pa.bool_()), ("votes", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind", "base", "votes"), s, strict=True)) for s in spans(text or "")] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, struct)], ["id", "spans"])

    name, kind = narrow.dtypes[0]
    return materialize(narrow.withColumnRenamed(name, "id").mapInArrow(tidy(search), f"id {kind}, spans array<{SPAN}>"), "pii").df


def accepted_votes(found: DataFrame) -> list[int]:
    """The combinations of kind and votes that mark personal data, learned from all spans."""
    cells = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").count().toPandas()  # 64 rows at most
    accepted = []
    for kind, own in cells.groupby("kind"):
        votes = (own["votes"].to_numpy()[:, None] >> np.arange(VOTES)) & 1
        counts = own["count"].to_numpy()
        chance = train_classifier(votes, reliabilities(votes, counts), counts)(votes)
        # A shape alone is not enough: a list or the words before must speak for the span too.
        backed = (votes[:, 1] | votes[:, 2]) > 0
        accepted += [int(kind) * (1 << VOTES) + int(v) for v in own["votes"][(chance >= ACCEPT) & backed]]
    return accepted


def mask_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each span of personal data in ``text_col`` by its kind, such as ``[EMAIL]``; keep all rows and columns.

    A text without personal data, or null, stays as it is. Overlapping spans are replaced
    together, under the kind of the first.
    """
    narrow = documents.select(F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    accepted = frozenset(accepted_votes(_candidates(narrow)))
    place = documents.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and masked(text, [s for s in spans(text) if s[3] or s[2] * (1 << VOTES) + s[4] in accepted]) for text in batch.column(place).to_pylist()]
            yield batch.set_column(place, text_col, pa.array(texts, batch.schema.types[place]))

    return documents.mapInArrow(tidy(mask), documents.schema)


def masked(text: str, found: list[tuple]) -> str:
    """The text with each span (or run of overlapping spans) replaced by its kind."""
    parts, end = [], 0
    for low, high, kind, *_ in found:
        if low >= end:
            parts += [text[end:low], f"[{KINDS[kind].upper()}]"]
        end = max(end, high)
    return "".join([*parts, text[end:]]) if parts else text

"""Language identification that fuses text, markup and address evidence by Bayes' rule.

The text likelihoods are letter-trigram models counted over all rows by their declared language.
The prior of a language on a host is smoothed towards the host's address suffix, and that towards
the whole corpus; a declared language counts as much as such declarations prove right. All
counts are grouped aggregations, so a host or declaration of any size is combined in each task first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import tidy, utf8
from starmart.sources.sinks import materialize

UNKNOWN = "und"
GRAMS = 1 << 16
# A language has a model if this many rows declare it, and is among so many that most rows declare (256 KB each in
# every task). What cannot be compared with a model stays as declared.
LEAST_ROWS, MODELS = 5, 100
# Codes that name no language: undetermined, several, uncoded, none.
NO_LANGUAGE = (UNKNOWN, "mul", "mis", "zxx")
# Trigrams of text in no known language: any letters, evenly.
UNKNOWN_GRAM = -np.log(27.0**3)
UNKNOWN_PRIOR = 0.001
# Neighbouring trigrams share letters, so each counts for a third.
GRAM_WEIGHT = 1 / 3
SMOOTHING_ROWS = 20.0
# Priors of up to this many hosts (a few bytes for each language) are sent to every task.
BROADCAST_HOSTS = 100_000
_LETTERS = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else b - 100 if b >= 128 else 0 for b in range(256)], np.int32)


def _grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For chunks of rows: the first row, the trigrams of letters, and each row's bounds among them.

    A word's first and last trigram hold the space before and after it.
    """
    data, offsets = utf8(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 21), "right")) - 1)
        part = _LETTERS[data[offsets[first]:offsets[last]]]
        letters = np.zeros(len(part) + 2, np.int32)
        letters[1:-1] = part
        inside = part > 0
        bounds = np.concatenate([[0], np.cumsum(inside)])[offsets[first:last + 1] - offsets[first]]
        code = (letters[:-2] * 24_593 + letters[1:-1] * 389 + letters[2:])[inside]
        yield first, code & (GRAMS - 1), bounds
        first = last


def _declared(column: Column) -> Column:
    """The primary language code of a declaration such as ``en-US``."""
    return F.lower(F.regexp_extract(F.coalesce(column.cast("string"), F.lit("")), "^\\s*([A-Za-z]{2,3})(?:[-_].*)?\\s*$", 1))


def has_letters(text: Column | str) -> Column:
    """Whether a text has a letter of any script; without one it is in no language."""
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def identify_languages(rows: DataFrame, text: Column | str, declared: Column | str | None = None,
                       host: Column | str | None = None, suffix: Column | str | None = None) -> DataFrame:
    """Add ``language``, ``language_probability`` and ``language_known`` to every row.

    ``declared`` is the language that markup or metadata states, ``host`` the site and ``suffix`` the
    end of its address; each may be null or left out. A text without letters (also a null or empty
    one), or whose letters fit no language of the corpus, is ``und`` and not known. A text with letters
    whose declared language has no model (see ``LEAST_ROWS``) keeps that language, also as not known: few
    rows tell too little to overrule it. An input column with the name of an added one is replaced. With no
    declared language at all, every row is ``und``.
    """
    spark = rows.sparkSession
    column = lambda x: F.lit(None).cast("string") if x is None else F.col(x) if isinstance(x, str) else x
    # The text travels beside the other columns, once.
    others = [F.col(c) for c in rows.columns if c != text] if isinstance(text, str) else ["*"]
    packed = rows.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), column(text).alias("text"), _declared(column(declared)).alias("declared"),
                         F.coalesce(F.lower(column(host).cast("string")), F.lit("")).alias("host"), F.coalesce(F.lower(column(suffix).cast("string")), F.lit("")).alias("suffix"))
    languages = _languages(packed)
    unchecked = has_letters("text") & _names_language(F.col("declared")) & ~F.col("declared").isin(languages)
    if not languages:
        return _unpacked(packed, rows, text, F.when(unchecked, F.col("declared")).otherwise(UNKNOWN), F.lit(0.0), F.lit(False))
    shared = spark.sparkContext.broadcast(_train(packed, languages))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for first, code, bounds in _grams(batch.column("text")):
                sums = [np.concatenate([[0], np.cumsum(t[code], dtype=np.float64)])[bounds] for t in table]
                scores = np.stack([*map(np.diff, sums), np.diff(bounds) * UNKNOWN_GRAM], axis=1) * GRAM_WEIGHT
                ends = pa.array(np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1])
                part = batch.slice(first, len(scores))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, pa.array(scores.ravel()))], [*part.schema.names, "scores"])

    def votes_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.drop_columns(["text"]) for batch in score(batches))

    # Votes of the text alone: which language each host, suffix and declaration goes with.
    plain = packed.select("text", "declared", "host", "suffix").mapInArrow(tidy(votes_only), "declared string, host string, suffix string, scores array<double>")
    best = F.expr(f"array_position(scores, array_max(slice(scores, 1, {len(languages)}))) - 1")
    votes = materialize(plain.filter(f"array_min(scores) < 0 and array_max(slice(scores, 1, {len(languages)})) >= scores[{len(languages)}]")
                        .groupBy("host", "suffix", "declared", best.cast("int").alias("vote")).count(), "language-votes").df
    counts = [F.sum(F.when(F.col("vote") == i, F.col("count")).otherwise(0)).cast("double") for i in range(len(languages))]
    everywhere = np.array([x or 0 for x in votes.agg(*counts).first()]) + 1
    everywhere = everywhere / everywhere.sum()
    smooth = lambda own, above: F.expr(f"transform({own}, (x, i) -> (x + {SMOOTHING_ROWS} * {above}[i]) / (aggregate({own}, 0D, (a, b) -> a + b) + {SMOOTHING_ROWS}))")
    ends = votes.groupBy("suffix").agg(F.array(*counts).alias("n")).withColumn("above", F.array(*map(F.lit, everywhere.tolist()))).select("suffix", smooth("n", "above").alias("above"))
    hosts = materialize(votes.groupBy("host", "suffix").agg(F.array(*counts).alias("n")).join(ends, "suffix")
                        .select(F.col("host").alias("of_host"), F.col("suffix").alias("of_suffix"), smooth("n", "above").alias("prior")), "host-priors")
    # How often rows of a language declare each language; other declarations say nothing.
    said = {(r[0], r[1]): r[2] for r in votes.filter(F.col("declared").isin(languages)).groupBy("declared", "vote").agg(F.sum("count")).collect()}
    total = [sum(said.get((d, i), 0) for d in languages) for i in range(len(languages))]
    claims = spark.createDataFrame([(d, [float((said.get((d, i), 0) + 1) / (total[i] + len(languages))) for i in range(len(languages))]) for d in languages], "claimed string, claim array<double>")

    struct = packed.schema["row"].dataType.simpleString()
    scored = packed.mapInArrow(tidy(score), f"row {struct}, text string, declared string, host string, suffix string, scores array<double>")
    side = F.broadcast(hosts.df) if hosts.rows <= BROADCAST_HOSTS else hosts.df
    joined = scored.join(side, (F.col("host") == F.col("of_host")) & (F.col("suffix") == F.col("of_suffix")), "left").join(F.broadcast(claims), F.col("declared") == F.col("claimed"), "left")
    prior = F.coalesce("prior", F.array(*map(F.lit, everywhere.tolist())))
    even = F.array(*[F.lit(1.0)] * len(languages))
    belief = joined.withColumn("prior", prior).withColumn("claim", F.coalesce("claim", even)).withColumn("belief", F.expr(
        f"transform(scores, (s, i) -> s + if(i < {len(languages)}, ln(get(prior, i)) + ln(get(claim, i)), ln({UNKNOWN_PRIOR})))"))
    names = F.array(*map(F.lit, [*languages, UNKNOWN]))
    language = F.when(F.expr("array_min(scores) < 0"), F.get(names, (F.expr("array_position(belief, array_max(belief))") - 1).cast("int"))).otherwise(UNKNOWN)
    sure = F.when(F.expr("array_min(scores) < 0"), F.expr("1 / aggregate(belief, 0D, (a, b) -> a + exp(b - array_max(belief)))")).otherwise(0.0)
    return _unpacked(belief, rows, text, F.when(unchecked, F.col("declared")).otherwise(language), F.when(unchecked, 0.0).otherwise(sure),
                     ~unchecked & (language != UNKNOWN))


def _unpacked(packed: DataFrame, rows: DataFrame, text: Column | str, language: Column, sure: Column, known: Column) -> DataFrame:
    added = {"language": language, "language_probability": sure, "language_known": known}
    own = [(F.col("text") if isinstance(text, str) and c == text else F.col("row").getField(c)).alias(c) for c in rows.columns if c not in added]
    return packed.select(*own, *[v.alias(k) for k, v in added.items()])


def _names_language(declared: Column) -> Column:
    return (declared != "") & ~declared.isin(*NO_LANGUAGE)


def _languages(packed: DataFrame) -> list[str]:
    """Declared languages with enough rows to count a model."""
    counts = packed.filter(_names_language(F.col("declared"))).groupBy("declared").count()
    return sorted(r[0] for r in counts.filter(F.col("count") >= LEAST_ROWS).orderBy(F.desc("count"), "declared").limit(MODELS).collect())


def _train(packed: DataFrame, languages: list[str]) -> np.ndarray:
    """Log probabilities of the trigrams in each language, from all rows that declare it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages) + 1, GRAMS), np.int64)  # takes memory only for the languages that a task meets
        place = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            own = np.array([place.get(d, len(languages)) for d in batch.column(1).to_pylist()], np.int64)
            for first, code, bounds in _grams(batch.column(0)):
                met, at = np.unique(own[first:first + len(bounds) - 1], return_inverse=True)
                total[met] += np.bincount(np.repeat(at, np.diff(bounds)) * GRAMS + code, minlength=len(met) * GRAMS).reshape(-1, GRAMS)
        used = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["cell", "uses"])

    found = packed.select("text", "declared").mapInArrow(tidy(count), "cell long, uses long").groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    table = np.zeros(len(languages) * GRAMS)
    table[found["cell"].to_numpy()] = found["uses"].to_numpy()
    table = table.reshape(len(languages), GRAMS) + 0.01
    return np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)

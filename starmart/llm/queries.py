"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder holds the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``. Results are
digests that are small beside the texts; the operators in the other modules give the full outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (alignment, decontamination, exact_dedup, language_id, lm_scoring, near_dedup, nearest, packing, pii, sharding,
                          token_store)
from starmart.llm.words import prepare_session
from starmart.session import scratch_path
from starmart.sources.scan import read_raw, table_path

SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    prepare_session(spark)
    return read_raw(spark, table_path(data_dir, table))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with the size of its text for balancing."""
    documents = _read(spark, data_dir, "documents").select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    return sharding.place_documents(documents, SHARDS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document from its text, declared language and source."""
    found = language_id.identify_languages(_read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"), "text", "lang", "source")
    return found.select("doc_id", F.col("lang").alias("declared"), "language", F.col("language_probability").alias("probability"), language_id.has_letters("text").alias("kept"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page from its text, the markup's declaration, the host and the address suffix."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    shown = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&[A-Za-z0-9#]+;", " ")
    declared = F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([A-Za-z-]+)""", 1)
    pages = _read(spark, data_dir, "pages").select("page_id", host.alias("host"), declared.alias("declared"), shown.alias("text"))
    found = language_id.identify_languages(pages, "text", "declared", "host", F.substring_index("host", ".", -1))
    return found.select("page_id", "host", "language", F.col("language_probability").alias("probability"), language_id.has_letters("text").alias("kept"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in ten-word passages of benchmark items, and the number of items."""
    found = decontamination.find_contamination(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether the document stands for its group."""
    return near_dedup.near_duplicates(_read(spark, data_dir, "documents")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files and return what reading them back gives."""
    folder = scratch_path(spark, "token-files")
    token_store.write_tokens(_read(spark, data_dir, "documents"), folder)
    return token_store.read_tokens(spark, folder, with_tokens=False)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document resembles the documents labelled good than the corpus at large."""
    good = _read(spark, data_dir, "labels").filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
    return lm_scoring.score_documents(_read(spark, data_dir, "documents"), good)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind of the exact patterns, and the places of all spans."""
    found = pii.find_personal_data(_read(spark, data_dir, "documents"))
    kinds = F.array(*map(F.lit, pii.KINDS))
    joined = lambda spans: F.array_join(F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))),
                                                    lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["base"])
    # A second parameter of the inner function would be the span's place in the array.
    number = lambda kind: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long")
    counts = [number(i).alias(f"n_{name}") for i, name in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest.nearest_neighbours(_read(spark, data_dir, "embeddings"), F.expr("vec_id % 100 = 0"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are."""
    return alignment.align_tokens(_read(spark, data_dir, "documents"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document's text, and the number of its copies."""
    return exact_dedup.exact_copies(_read(spark, data_dir, "documents"))

"""Prepares the documents of a data folder for training, from language identification to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` stores what a stage returns in the
shared checkpoint folder before the next one reads it, so a lost executor repeats part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.language_id import has_letters, identify_languages
from starmart.llm.near_dedup import drop_near_duplicates
from starmart.llm.packing import packed_sequences
from starmart.llm.pii import mask_personal_data
from starmart.llm.words import prepare_session
from starmart.session import scratch_path
from starmart.sources.scan import read_raw, table_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters; correct the declared language of the rest.

    A text that fits no model may be in a language that too few documents declare, so it stays as declared.
    """
    prepare_session(spark)
    found = identify_languages(docs, "text", "lang", "source").filter(has_letters("text"))
    return found.withColumn("lang", F.when(F.col("language_known"), F.col("language")).otherwise(F.col("lang"))).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    prepare_session(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of a benchmark item; cut shorter items from the rest."""
    prepare_session(spark)
    return drop_contaminated(docs, read_raw(spark, table_path(data_dir, "benchmark")))


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count characters anew."""
    prepare_session(spark)
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokenised documents into training sequences of at most 2048 tokens, each of one language."""
    prepare_session(spark)
    return packed_sequences(docs, lang_col="lang")


STAGES = [
    ("identify language", identify_language),
    ("drop near-duplicates", drop_copies),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mask personal data", mask_private_data),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = read_raw(spark, table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

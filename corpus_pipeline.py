"""Prepare a text corpus for training, one stage after the other.

Each stage takes what the one before kept and returns it changed; the last one
returns token ids.  Between stages the corpus is a Parquet table in the shared
work folder, so a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm import byte_bpe, language_id, near_duplicates, secret_scan, source_mix
from payrecon.llm.staging import corpus_table, staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose language cannot be told."""
    return language_id.keep_identified(docs, language_id.learn_dictionaries(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in texts by the name of their kind."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target sizes."""
    return source_mix.take_copies(docs, source_mix.mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    vocabulary = byte_bpe.Vocabulary(spark, os.environ["TOKENIZER_DIR"])
    keep = ("doc_id", "lang", "source", "text_sha256")
    texts = docs.withColumn("text_sha256", F.sha2("text", 256))
    decoded = byte_bpe.encode_and_decode(texts, vocabulary, keep)
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                          (F.sha2("data", 256) == F.coalesce("text_sha256", F.sha2(F.lit(""), 256))).alias("exact"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

"""The corpus pipeline: from raw documents to shuffled, tokenized training text.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
columns unchanged; the last one returns their tokens. ``run`` writes every
stage's result as Parquet to shared storage and hands what was written to the
next stage, so a lost executor never sends work back past the last stage.

A document with a NULL text has no letter, so it goes in the first stage. Of
repeated rows one is left after the second stage. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import byte_bpe, exact_dedup, language_id, mixing, queries, simhash_dedup
from marketlens.storage import new_output_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a language (no letter in the text) go; the others are labelled with the language found."""
    profiles = language_id.learn_profiles(queries.documents(spark, data_dir))
    return language_id.drop_unidentified(docs, profiles, lang_col="lang")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text, one stays."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by SimHash fingerprints, one stays."""
    return simhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are repeated or left out so that sources weigh by the square root of their size, then shuffled."""
    sizes = mixing.source_sizes(docs)
    rates = mixing.repetition_rates(sizes, mixing.tempered_weights(sizes))
    return mixing.mix_sources(docs, rates).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with whether they decode to its text."""
    return byte_bpe.tokenize(docs, byte_bpe.read_ranks())


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents table; the last stage's result."""
    docs, folder = queries.documents(spark, data_dir), new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The operators applied to the tables of a data folder, with production settings.

Each function takes the session and a folder with one Parquet table per name
and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    byte_bpe,
    dataset_manifest,
    exact_dedup,
    fingerprints,
    hard_negatives,
    language_id,
    license_scan,
    mixing,
    secret_scan,
    simhash_dedup,
    substring_dedup,
    token_rollups,
)
from marketlens.llm.shared import checkpointed
from marketlens.storage import new_output_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out() -> Column:
    """A fixed quarter of the documents that language profiles are not learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by profiles learned from the documents not held out."""
    docs = documents(spark, data_dir)
    profiles = language_id.learn_profiles(docs.where(~held_out()))
    found = language_id.identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc.doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the base kinds."""

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS]
    return secret_scan.find_secrets(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc.doc_id",
        *counts,
        F.sha2(listed(of_kind(*secret_scan.BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprint of every document and of its edited text, with their likeness."""
    return fingerprints.compare_with_edits(documents(spark, data_dir))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated so that sources weigh by the square root of their size, in random order."""
    docs = documents(spark, data_dir)
    sizes = mixing.source_sizes(docs)
    rates = mixing.repetition_rates(sizes, mixing.tempered_weights(sizes))
    return mixing.mix_sources(docs, rates).select("doc.*", "copy_no", "place")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests."""
    tokens = byte_bpe.encode_texts(documents(spark, data_dir), byte_bpe.read_ranks(tokenizer_dir))
    return tokens.select(
        "doc.doc_id",
        byte_bpe.token_count("tokens").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is passages of 35 words or more that stand elsewhere too."""
    kept = substring_dedup.remove_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash_dedup.near_duplicates(documents(spark, data_dir))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with its text stays."""
    return exact_dedup.exact_copies(documents(spark, data_dir))


def document_token_totals(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals by source, language and tokenizer version after four batches of changes.

    All documents are counted by two tokenizers; exact copies are then taken out;
    the word count moves from white-space words to runs of letters, a revision
    of every remaining document; and the copies come back with their current
    counts, so that the totals of each tokenizer cover all documents. The first
    batch is sent twice.
    """
    tokens = byte_bpe.encode_texts(documents(spark, data_dir), byte_bpe.read_ranks(tokenizer_dir))
    counted = tokens.select(
        *(f"doc.{c}" for c in ("doc_id", "text", "source", "lang")),
        byte_bpe.token_count("tokens").alias("bpe"),
        F.regexp_count("doc.text", F.lit(r"\S+")).alias("words"),
        F.regexp_count("doc.text", F.lit(r"\p{L}+")).alias("letters"),
    )
    counts = checkpointed(exact_dedup.exact_copies(counted, carry=("source", "lang", "bpe", "words", "letters")))
    gone, stay = counts.where("NOT kept"), counts.where("kept")

    def by(table: DataFrame, column: str, version: str) -> DataFrame:
        return table.select("source", "lang", F.lit(version).alias("tokenizer"), F.col(column).alias("n_tokens"))

    folder = new_output_dir(spark, "token-rollup")
    both = by(counts, "bpe", "byte_bpe_multi_50k").union(by(counts, "words", "words-1"))
    less = by(gone, "bpe", "byte_bpe_multi_50k").union(by(gone, "words", "words-1"))
    back = by(gone, "bpe", "byte_bpe_multi_50k").union(by(gone, "letters", "words-2"))
    batches = {
        "load": token_rollups.inserted(both),
        "copies": token_rollups.deleted(less),
        "letters": token_rollups.revised(by(stay, "words", "words-1"), by(stay, "letters", "words-2")),
        "copies-back": token_rollups.inserted(back),
    }
    for name in ("load", "copies", "load", "letters", "copies-back"):
        token_rollups.apply_batch(spark, folder, name, batches[name])
    return token_rollups.totals(spark, folder)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the hash tree of the table, with a proof that is checked.

    To show that proofs catch changes, a third of the documents are checked with
    the capital letters of their text made small.
    """
    docs = documents(spark, data_dir)
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    small = F.translate("text", ascii_uppercase, ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    found = F.when(altered, dataset_manifest.row_digest(*(F.col(c) for c in columns[:-1]), small))
    manifest = dataset_manifest.build_manifest(docs, columns, carry={"found": found})
    return (
        dataset_manifest.prove(manifest)
        .withColumn("folded", dataset_manifest.folded_root(F.coalesce("carried.found", "digest"), F.col("path")))
        .select(
            F.col("id").alias("doc_id"),
            F.col("digest").alias("leaf"),
            "subroot",
            "root",
            dataset_manifest.proof_digest(F.col("path")).alias("proof_sha256"),
            F.col("folded").alias("folded_root"),
            (F.col("folded") == F.col("root")).alias("verified"),
        )
    )


def vector_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with a seventh of the labels moved on by one as noise."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 100 == 0)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document; the score is the largest share of a notice or phrase that stands there."""
    phrases = F.filter("spans", lambda s: s["phrase"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(phrases, lambda s: s["start"])
    return license_scan.find_licenses(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc.doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )

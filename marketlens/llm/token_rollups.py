"""Token totals kept up to date by signed changes.

Totals are additive, so they never need recounting: an inserted document adds
its tokens to the total of its source, language and tokenizer version, a deleted
one subtracts them, and a revised one does both. A batch of changes is summed
to one row for each key that it touches and committed as one partition of the
rollup table; the totals are the sum over committed batches.

A batch commits by a folder rename and under its own name, so a batch that is
applied again, after a crash or by a second run, changes nothing. Batches may
arrive in any order. NULL sources, languages and versions are keys of their
own; a NULL token count counts as zero tokens. An empty batch commits and adds
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.storage import commit_partitions, new_output_dir, partition_values, remove_own_dir

KEYS = ("source", "lang", "tokenizer")
_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint, batch string"


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents; ``counts`` has the key columns and ``n_tokens``, a row a document."""
    return counts.select(*KEYS, F.lit(1).alias("docs"), F.coalesce("n_tokens", F.lit(0)).cast("long").alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents out again, with the counts they had."""
    return inserted(counts).select(*KEYS, (-F.col("docs")).alias("docs"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents whose count or key changed."""
    return deleted(before).unionByName(inserted(after))


def apply_batch(spark: SparkSession, table_dir: str, batch: str, changes: DataFrame) -> bool:
    """Commit a batch of changes; False if a batch of that name is there already."""
    if batch in partition_values(spark, table_dir, "batch"):
        return False
    staged = new_output_dir(spark, "rollup-batch")
    sums = changes.groupBy(*KEYS).agg(F.sum("docs").alias("n_docs"), F.sum("tokens").alias("n_tokens"))
    sums.write.parquet(f"{staged}/batch={batch}")
    committed = commit_partitions(spark, staged, table_dir, "batch")
    remove_own_dir(spark, staged)
    return bool(committed)


def totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents and tokens of each key over all committed batches; keys that hold nothing any more are left out."""
    rows = spark.read.schema(_SCHEMA).option("basePath", table_dir).parquet(table_dir)
    sums = rows.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return sums.where("n_docs != 0 OR n_tokens != 0")

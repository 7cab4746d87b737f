"""Mixing sources to target weights by Poisson replication.

A source holding ``size`` characters, of which the mixture should hold
``weight * total``, must be repeated ``weight * total / size`` times on average.
Each document draws its number of copies from a Poisson distribution with that
mean by inverting the distribution at a number hashed from the seed and the
document, so any run, retried task or cluster draws the same copies without
coordination. Every copy then gets a hashed place and the mixture is
distributed and sorted by it: a global shuffle.

Documents are drawn by id and text. Rows equal in both draw alike. A NULL source
is a source of its own; a source without a target weight, or without any
characters, is left out. An empty table gives an empty mixture.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import stored


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``(source, size)``: characters of whole texts in each source."""
    size = F.sum(F.coalesce(F.char_length(text_col), F.lit(0))).alias("size")
    return docs.groupBy(F.col(source_col).alias("source")).agg(size)


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """``(source, weight)`` in proportion to ``size ** exponent``: below 1, small sources gain."""
    return sizes.where("size > 0").select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def fixed_weights(sizes: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """``(source, weight)`` from given weights; sources not named are left out."""
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
    return sizes.select("source", table[F.col("source")].cast("double").alias("weight")).where("weight > 0")


def repetition_rates(sizes: DataFrame, weights: DataFrame, total: float | None = None) -> DataFrame:
    """``(source, rate)``: mean copies of a document, for a mixture of ``total`` characters (default: as many as there are)."""
    sums = sizes.agg(F.sum("size").alias("all_size")).crossJoin(weights.agg(F.sum("weight").alias("all_weight")))  # one row
    share = F.col("weight") / F.col("all_weight")
    target = F.lit(float(total)) if total is not None else F.col("all_size")
    return (
        sizes.withColumnRenamed("source", "name")
        .join(weights, F.col("name").eqNullSafe(F.col("source")))
        .where("size > 0")
        .crossJoin(sums)
        .select("source", (share * target / F.col("size")).alias("rate"))
    )


def poisson_table(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... copies, up to where the rest is below double precision."""
    top = F.ceil(rate + 9 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("cdf"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate / k)
        return F.struct(log_p.alias("log_p"), F.array_append(state["cdf"], F.element_at(state["cdf"], -1) + F.exp(log_p)).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), top), start, add)["cdf"]


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mixture: ``doc`` (the whole input row), ``copy_no`` from 1, and ``place`` in the global order.

    Partitions hold ascending places, and which partition a copy goes to is
    random as well, so reading files in order reads a shuffled mixture.
    """
    tables = stored(rates).select("source", poisson_table(F.col("rate")).alias("cdf"))
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("name"), key.alias("key"))
    draw = F.col("key").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    copies = F.size(F.filter("cdf", lambda below: below <= draw))
    drawn = rows.join(tables, F.col("name").eqNullSafe(F.col("source"))).select("doc", "key", copies.alias("copies"))
    return (
        drawn.where("copies > 0")
        .select("doc", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy_no"))
        .select("doc", "copy_no", F.xxhash64(F.lit(seed), "key", "copy_no").alias("place"))
        .repartition("place")
        .sortWithinPartitions("place")
    )

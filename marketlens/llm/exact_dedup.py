"""Exact duplicate texts, found with counting quotient filters.

Every task turns its texts' 64-bit fingerprints into a counting quotient
filter: the leading bits (the quotient) choose a slot, and the slot keeps the
sorted trailing bits (the remainders) with a count each. Filters merge without
loss, slot by slot, by merging the sorted remainders and adding the counts.
Only fingerprints counted more than once go on to a comparison of whole texts.
While their table is small enough to broadcast, unique texts are not shuffled.

NULL texts count as empty, and empty texts are equal to each other. Of equal
texts the row with the largest id stays; a NULL id loses to any other, and of
rows that share text and id exactly one stays. An empty table gives an empty
result. Columns other than id and text never take part in the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.shared import other_columns, stored, whole_groups

#: Leading fingerprint bits that choose a filter slot.
QUOTIENT_BITS = 12


def _add_counts(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values with the sum of their counts."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def _filter_builder(quotient_bits: int):
    shift = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One filter for the task's rows, a row for each slot in use."""
        prints, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            prints, counts = _add_counts(np.r_[prints, new], np.r_[counts, np.ones(len(new), np.int64)])
        slots = prints >> shift
        starts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]]) if len(slots) else np.zeros(0, np.int64)
        offsets = pa.array(np.r_[starts, len(slots)].astype(np.int32))
        remainders = (prints & ((np.uint64(1) << shift) - np.uint64(1))).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(slots[starts].astype(np.int32)),
                pa.ListArray.from_arrays(offsets, pa.array(remainders)),
                pa.ListArray.from_arrays(offsets, pa.array(counts)),
            ],
            ["quotient", "remainders", "counts"],
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the tasks' slots; give the fingerprints counted more than once."""
        for table in whole_groups(batches, "quotient", 5_000):
            table = table.combine_chunks()
            lists = table["remainders"].combine_chunks()
            slot = np.repeat(table["quotient"].to_numpy().astype(np.uint64), lists.value_lengths().to_numpy())
            prints = slot << shift | lists.flatten().to_numpy().view(np.uint64)
            prints, counts = _add_counts(prints, table["counts"].combine_chunks().flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(prints[counts > 1].view(np.int64))], ["fingerprint"])

    return build, merge


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int = QUOTIENT_BITS) -> DataFrame:
    """Values of the BIGINT column ``fingerprint`` that occur more than once."""
    build, merge = _filter_builder(quotient_bits)
    filters = fingerprints.select("fingerprint").mapInArrow(
        build, "quotient int, remainders array<bigint>, counts array<bigint>"
    )
    return filters.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(merge, "fingerprint bigint")


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``,
    then the document's own columns named in ``carry``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("row_id"),
        text.alias("body"),
        F.xxhash64(text).alias("fingerprint"),
        F.sha2(text, 256).alias("text_sha256"),
        F.struct(F.lit(0), *carry).alias("carried"),
    )
    suspects = rows.join(stored(repeated_fingerprints(rows)), "fingerprint", "left_semi")
    groups = (
        suspects.groupBy("fingerprint", "text_sha256", "body")  # equal bytes, not just equal hashes
        .agg(F.max("row_id").alias("last_id"), F.count(F.lit(1)).alias("copies"))
        .drop("body")
    )
    # The window only tells rows with one id and one text apart; distributing by id first keeps large groups spread.
    twins = Window.partitionBy("row_id", "text_sha256").orderBy(F.lit(1))
    return (
        rows.drop("body")
        .join(groups, ["fingerprint", "text_sha256"], "left")
        .withColumn("keep_id", F.coalesce("last_id", "row_id"))
        .withColumn("nth", F.row_number().over(twins))
        .select(
            F.col("row_id").alias(id_col),
            "keep_id",
            F.coalesce("copies", F.lit(1)).alias("group_size"),
            (F.col("row_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
            "text_sha256",
            *(F.col("carried")[c].alias(c) for c in carry),
        )
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their exact copies, columns unchanged."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(text).alias("fingerprint"))
    repeated = stored(repeated_fingerprints(rows))
    single = rows.join(repeated, "fingerprint", "left_anti").select("doc.*")
    doc = F.col("doc")
    rest = [doc[c].alias(c) for c in other_columns(docs, id_col, text_col)]
    best = F.struct(doc[id_col].alias(id_col), doc[text_col].isNotNull().alias("has text"), F.struct(F.lit(0), *rest).alias("rest"))
    last = (
        rows.join(repeated, "fingerprint", "left_semi")
        .groupBy("fingerprint", F.coalesce(doc[text_col], F.lit("")).alias("body"))
        .agg(F.max(best).alias("best"))
    )
    columns = {c: F.col("best")["rest"][c] for c in other_columns(docs, id_col, text_col)}
    columns |= {id_col: F.col("best")[id_col], text_col: F.when(F.col("best")["has text"], F.col("body"))}
    return single.unionByName(last.select(*(columns[c].alias(c) for c in docs.columns)))

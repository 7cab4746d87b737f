"""Near-duplicate documents by SimHash, through an index of positional bytes.

A document's 64-bit fingerprint has a bit set where more than half of its
word-shingle hashes have it. Two fingerprints that differ in at most ``d`` bits
differ in at most ``d`` of their eight bytes, so they share at least ``8 - d``
bytes at equal positions: the guaranteed minimum. The inverted index lists
fingerprints under each choice of that many positional bytes (a list for every
single byte would hold 1/256 of the corpus), tallies the shared bytes of the
pairs that meet in a list, keeps those that reach the minimum and verifies
their distance in bits. Members of a list differ in ``d`` bytes only, which
bounds its length at ``256 ** d`` however many near copies there are; pairs are
compared inside the task and only true links leave it.

Equal fingerprints collapse to one node before the index, so copies are never
paired. NULL texts count as empty; texts without words have fingerprint zero and
link like any other. Repeated rows are copies. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import component_roots
from marketlens.llm.shared import checkpointed, text_bytes, whole_groups

_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Fingerprint of a text, ASCII letters taken as lower case."""
    words = text.lower().split()  # bytes.split() parts at space and \x09-\x0D
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    span = min(shingle_words, len(words)) - 1
    starts = (ends - lengths)[: len(words) - span].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends[span:].tolist())])
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.stack([np.bincount(table[:, i], minlength=256) for i in range(8)]) @ _BITS
    return int.from_bytes(np.packbits(2 * ones > len(table), axis=1, bitorder="little").tobytes(), "big")


def simhash_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """``(row_id, text_hash, fingerprint)``, the fingerprint as the BIGINT with the same bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text, shingle_words) for text in batch["body"].to_pylist()]
            column = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["row_id"], batch["text_hash"], column], ["row_id", "text_hash", "fingerprint"]
            )

    body = text_bytes(text_col)
    rows = docs.select(F.col(id_col).alias("row_id"), F.xxhash64(body).alias("text_hash"), body.alias("body"))
    kind = rows.schema["row_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"row_id {kind}, text_hash bigint, fingerprint bigint")


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints at most ``max_distance`` bits apart."""
    least_shared = 8 - max_distance
    masks = [sum(255 << 8 * i for i in kept) for kept in combinations(range(8), least_shared)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = F.explode(F.array(*(F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(m))) for n, m in enumerate(masks))))
    index = fingerprints.select("fingerprint").distinct().select(postings.alias("posting"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "posting"):
            posting, prints = (table[c].to_numpy() for c in ("posting", "fingerprint"))
            left, lag = np.arange(len(posting)), 1
            while True:  # each row against the lag-th row after it, as long as any list is that long
                left = left[: np.searchsorted(left, len(posting) - lag)]
                left = left[posting[left] == posting[left + lag]]
                if not len(left):
                    break
                a, b = prints[left], prints[left + lag]
                apart = (a ^ b).view(np.uint64)
                shared = 8 - np.count_nonzero(apart.view(np.uint8).reshape(-1, 8), axis=1)
                near = (shared >= least_shared) & (np.bitwise_count(apart) <= max_distance)
                if near.any():
                    yield pa.RecordBatch.from_arrays([pa.array(a[near]), pa.array(b[near])], ["a", "b"])
                lag += 1

    return index.repartition("posting").sortWithinPartitions("posting").mapInArrow(link, "a bigint, b bigint")


def _components(prints: DataFrame, max_distance: int) -> DataFrame:
    """``(fingerprint, root)`` for each distinct fingerprint, ``root`` naming its component."""
    roots = component_roots(fingerprint_links(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    nodes = prints.select("fingerprint").distinct().join(roots, "fingerprint", "left")
    return nodes.select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``max_distance``
    differing bits lead to, the document's own included.
    """
    prints = checkpointed(simhash_fingerprints(docs, id_col, text_col, shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("row_id").alias("first_id")).join(_components(prints, max_distance), "fingerprint")
    first = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = nodes.join(first, "root").select("fingerprint", "component_id")
    hexed = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return prints.join(classes, "fingerprint").select(F.col("row_id").alias(id_col), hexed.alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One document of each component stays, columns unchanged: the one with the smallest id.

    A NULL id gives way to any other; documents with equal ids are told apart
    by their text, and of wholly equal rows one stays.
    """
    text_hash = F.xxhash64(text_bytes(text_col))
    prints = checkpointed(simhash_fingerprints(docs, id_col, text_col, shingle_words))
    rows = prints.groupBy("row_id", "text_hash", "fingerprint").agg(F.count(F.lit(1)).alias("twins"))
    first = F.min(F.struct(F.col("row_id").isNull(), "row_id", "text_hash", "twins")).alias("first")
    stay = rows.join(_components(prints, max_distance), "fingerprint").groupBy("root").agg(first)
    stay = checkpointed(stay.select("first.row_id", "first.text_hash", "first.twins"))
    tagged = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("doc row_id"), text_hash.alias("text_hash"))

    def chosen(keys: DataFrame) -> DataFrame:
        match = (tagged["text_hash"] == keys["text_hash"]) & tagged["doc row_id"].eqNullSafe(keys["row_id"])
        return tagged.join(keys, match, "left_semi")

    repeated = chosen(stay.where("twins > 1")).groupBy("doc row_id", "text_hash").agg(F.first("doc").alias("doc"))
    return chosen(stay.where("twins = 1")).select("doc.*").union(repeated.select("doc.*"))

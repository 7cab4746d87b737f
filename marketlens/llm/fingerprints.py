"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once. The leading bits of the hash choose one of
BINS bins, and a bin keeps the smallest hash that falls into it. An empty bin
takes the value of a filled one, tried in a pseudo-random order that depends on
the bin alone (optimal densification), so that equal shingle sets always agree
and the estimate stays unbiased. Each value is then hashed once more with the number
of its bin, and only the lowest BITS bits are stored: bins that hold copies of
one value match another text's by chance independently of each other, so short
texts are told apart as well as long ones.

Two fingerprints agree in a bin if the smallest shingles are equal, or by chance
in one of ``2 ** BITS`` cases; the estimate takes that chance out again.

A text of fewer words than a shingle is one shingle. A text without words (NULL,
empty, white space) has the empty fingerprint: likeness 1 to another such text,
0 to any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.shared import WordHashes, arrow_schema, checkpointed

SHINGLE_WORDS = 5
BINS = 256
BITS = 4

_FACTORS = np.array([pow(0x9E3779B97F4A7C15, n, 2**64) for n in range(1, SHINGLE_WORDS + 1)], np.uint64)
_EMPTY = np.uint64(2**64 - 1)
_BIN_OFFSETS = np.arange(BINS, dtype=np.uint64) * _FACTORS[0]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def fingerprint(text: str, known: WordHashes) -> str:
    words = text.encode().split()
    if not words:
        return ""
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for n in range(width):
        shingles += hashes[n : n + len(shingles)] * _FACTORS[n]
    shingles = _mixed(shingles)
    bins = np.full(BINS, _EMPTY)
    np.minimum.at(bins, (shingles >> np.uint64(56)).astype(np.intp) % BINS, shingles)
    filled, attempt = bins != _EMPTY, 0
    missing = np.flatnonzero(~filled)
    while len(missing):
        attempt += 1
        donor = (_mixed((missing + BINS * attempt).astype(np.uint64)) % np.uint64(BINS)).astype(np.intp)
        found = filled[donor]
        bins[missing[found]] = bins[donor[found]]
        missing = missing[~found]
    low = (_mixed(bins + _BIN_OFFSETS) & np.uint64(2**BITS - 1)).astype(np.uint8)
    return (low[::2] << 4 | low[1::2]).tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated share of common shingles, from 0 to 1."""
    if not one or not other:
        return float(one == other)
    same = sum(map(str.__eq__, one, other)) / BINS
    chance = 2.0**-BITS
    return max(0.0, (same - chance) / (1 - chance))


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_RESULT = "row_id {}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of an edited form of each, with their likeness.

    The edited text has its second half replaced by the start of the next
    document's text, by ascending id (the first follows the last; NULL ids come
    first, equal ids are ordered by text). Texts are shuffled once, into ranges
    of ids; each range hands over its first and last row, and a second, small
    step compares those across ranges.
    """
    def result(known: WordHashes, row: tuple, following: tuple) -> tuple:
        """Rows are (id, text, fingerprint)."""
        edited = _edited(row[1], following[1])
        changed = fingerprint(edited, known)
        digest = sha256(edited.encode()).hexdigest()
        return (row[0], len(row[1]), digest, row[2], changed, likeness(row[2], changed), likeness(row[2], following[2]))

    def in_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part = WordHashes(), TaskContext.get().partitionId()
        first = last = None
        for batch in batches:
            done = []
            for row_id, text in zip(batch["row_id"].to_pylist(), batch["body"].to_pylist()):
                row = (row_id, text, fingerprint(text, known))
                if last:
                    done.append((*result(known, last, row), None, None, None))
                first, last = first or row, row
            yield packed(done)
        if last:
            edge = lambda row, end: (row[0], None, None, row[2], None, None, None, part, end, row[1])
            yield packed([edge(first, "first"), edge(last, "last")])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows = [result(known, (r["row_id"], r["body"], r["fingerprint"]), (None, r["next_body"], r["next_fingerprint"])) for r in batch.to_pylist()]
            columns = list(zip(*rows)) or [()] * len(plain)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, plain)], schema=plain)

    rows = docs.select(F.col(id_col).alias("row_id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    schema = _RESULT.format(rows.schema["row_id"].dataType.simpleString())
    edge_columns = "part int, end string, body string"
    arrow = arrow_schema(f"{schema}, {edge_columns}")
    plain = arrow_schema(schema)
    ordered = rows.withColumn("tie", F.xxhash64("body")).repartitionByRange("row_id", "tie").sortWithinPartitions("row_id", "tie", "body")
    found = checkpointed(ordered.select("row_id", "body").mapInArrow(in_range, f"{schema}, {edge_columns}"))

    heads = found.where("end = 'first'").select(F.col("part").alias("next"), F.col("body").alias("next_body"), F.col("fingerprint").alias("next_fingerprint"))
    lasts = found.where("end = 'last'").select("part", "row_id", "body", "fingerprint")
    by_part = Window.partitionBy(F.lit(0)).orderBy("part")  # over a row for each range, not over documents
    everything = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.lead("part").over(by_part), F.min("part").over(everything))
    edges = lasts.join(lasts.select("part", following.alias("next")), "part").join(heads, "next")
    edges = edges.select("row_id", "body", "fingerprint", "next_body", "next_fingerprint").mapInArrow(across, schema)
    return found.where("end is null").drop("part", "end", "body").union(edges).withColumnRenamed("row_id", id_col)


"""Hard negatives for contrastive training: rows that look like an anchor but carry another label.

Anchors and candidates are dealt into tiles, and every pair of tiles is one unit
of work: an integer matrix product by Strassen's recursion gives the scores of
all its pairs, of which only the best per anchor leave the tile. They are kept
in heaps that merge: first inside a pair of tiles, block by block, then between
tiles. One pass finds each anchor's positives; a second one fills, for each
positive, the window of scores in which a negative counts as hard.

Vectors are scaled and rounded down to integers, so scores are exact and ties
are real; they go to the smaller id. Scores must fit 64 bits: a vector whose
scaled length is 2^30 or more fails the job. Shorter vectors count as padded
with zeros. Rows with a NULL id, label or vector, or with a component that is
NULL or not finite, take no part. Ids are taken to be unique; exact repeats of
a row count once. An empty table gives an empty result.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.shared import arrow_schema, checkpointed

#: Rows of a tile, for anchors and for candidates.
TILE_ROWS = 8192
#: Anchors and candidates scored at once inside a pair of tiles.
BLOCK_ANCHORS, BLOCK_CANDIDATES = 1024, 2048
#: Matrices with a side up to this length are multiplied directly.
DIRECT = 32
BEST = "key bigint, place int, score bigint, id bigint"


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices from seven half-size products instead of eight."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= DIRECT:
        return a @ np.ascontiguousarray(b.T).T  # int64 products run faster down contiguous columns
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


class Heaps:
    """For each of ``n`` rows the best ``size`` entries: high scores first, ties by smaller id."""

    def __init__(self, n: int, size: int):
        self.n, self.size = n, size
        self.row, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(n, np.iinfo(np.int64).min)  # a lower score can't enter any more

    def add(self, row: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        row, score, ids = np.r_[self.row, row], np.r_[self.score, score], np.r_[self.id, ids]
        order = np.lexsort((ids, ~score, row))
        row, score, ids = row[order], score[order], ids[order]
        new = np.r_[True, (np.diff(row) != 0) | (np.diff(score) != 0) | (np.diff(ids) != 0)][: len(row)]
        row, score, ids = row[new], score[new], ids[new]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = place < self.size
        self.row, self.score, self.id = row[best], score[best], ids[best]
        full = place == self.size - 1
        self.least[row[full]] = score[full]


def _matrix(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of scaled integers, padded with zeros."""
    lists = vectors.combine_chunks()
    filled = np.arange(width) < lists.value_lengths().to_numpy()[:, None]
    scaled = np.zeros(filled.shape)
    scaled[filled] = np.floor(lists.flatten().to_numpy().astype(np.float64) * scale)
    if len(scaled) and np.square(scaled).sum(axis=1).max() >= 2.0**60:
        raise ValueError("a vector is too long for exact 64-bit scores; use a smaller scale")
    return scaled.astype(np.int64)


def _tile_search(per_anchor: int, scale: int, window: tuple[int, int] | None):
    """Best candidates of a pair of tiles: with the anchor's label, or with another one and a score in the window."""
    schema = arrow_schema(BEST)

    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        if not anchors.num_rows or not candidates.num_rows:
            return schema.empty_table()
        width = max(max(t["vector"].combine_chunks().value_lengths().to_numpy()) for t in (anchors, candidates))
        keys, own, label = (anchors[c].to_numpy() for c in ("key", "id", "label"))
        ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
        left, right = _matrix(anchors["vector"], width, scale), _matrix(candidates["vector"], width, scale).T
        places = 1
        if window:
            lists = anchors["positive_scores"].combine_chunks()
            counts = lists.value_lengths().to_numpy()
            places = counts.max()
            known = np.arange(places) < counts[:, None]
            low, high = np.ones(known.shape, np.int64), np.zeros(known.shape, np.int64)  # empty where there is no positive
            positive = lists.flatten().to_numpy()
            low[known], high[known] = -(-positive * window[0] // 100), positive * window[1] // 100
        best = Heaps(len(keys) * places, per_anchor)
        for at in range(0, len(keys), BLOCK_ANCHORS):
            some = slice(at, at + BLOCK_ANCHORS)
            for start in range(0, len(ids), BLOCK_CANDIDATES):
                block = slice(start, start + BLOCK_CANDIDATES)
                scores = strassen(left[some], right[:, block])
                same = label[some, None] == labels[block]
                for place in range(places):
                    least = best.least[place::places][some, None]
                    if window:
                        fits = ~same & (scores >= np.maximum(low[some, place, None], least)) & (scores <= high[some, place, None])
                    else:
                        fits = same & (own[some, None] != ids[block]) & (scores >= least)
                    row, column = np.nonzero(fits)
                    best.add((at + row) * places + place, scores[row, column], ids[block][column])
        row, place = np.divmod(best.row, places)
        return pa.Table.from_arrays([pa.array(keys[row]), pa.array(place.astype(np.int32)), pa.array(best.score), pa.array(best.id)], schema=schema)

    return search


def _best(anchors: DataFrame, rows: DataFrame, n: int, scale: int, window: tuple[int, int] | None = None) -> DataFrame:
    """The best ``n`` rows for each anchor (and place in its list of positives), with their ``rank`` from 1."""
    anchor_tiles, row_tiles = (max(1, ceil(t.count() / TILE_ROWS)) for t in (anchors, rows))

    def dealt(table: DataFrame, own: str, tiles: int, other: str, others: int) -> DataFrame:
        """Rows in tiles by a hash of their id, once for every tile of the other side."""
        tile = F.pmod(F.xxhash64("id"), F.lit(tiles).cast("long"))
        return table.withColumns({own: tile, other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))})

    left = dealt(anchors, "anchor_tile", anchor_tiles, "row_tile", row_tiles)
    right = dealt(rows, "row_tile", row_tiles, "anchor_tile", anchor_tiles)
    pair = ["anchor_tile", "row_tile"]
    found = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(_tile_search(n, scale, window), BEST)
    order = Window.partitionBy("key", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(
    table: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """Hard negatives for every anchor (a row where ``anchor`` holds) and each of its positives.

    The positives are the ``positives`` rows of the anchor's label that score
    highest; for each one come up to ``negatives`` rows of other labels whose
    score lies in the window, given in percent of the positive's score.
    Columns: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), anchor.alias("is_anchor")
    ).where(finite & F.col("id").isNotNull() & F.col("label").isNotNull())
    anchors = rows.where("is_anchor").drop("is_anchor").distinct()
    anchors = checkpointed(anchors.withColumn("key", F.xxhash64("id", "label", "vector")))
    rows = rows.drop("is_anchor")
    near = checkpointed(_best(anchors, rows, positives, scale))
    lists = near.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))
    known = anchors.join(lists.select("key", F.col("found.score").alias("positive_scores")), "key")
    hard = _best(known, rows, negatives, scale, window)
    named = near.select("key", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        hard.join(named, ["key", "place"])
        .join(anchors.select("key", F.col("id").alias("anchor_id")), "key")
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )

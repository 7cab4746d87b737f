"""Repeated passages, found with suffix trees that are partitioned by prefix.

A suffix starts at every word that has a whole window of words after it. Windows
that start at two places are what the deep internal nodes of the corpus's suffix
tree stand for: nodes at least a window deep, with two leaves or more. The tree
is never held as a whole. Suffixes are split into groups that share a prefix, and
each group's subtree is built in memory on its own.

Which prefix. Grouping by a suffix's very first words would send every word of
the corpus to about a window's length of groups. The group is named instead by
the piece of PREFIX_WORDS words with the smallest hash inside the suffix's
window. Equal windows still meet, while neighbouring suffixes mostly share that
piece and travel together as one block of text. Blocks whose piece occurs once in
the corpus are leaves at once and never sent.

How long. A group of more than GROUP_BLOCKS blocks, such as a passage in a third
of all documents, is split by a longer prefix: the whole window. At that length
a group is a single node and only needs counting, which starts map-side.

A subtree is built level by level: words are numbered, then nodes of depth 2, 4,
8 and so on are numbered by the pair of nodes that they join, down to the
window's depth. The comparison is exact within a group; windows of split groups
are compared by 128-bit hashes.

NULL texts have no words. Texts shorter than a window lose nothing. Repeated rows
repeat each other's windows. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import WordHashes, arrow_schema, checkpointed, text_bytes, whole_groups

PREFIX_WORDS = 8
GROUP_BLOCKS = 100_000

_FACTORS = np.array([pow(0x9E3779B97F4A7C15, n, 2**64) for n in range(1, PREFIX_WORDS + 1)], np.uint64)
#: A piece's place in its stretch of text takes the low 24 bits.
_TOP = np.uint64(2**64 - 2**24)
_STRETCH = 1 << 23
_KEY = "k1 bigint, k2 int"
_BLOCKS = f"{_KEY}, prefix bigint, first int, windows int"


def text_blocks(words: list[bytes], window: int, known: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(prefix, first, windows)``: runs of windows whose smallest piece is the same one."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(PREFIX_WORDS, window)
    pieces = np.zeros(len(words) - width + 1, np.uint64)
    for n in range(width):
        pieces += hashes[n : n + len(pieces)] * _FACTORS[n]
    pieces ^= pieces >> np.uint64(29)
    pieces *= np.uint64(0xBF58476D1CE4E5B9)
    needed = window - width + 1
    least = np.concatenate(
        [_leftmost_least(pieces[n : n + _STRETCH + needed - 1], needed) + n for n in range(0, len(pieces) - needed + 1, _STRETCH)]
    )
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return pieces[least[first]].view(np.int64), first.astype(np.int32), np.diff(np.r_[first, len(least)]).astype(np.int32)


def _leftmost_least(pieces: np.ndarray, needed: int) -> np.ndarray:
    """Where the smallest of ``needed`` pieces from each position on stands; a piece counts by its top 40 bits."""
    least = pieces & _TOP | np.arange(len(pieces), dtype=np.uint64)
    covers = 1
    while covers < needed:
        step = min(covers, needed - covers)
        least = np.minimum(least[:-step], least[step:])
        covers += step
    return (least & ~_TOP).astype(np.int64)


class _Numbers(dict):
    """Word to a number of its own."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def repeated_starts(blocks: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """``(block, word)`` of every window in the blocks that starts at two places or more."""
    numbers = _Numbers()
    split = [block.split() for block in blocks]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    node = np.fromiter((numbers[word] for words in split for word in words), np.int64, sizes.sum())
    block = np.repeat(np.arange(len(split)), sizes)
    word = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    start = np.flatnonzero(word + window <= sizes[block])
    depth = 1
    while depth < window:  # number the deeper nodes by the nodes that they join, as many as fit 62 bits
        bits = max(1, int(node.max()).bit_length())
        steps = sorted({min(n * depth, window - depth) for n in range(62 // bits)})
        depth += steps[-1]
        if depth == window:
            joined = sum(node[start + step] << bits * n for n, step in enumerate(steps))
        else:
            joined = sum(node[step : len(node) - steps[-1] + step] << bits * n for n, step in enumerate(steps))
        node = np.unique(joined, return_inverse=True)[1]
    found = node if window > 1 else node[start]
    start = start[np.bincount(found)[found] > 1] if len(start) else start
    return block[start], word[start]


def _runs(block: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive words within a block begin, and how long they are."""
    begin = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (word[1:] != word[:-1] + 1)][: len(word)])
    return begin, np.diff(np.r_[begin, len(word)])


def _repeats(rows: DataFrame, window: int, group_blocks: int) -> DataFrame:
    """``(k1, k2, first, windows)``: runs of repeated windows in each document."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            found = [text_blocks(text.as_py().split(), window, known) for text in batch["body"]]
            counts = [len(prefix) for prefix, _, _ in found]
            columns = [pa.array(np.repeat(batch[k].to_numpy(), counts)) for k in ("k1", "k2")]
            if counts:
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(np.concatenate(c)) for c in zip(*found))], ["k1", "k2", "prefix", "first", "windows"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k1, k2, body, blocks in zip(*(batch[c] for c in ("k1", "k2", "body", "blocks"))):
                words, rows = body.as_py().split(), []
                for b in blocks.as_py():
                    first, windows = b["first"], b["windows"]
                    if not b["split"]:
                        rows.append((b["prefix"], None, first, windows, b" ".join(words[first : first + windows + window - 1])))
                        continue
                    for n in range(first, first + windows):  # the whole window is the prefix
                        digest = xxhash.xxh3_128_digest(b" ".join(words[n : n + window]))
                        rows.append((int.from_bytes(digest[:8], "big", signed=True), digest[8:], n, 1, None))
                keys = [pa.array([k.as_py()] * len(rows), k.type) for k in (k1, k2)]
                if rows:
                    yield pa.RecordBatch.from_arrays([*keys, *(pa.array(c, f.type) for c, f in zip(zip(*rows), list(cut_schema)[2:]))], schema=cut_schema)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "prefix", 5_000):
            block, word = repeated_starts(table["words"].to_pylist(), window)
            begin, length = _runs(block, word)
            of = block[begin]
            first = table["first"].to_numpy()[of] + word[begin]
            columns = [table["k1"].to_numpy()[of], table["k2"].to_numpy()[of], first.astype(np.int32), length.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["k1", "k2", "first", "windows"])

    cut_columns = f"{_KEY}, prefix bigint, rest binary, first int, windows int, words binary"
    cut_schema = arrow_schema(cut_columns)
    blocks = rows.select("k1", "k2", "body").mapInArrow(locate, _BLOCKS)
    groups = blocks.groupBy("prefix").agg(F.count(F.lit(1)).alias("blocks")).where("blocks > 1")
    groups = checkpointed(groups)
    too_large = bool(groups.where(F.col("blocks") > group_blocks).take(1))
    groups = groups.select("prefix", (F.col("blocks") > group_blocks).alias("split"))
    lists = blocks.join(groups, "prefix").groupBy("k1", "k2").agg(F.collect_set(F.struct("prefix", "first", "windows", "split")).alias("blocks"))
    pieces = rows.join(lists, ["k1", "k2"]).mapInArrow(cut, cut_columns)
    in_memory = pieces.where("rest IS NULL").drop("rest").repartition("prefix").sortWithinPartitions("prefix")
    repeats = in_memory.mapInArrow(grow, f"{_KEY}, first int, windows int")
    if too_large:
        counted = checkpointed(pieces.where("rest IS NOT NULL").drop("words"))
        nodes = counted.groupBy("prefix", "rest").count().where("count > 1")
        repeats = repeats.union(counted.join(nodes, ["prefix", "rest"], "left_semi").select("k1", "k2", "first", "windows"))
    return repeats


def remove_repeats(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text", group_blocks: int = GROUP_BLOCKS
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by a space.

    A word goes if any window of ``window`` words that covers it starts anywhere
    else as well, in the same document or another.
    """

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for body, repeats in zip(batch["body"], batch["repeats"].to_pylist()):
                words = body.as_py().split()
                n_words.append(len(words))
                if repeats:
                    stays = np.ones(len(words), bool)
                    for r in repeats:
                        stays[r["first"] : r["first"] + r["windows"] + window - 1] = False
                    words = [words[n] for n in np.flatnonzero(stays).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = [batch["row_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n_words", "n_removed", "kept"])

    body = text_bytes(text_col)
    rows = docs.select(
        F.col(id_col).alias("row_id"), body.alias("body"), F.xxhash64(id_col, body).alias("k1"), F.hash(body, id_col).alias("k2")
    )
    repeats = _repeats(rows, window, group_blocks)
    lists = repeats.groupBy("k1", "k2").agg(F.collect_set(F.struct("first", "windows")).alias("repeats"))
    kind = rows.schema["row_id"].dataType.simpleString()
    return rows.join(lists, ["k1", "k2"], "left").mapInArrow(strip, f"`{id_col}` {kind}, n_words bigint, n_removed bigint, kept string")

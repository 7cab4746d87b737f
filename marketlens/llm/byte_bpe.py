"""Byte-level BPE encoding and decoding by corpus-level merge replay.

Instead of encoding word after word, a task collects the distinct pieces of
its slice of the corpus and replays the vocabulary's merges over all of them at
once. An inverted index leads from a mergeable token pair to the positions
where it stands; merges are taken in rank order, and each one touches only the
two neighbours of the positions it joins, whose new pairs enter the index.
Every occurrence of a piece then takes its ids from the replayed table.

The vocabulary (rank file, about a megabyte) is read once where the job starts
and sent to the tasks. NULL and empty texts have no tokens. Very long pieces are
replayed like short ones, in time that grows almost linearly. Repeated rows give
repeated results and an empty table an empty one.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import text_bytes

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: White space is Unicode's property; `\s` alone would also take the separators U+001C to U+001F.
_S = r"\p{White_Space}"
#: How a text is split before merging: letters, English endings, numbers, other signs, white space.
SPLIT_PATTERN = (
    rf" ?\p{{L}}++|'(?:s|t|re|ve|m|ll|d)| ?\p{{N}}++| ?[^{_S}\p{{L}}\p{{N}}]++|{_S}+(?!\P{{White_Space}})|{_S}+"
)
#: Bytes of distinct pieces whose ids a task keeps before it starts afresh.
TABLE_BYTES = 8 << 20
#: Characters of text whose pieces a task holds at once.
SLICE_CHARS = 2 << 20


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> dict[bytes, int]:
    """Token bytes to rank from a rank file in ``folder`` (default: the environment's ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class MergeReplay:
    """Ids of pieces under one vocabulary, learned a slice of the corpus at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = [bytes([b]) for b in range(256)]
        self.pairs = np.full((256, 256), -1, np.int64)  # ranks of the two-byte tokens
        for token, rank in ranks.items():
            if len(token) == 2:
                self.pairs[token[0], token[1]] = rank
        self.fence = b"\0" * (1 + max(map(len, ranks)))  # no token contains it, so nothing merges across
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.ids: dict[str, bytes] = {}
        self.size = 0

    def learn(self, pieces: Iterable[str]) -> None:
        """Replay the merges over all pieces not known yet."""
        find, known = self.ranks.get, self.ids
        longer: list[str] = []
        for piece in pieces:
            raw = piece.encode()
            self.size += len(raw)
            if (rank := find(raw)) is None:
                longer.append(piece)
            else:
                known[piece] = struct.pack("<I", rank)
        raws = [piece.encode() for piece in longer]
        ends = np.cumsum([len(raw) + 1 for raw in raws], dtype=np.int64)  # a piece's bytes, then a fence
        raw = np.frombuffer(b"\0".join([*raws, b""]), np.uint8)

        token = [self.bytes[b] for b in raw.tolist()]
        for fence in (ends - 1).tolist():
            token[fence] = self.fence
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        first = self.pairs[raw[:-1], raw[1:]] if len(raw) else np.zeros(0, np.int64)
        first[ends - 2] = -1
        first[ends[:-1] - 1] = -1
        pair_rank = [*first.tolist(), -1]
        order = np.argsort(first, kind="stable")
        ranked = first[order]
        starts = np.flatnonzero(np.r_[ranked[:1] >= 0, (ranked[1:] != ranked[:-1]) & (ranked[1:] >= 0)])
        # The inverted index: rank of a token pair's merge -> positions where the pair stands.
        index = dict(zip(ranked[starts].tolist(), (x.tolist() for x in np.split(order, starts)[1:])))
        queue = list(index)  # ascending, so already a heap

        while queue:
            rank = heapq.heappop(queue)
            places = index.pop(rank, ())
            if not places:
                continue
            places.sort()
            merged, earlier = self.tokens[rank], False
            for n, i in enumerate(places):
                if pair_rank[i] != rank:
                    continue  # another merge took the pair apart
                h, j = before[i], after[i]
                k = after[j]
                token[i], pair_rank[j], after[i], before[k] = merged, -1, k, i
                for left, new in ((i, find(merged + token[k], -1)), (h, find(token[h] + merged, -1))):
                    pair_rank[left] = new
                    if new >= 0:
                        if new in index:
                            index[new].append(left)
                        else:
                            index[new] = [left]
                            heapq.heappush(queue, new)
                        earlier |= new <= rank
                if earlier:  # the new pair's merge comes before the rest of these
                    if rank not in index:
                        heapq.heappush(queue, rank)
                    index[rank] = index.get(rank, []) + places[n + 1 :]
                    break
        start = 0
        for piece, end in zip(longer, ends.tolist()):
            ids = []
            while start < end - 1:
                ids.append(find(token[start]))
                start = after[start]
            known[piece] = struct.pack(f"<{len(ids)}I", *ids)
            start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if self.size > TABLE_BYTES:
            self.ids.clear()
            self.size = 0
        split = list(map(self.split, texts))
        self.learn(set().union(*split).difference(self.ids))
        return [b"".join(map(self.ids.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """``doc`` (the whole input row), ``tokens`` (packed ids) and ``decoded`` (the bytes the ids stand for)."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("tokens binary, decoded binary")
    def replayed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        replay = MergeReplay(vocabulary.value)
        for texts in batches:
            tokens = [ids for part in _slices(texts) for ids in replay.encode(part)]
            yield pd.DataFrame({"tokens": tokens, "decoded": list(map(replay.decode, tokens))})

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.struct("*").alias("doc"), replayed(text).alias("found")).select("doc", "found.*")


def _slices(texts: pd.Series) -> Iterator[list[str]]:
    """Runs of texts holding about SLICE_CHARS characters each."""
    number = (texts.str.len().cumsum() // SLICE_CHARS).to_numpy()
    return (part.tolist() for part in np.split(texts.to_numpy(), np.flatnonzero(np.diff(number)) + 1) if len(part))


def tokenize(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """The documents with ``tokens`` (packed ids) in place of the text, ``n_tokens`` and whether ids decode to the text.

    Columns that come in named ``tokens``, ``n_tokens`` or ``decodes`` give way to these.
    """
    found = encode_texts(docs, ranks, text_col)
    same = F.col("decoded") == text_bytes("doc." + text_col)
    rest = [F.col("doc")[c].alias(c) for c in docs.columns if c not in (text_col, "tokens", "n_tokens", "decodes")]
    return found.select(*rest, "tokens", token_count("tokens").alias("n_tokens"), same.alias("decodes"))


def token_count(tokens: str) -> Column:
    return (F.octet_length(tokens) / 4).cast("long")

"""Secrets in texts: a keyword automaton first, anchored patterns near its hits, checksums last.

One Aho-Corasick pass over the lower-cased text finds every keyword. Only where a
keyword stands is that keyword's pattern tried, anchored at the keyword, so texts
without keywords cost one pass. Token formats that embed a checksum count only
if it is right, which rules out look-alikes.

Runs of hexadecimal digits have no keyword of their own; every four-digit piece
serves as one, and the first piece of a run is where the run starts.

Kinds: ``assign`` (a credential assigned to a telling name), ``access`` (cloud
access key ids), ``hex`` (long hexadecimal strings), ``github`` and ``npm``
(tokens ending in the CRC-32 of their random part, in base 62) and ``xprv``
(extended private keys with a Base58Check sum). A NULL text counts as empty and
has no secrets. Matches of one kind never overlap. An empty table gives an empty
result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import product
from typing import NamedTuple
from zlib import crc32

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def ends_in_crc(match: re.Match[str]) -> bool:
    """Whether a token's last six characters are the base-62 CRC-32 of the thirty before."""
    body, check = match[1][:30], match[1][30:]
    value = 0
    for digit in check:
        value = value * 62 + BASE62.index(digit)
    return value == crc32(body.encode())


def has_base58_sum(match: re.Match[str]) -> bool:
    """Whether the last four of 82 decoded bytes begin the double SHA-256 of the others."""
    value = 0
    for digit in match[0]:
        value = value * 58 + BASE58.index(digit)
    if value >> 82 * 8:
        return False
    raw = value.to_bytes(82, "big")
    return sha256(sha256(raw[:78]).digest()).digest()[:4] == raw[78:]


class Rule(NamedTuple):
    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[str]
    valid: Callable[[re.Match[str]], bool]


RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
        ),
        lambda match: len(match[1]) >= 8,
    ),
    Rule("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda match: len(match[0]) >= 16),
    Rule(
        "hex",
        tuple(map("".join, product("0123456789abcdef", repeat=4))),
        re.compile(r"[0-9a-f]+"),
        lambda match: len(match[0]) >= 32,
    ),
    Rule("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), ends_in_crc),
    Rule("npm", ("npm_",), re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), ends_in_crc),
    Rule("xprv", ("xprv",), re.compile(rf"xprv[{BASE58}]{{107}}(?![{BASE58}])"), has_base58_sum),
)
_ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, rule in enumerate(RULES):
        for keyword in rule.keywords:
            automaton.add_word(keyword, (number, len(keyword)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """``(start, rule number, end)`` of each secret, in that order; offsets in code points, end exclusive."""
    lower = text.lower()
    if len(lower) != len(text):  # a letter whose lower case is longer would shift offsets
        lower = text.translate(_ASCII_LOWER)
    searched = [0] * len(RULES)
    spans = []
    for last, (number, length) in automaton.iter(lower):
        start = last + 1 - length
        if start >= searched[number] and (match := RULES[number].pattern.match(text, start)):
            searched[number] = match.end()
            if RULES[number].valid(match):
                spans.append((start, number, match.end()))
    return sorted(spans)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``doc`` (the whole input row) and ``spans``: an array of kind, start and end."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = keyword_automaton()
        for texts in batches:
            yield pd.Series(
                [
                    [{"kind": RULES[number].kind, "start": start, "end": end} for start, number, end in find_spans(text, automaton)]
                    for text in texts
                ],
                dtype=object,
            )

    return docs.select(F.struct("*").alias("doc"), scan(F.coalesce(F.col(text_col), F.lit(""))).alias("spans"))

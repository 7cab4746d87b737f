"""Licences in texts, by matching statistics against a suffix automaton of licence notices.

All notices and short phrases go into one generalised suffix automaton over
words. A text is then read once, word by word: the automaton always knows the
longest run of words up to here that stands in some notice, and where. Where a
run can't be continued, and is long enough, it counts as a match. Matches of
one notice that follow each other in the text and in the notice, with few words
between them, are chained into a span, which counts if it covers enough of the
notice; so notices with a changed name or year, or a few words put in, are found.
Phrases count wherever all their words stand next to each other.

Words are runs of digits, letters of either case (A-Z become small) and any
characters outside ASCII. A NULL text counts as empty and has no licence. An
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that projects put on their files, with the licence's label.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions:": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
    "version.": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer.": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.": "mpl",
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
    "use, compile, sell, or distribute this software": "unlicense",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
}

#: Words that a match has at least.
LEAST_MATCH = 5
#: Other words that may stand between two matches of a span.
MOST_BETWEEN = 8
#: Share of a notice that a span covers at least.
LEAST_SHARE = 0.6
#: Bytes of a text that are split into words at once.
SLICE_BYTES = 1 << 20

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SEPARATOR = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
SPANS = "array<struct<label: string, start: bigint, end: bigint, share: double, phrase: boolean>>"


def split_words(text: str) -> Iterator[list[bytes]]:
    """The words of a text, a slice at a time."""
    raw, start = text.encode().lower(), 0
    while start < len(raw):
        cut = SEPARATOR.search(raw, start + SLICE_BYTES)
        end = cut.start() if cut else len(raw)
        yield WORD.findall(raw, start, end)
        start = end


class SuffixAutomaton:
    """States stand for the word sequences that occur in the templates, grouped by where they end."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.ends: list[dict[int, list[int]]] = [{}]  # template -> positions just behind the sequence

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state of the longest sequence at ``before`` followed by a word it already has."""
        found = self.next[before][word]
        if self.length[found] == self.length[before] + 1:
            return found
        copy = self._state(self.length[before] + 1, self.link[found], dict(self.next[found]))
        self.link[found] = copy
        while before >= 0 and self.next[before].get(word) == found:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def add(self, template: int, words: list[bytes]) -> int:
        """Add a template; the state of its whole sequence."""
        last = 0
        for position, word in enumerate(words, 1):
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, before = self._state(self.length[last] + 1, 0, {}), last
                while before >= 0 and word not in self.next[before]:
                    self.next[before][word] = new
                    before = self.link[before]
                if before >= 0:
                    self.link[new] = self._split(before, word)
                last = new
            self.ends[last].setdefault(template, []).append(position)
        return last

    def finish(self) -> None:
        """Hand positions on to the shorter sequences that end there too."""
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for template, positions in self.ends[state].items():
                shorter = self.ends[self.link[state]]
                shorter[template] = sorted({*shorter.get(template, ()), *positions})


@dataclass
class Chain:
    start: int
    end: int
    reached: int
    covered: int


class LicenseScanner:
    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str]):
        self.automaton = SuffixAutomaton()
        texts = [*phrases, *notices]
        self.labels = [*phrases.values(), *notices.values()]
        self.words = [[w for part in split_words(text) for w in part] for text in texts]
        whole = [self.automaton.add(number, words) for number, words in enumerate(self.words)]
        self.automaton.finish()
        self.first_notice = len(phrases)
        own = defaultdict(list)
        for number, state in enumerate(whole[: self.first_notice]):
            own[state].append(number)
        self.phrases: list[list[int]] = [[] for _ in self.automaton.next]  # phrases that end where a state's sequences do
        for state in sorted(range(1, len(self.phrases)), key=self.automaton.length.__getitem__):
            self.phrases[state] = self.phrases[self.automaton.link[state]] + own[state]

    def scan(self, text: str) -> tuple[int, list[tuple[str, int, int, float, bool]]]:
        """Words of the text, and its spans: label, first word, word behind the last, share of the template, phrase or not."""
        following, link, lengths, phrases = self.automaton.next, self.automaton.link, self.automaton.length, self.phrases
        known = following[0]
        at = state = length = 0
        spans, matches = [], []
        for words in split_words(text):
            for at, word in enumerate(words, at):
                if word not in known:
                    if length:
                        if length >= LEAST_MATCH:
                            matches.append((at, length, state))
                        state = length = 0
                    continue
                if word not in following[state]:
                    if length >= LEAST_MATCH:
                        matches.append((at, length, state))
                    while word not in following[state]:
                        state = link[state]
                    length = lengths[state]
                state = following[state][word]
                length += 1
                for number in phrases[state]:
                    size = len(self.words[number])
                    if size <= length:
                        spans.append((self.labels[number], at + 1 - size, at + 1, 1.0, True))
            at += len(words) > 0
        if length >= LEAST_MATCH:
            matches.append((at, length, state))
        return at, sorted(spans + self._chained(matches))

    def _chained(self, matches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float, bool]]:
        """Spans of notices from matches (end in the text, words, state), which come in text order."""
        spans, chains = [], {}

        def close(template: int) -> None:
            chain, size = chains.pop(template), len(self.words[template])
            if chain.covered >= LEAST_SHARE * size:
                spans.append((self.labels[template], chain.start, chain.end, chain.covered / size, False))

        for end, length, state in matches:
            for template, positions in self.automaton.ends[state].items():
                if template < self.first_notice:
                    continue
                chain = chains.get(template)
                if chain:
                    later = next((p for p in positions if p > chain.reached), None)
                    if later and end - length - chain.end <= MOST_BETWEEN:
                        chain.covered += min(length, later - chain.reached, end - chain.end)
                        chain.end, chain.reached = end, later
                        continue
                    close(template)
                chains[template] = Chain(end - length, end, positions[0], length)
        for template in list(chains):
            close(template)
        return spans


def find_licenses(
    docs: DataFrame, text_col: str = "text", phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """``doc`` (the whole input row), ``n_words`` and ``spans``: label, start and end in words, share, phrase or not."""

    @F.pandas_udf(f"struct<n_words: bigint, spans: {SPANS}>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(phrases, notices)
        names = ("label", "start", "end", "share", "phrase")
        for texts in batches:
            found = [scanner.scan(text) for text in texts]
            yield pd.DataFrame({"n_words": [n for n, _ in found], "spans": [[dict(zip(names, s)) for s in spans] for _, spans in found]})

    found = docs.select(F.struct("*").alias("doc"), scan(F.coalesce(F.col(text_col), F.lit(""))).alias("found"))
    return found.select("doc", "found.n_words", "found.spans")

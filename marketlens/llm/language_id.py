"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams, most frequent first. A
document's own most frequent n-grams are compared with every profile: an n-gram
that stands ``d`` ranks away from its place in the profile adds ``d``, one that
the profile lacks adds the profile's length. The language with the smallest sum,
the out-of-place distance, is the prediction.

N-grams come from lower-cased runs of letters with a space at either end, so
digits, signs and markup carry no weight. Of equally frequent n-grams, shorter
ones lead, then those first by code points. A NULL text, or one without a
letter, is ``und`` with score 0. Ties between languages go to the first in the
alphabet. An empty table gives an empty result; without labelled rows every text
is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Language of texts without letters.
UNDETERMINED = "und"
#: N-grams in a profile, for languages and documents alike.
PROFILE_LENGTH = 300
#: Different labelled texts that profiles are learned from, about this many a language, chosen by a hash of the text.
ROWS_PER_LANGUAGE = 2_000
#: Bits of a code point; an n-gram of up to three characters is one 64-bit number.
CHARACTER_BITS = 21

_letters = regex.compile(r"\p{L}+").findall


def pack(ngram: str) -> int:
    number = 0
    for character in ngram:
        number = number << CHARACTER_BITS | ord(character)
    return number


def unpack(number: int) -> str:
    characters = ""
    while number:
        characters = chr(number & (1 << CHARACTER_BITS) - 1) + characters
        number >>= CHARACTER_BITS
    return characters


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct packed n-grams of one to three characters, ascending, and how often each stands in the text."""
    words = _letters((text or "").lower())
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    one = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.int32).astype(np.int64)
    letter = one != ord(" ")
    two = one[:-1] << CHARACTER_BITS | one[1:]
    three = two[:-1] << CHARACTER_BITS | one[2:]
    return np.unique(np.concatenate([one[letter], two, three[letter[1:-1]]]), return_counts=True)  # none spans two words


def learn_profiles(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE
) -> dict[str, list[str]]:
    """Language to its most frequent n-grams, from rows with a text and a language.

    Profiles need a bounded sample only: about ``rows_per_language`` different
    texts of each language. Copies of a text count once, so a text that stands
    in many rows weighs no more than others. The result holds PROFILE_LENGTH
    n-grams a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["body"]):
                ngrams, counts = count_ngrams(text.as_py())
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(ngrams)), pa.array(ngrams), pa.array(counts)], ["lang", "ngram", "n"])

    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("body")).dropna().withColumn("hash", F.xxhash64("body"))
    sizes = {r["lang"]: r["count"] for r in rows.select("lang", "hash").distinct().groupBy("lang").count().collect()}  # a row a language
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))))
    draw = F.pmod("hash", F.lit(1_000_000)) / 1e6
    drawn = rows.where(draw < share[F.col("lang")]).select("lang", "body").distinct()
    counts = drawn.mapInArrow(count, "lang string, ngram bigint, n bigint")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    top = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")).withColumn("rank", rank)
    profiles: dict[str, list[str]] = {}
    for r in top.where(F.col("rank") <= PROFILE_LENGTH).orderBy("lang", "rank").collect():  # PROFILE_LENGTH rows a language
        profiles.setdefault(r["lang"], []).append(unpack(r["ngram"]))
    return profiles


class ProfileMatcher:
    """Out-of-place distances to a set of profiles."""

    def __init__(self, profiles: dict[str, list[str]]):
        self.languages = sorted(profiles)
        row = {ngram: i for i, ngram in enumerate(sorted({pack(ngram) for profile in profiles.values() for ngram in profile}))}
        self.ngrams = np.array(list(row), np.int64)
        self.ranks = np.full((len(row), len(profiles)), -1)
        for column, language in enumerate(self.languages):
            for rank, ngram in enumerate(profiles[language]):
                self.ranks[row[pack(ngram)], column] = rank

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its closeness: 1 for equal profiles, 0 where no n-gram is shared."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not len(self.ngrams):
            return UNDETERMINED, 0.0
        top = ngrams[np.argsort(-counts, kind="stable")[:PROFILE_LENGTH]]
        row = np.searchsorted(self.ngrams, top).clip(max=len(self.ngrams) - 1)
        ranks = np.where((self.ngrams[row] == top)[:, None], self.ranks[row], -1)
        away = np.where(ranks < 0, PROFILE_LENGTH, np.abs(ranks - np.arange(len(top))[:, None])).sum(0)
        best = int(away.argmin())
        return self.languages[best], 1 - float(away[best]) / (PROFILE_LENGTH * len(top))


def identify_languages(docs: DataFrame, profiles: dict[str, list[str]], text_col: str = "text") -> DataFrame:
    """``doc`` (the whole input row) with ``lang_pred`` and ``score``."""

    @F.pandas_udf("lang_pred string, score double")
    def match(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = ProfileMatcher(profiles)
        for texts in parts:
            yield pd.DataFrame([matcher(text) for text in texts], columns=["lang_pred", "score"])

    # Marked as not deterministic, so that a filter on the result doesn't run the matcher a second time.
    found = docs.select(F.struct("*").alias("doc"), match.asNondeterministic()(F.col(text_col)).alias("found"))
    return found.select("doc", "found.lang_pred", "found.score")


def drop_unidentified(
    docs: DataFrame, profiles: dict[str, list[str]], text_col: str = "text", lang_col: str | None = None
) -> DataFrame:
    """The documents that have a language; texts without any letter go.

    Columns are unchanged, but for ``lang_col``, if named: it takes the language
    that was found, so that missing and wrong labels are mended. A text with
    letters stays, with its label, even if there was no profile to compare it with.
    """
    found = identify_languages(docs, profiles, text_col)
    known = F.col("lang_pred") != UNDETERMINED
    has_letter = F.col("doc")[text_col].rlike(r"\p{L}")
    doc = {c: F.col("doc")[c].alias(c) for c in docs.columns}
    if lang_col:
        doc[lang_col] = F.when(known, F.col("lang_pred")).otherwise(F.col("doc")[lang_col]).alias(lang_col)
    return found.where(known | has_letter).select(*doc.values())

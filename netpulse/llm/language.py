"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams by rank. A
document gets the language whose profile its own ranking is least out of
place with: the sum of rank differences, where an n-gram that the profile
lacks counts as the profile's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from netpulse.llm.tables import hash_fraction, held_out, map_arrow, read_table

#: N-grams in a profile, and the most that count in a document.
PROFILE_SIZE = 400
#: About so many documents of each language are enough to rank its n-grams.
DOCS_PER_LANGUAGE = 4000
UNKNOWN = "und"
#: N-grams of this many letters are counted at a time, to bound memory.
SLICE = 1 << 20

_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)
    return _letters


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three letters and their counts.

    Case is ignored; every run of other characters is one blank, which marks
    word ends in n-grams of two and three. An n-gram is its code points,
    21 bits each, in one integer.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letter_table()[points]
    if not letter.any():
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    kept = letter | np.concatenate(([True], letter[:-1]))
    chars = np.where(letter, points, 32)[kept].astype(np.int64)
    chars = np.pad(chars, (int(chars[0] != 32), int(chars[-1] != 32)), constant_values=32)
    parts = []
    for start in range(0, len(chars), SLICE):
        one = chars[start : start + SLICE + 2]
        two = (one[:-1] << 21) | one[1:]
        three = (two[:-1] << 21) | one[2:]
        one = one[:SLICE]
        codes = np.sort(np.concatenate((one[one != 32], two[:SLICE], three)))
        first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
        parts.append((codes[first], np.diff(first, append=len(codes))))
    if len(parts) == 1:
        return parts[0]
    codes, where = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, ties by code."""
    return codes[np.lexsort((codes, -counts))[:size]]


def learn_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE, docs_per_language: int = DOCS_PER_LANGUAGE
) -> dict[str, list[int]]:
    """Each language's ranked n-grams, from rows with ``doc_id``, ``text`` and ``lang``.

    Rows without a language or text are passed over. Of a language with more
    than ``docs_per_language`` documents, about that many are read, chosen by
    a hash of their id.
    """
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    shares = {r["lang"]: min(1.0, docs_per_language / r["n"]) for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return {}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                codes, n = count_ngrams(text.as_py())
                if lang.as_py() in totals:
                    before = totals[lang.as_py()]
                    codes, where = np.unique(np.concatenate((before[0], codes)), return_inverse=True)
                    n = np.bincount(where, np.concatenate((before[1], n))).astype(np.int64)
                totals[lang.as_py()] = codes, n
        for lang, (codes, n) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(n)], ["lang", "code", "n"])

    sampled = known.where(hash_fraction(F.col("doc_id"), 1) < share).select("text", "lang")
    summed = map_arrow(sampled, counts, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = W.partitionBy("lang").orderBy(F.desc("n"), "code")
    profiles: dict[str, list[int]] = {}
    for row in summed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["code"])
    return profiles


class Profiles:
    """Language profiles laid out for comparison with many documents."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> None:
        self.size, self.languages = size, sorted(profiles)
        self.codes = np.unique(np.array([c for p in profiles.values() for c in p], dtype=np.int64))
        self.ranks = np.full((len(self.codes) + 1, len(profiles)), -1, dtype=np.int64)
        for k, lang in enumerate(self.languages):
            self.ranks[np.searchsorted(self.codes, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def closest(self, text: str | None) -> tuple[str, float]:
        """The best language and how well it fits, from 0 to 1."""
        own = ranked(*count_ngrams(text), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, own)
        at[(at < len(self.codes)) & (self.codes[np.minimum(at, len(self.codes) - 1)] != own)] = len(self.codes)
        ranks = self.ranks[at]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (len(own) * self.size))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from its whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there are no profiles. Equally close languages: the first by
    name. Repeated rows are kept; other columns are ignored.
    """
    table = Profiles(profiles, size)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [table.closest(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return map_arrow(docs.select("doc_id", "text"), predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; ``held_out`` rows took no part in learning."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, learn_profiles(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

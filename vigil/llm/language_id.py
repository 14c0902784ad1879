"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent character n-grams, most
frequent first.  A text's own list is compared with each profile: every n-gram
counts the places it is out of, or the profile's whole length if it is missing
there.  The language with the least sum wins.

N-grams are one to three characters of lower-cased letters, with any run of
other characters as one blank, packed into 64-bit integers so that numpy
counts a text in one sort.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.components import free_name
from vigil.llm.samples import sample_per_label

UNDETERMINED = "und"
PROFILE_SIZE = 400
#: Texts read to learn one language.
SAMPLE_PER_LANGUAGE = 500
BLANK = 32
#: Characters counted at a time, which bounds memory for very long texts.
CHUNK = 1 << 20


def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or a blank."""
    table = np.full(sys.maxunicode + 1, BLANK, dtype=np.int64)
    for code in range(sys.maxunicode + 1):
        character = chr(code)
        if character.isalpha():
            lower = character.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def count_ngrams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text in ascending order, and how often each occurs."""
    grams, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for start in range(0, len(text), CHUNK):
        part = text[max(0, start - 2):start + CHUNK].encode("utf-32-le", "surrogatepass")
        codes = letters[np.frombuffer(part, dtype=np.uint32)]
        codes = np.concatenate(([BLANK], codes, [BLANK]))
        codes = codes[(codes != BLANK) | np.concatenate(([True], codes[:-1] != BLANK))]
        two = (codes[:-1] << 21) | codes[1:]
        found, n = np.unique(np.concatenate((codes[codes != BLANK], two, (two[:-1] << 21) | codes[2:])), return_counts=True)
        if len(grams):
            grams, at = np.unique(np.concatenate((grams, found)), return_inverse=True)
            counts = np.bincount(at, np.concatenate((counts, n))).astype(np.int64)
        else:
            grams, counts = found, n
    return grams, counts


@dataclass(frozen=True)
class Profiles:
    """Ranks of n-grams in each language's profile; ``size`` where one lacks an n-gram."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @staticmethod
    def of(ranked: dict[str, list[int]], size: int) -> Profiles:
        languages = sorted(ranked)
        grams = np.unique(np.array([g for row in ranked.values() for g in row], dtype=np.int64))
        ranks = np.full((len(languages), len(grams)), size, dtype=np.int64)
        for i, language in enumerate(languages):
            ranks[i, np.searchsorted(grams, ranked[language])] = np.arange(len(ranked[language]))
        return Profiles(languages, grams, ranks, size)

    def closest(self, grams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """The language of least distance, the first by name among equals, and
        its closeness: 1 for an equal profile, 0 for one without a common n-gram."""
        top = grams[np.argsort(-counts, kind="stable")[:self.size]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == top, self.ranks[:, at], self.size)
        off = np.where(ranks < self.size, np.abs(ranks - np.arange(len(top))), self.size).sum(axis=1)
        best = int(off.argmin())
        return self.languages[best], float(1 - off[best] / (self.size * len(top)))


def learn_profiles(texts: DataFrame, id: str = "doc_id", text: str = "text", label: str = "lang",
                   per_language: int = SAMPLE_PER_LANGUAGE, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from at most ``per_language`` texts of each label, chosen by a hash of their id.

    Rows without id, text or label are passed over.  The chosen ids are
    broadcast: they are at most ``per_language`` for each label."""
    spark = texts.sparkSession
    rows = texts.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(text).alias("text"))
    chosen = sample_per_label(rows, per_language).select("id").distinct()
    letters = spark.sparkContext.broadcast(letter_table())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, group in batch.groupby("label"):
                found = [count_ngrams(t, letters.value) for t in group["text"]]
                grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)
                yield pd.DataFrame({"label": language, "gram": grams, "n": n})

    counts = (rows.dropna().join(F.broadcast(chosen), "id").select("label", "text")
              .mapInPandas(count, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("n"), "gram"))
    ranked: dict[str, list[int]] = {}
    for r in sorted(counts.withColumn("place", place).where(F.col("place") <= size).collect(), key=lambda r: r["place"]):
        ranked.setdefault(r["label"], []).append(r["gram"])
    return Profiles.of(ranked, size)


def identify_language(texts: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (closeness, 0 to 1), which replace columns of those names.

    The whole text counts.  A text that is null or has no letter is ``und``
    with score 0, and so is every text if nothing was learned."""
    shipped = texts.sparkSession.sparkContext.broadcast(
        (letter_table(), (profiles.languages, profiles.grams, profiles.ranks, profiles.size)))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters, known = shipped.value[0], Profiles(*shipped.value[1])
        for batch in batches:
            out = []
            for t in batch:
                grams, counts = count_ngrams(t, letters) if isinstance(t, str) else ([], [])
                # a single character packs into the lowest bits, so a text with letters starts with one
                out.append(known.closest(grams, counts) if known.languages and len(grams) and grams[0] < 1 << 21
                           else (UNDETERMINED, 0.0))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    found = F.pandas_udf(predict, "lang_pred string, score double")(F.col(text))
    kept = [c for c in texts.columns if c not in ("lang_pred", "score")]
    new = free_name(texts)
    return texts.withColumn(new, found).select(*kept, f"{new}.lang_pred", f"{new}.score")

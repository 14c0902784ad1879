"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain Latin letters.  An Aho-Corasick
automaton then finds all lexicon entries in one pass.  An entry is the start
of a word with a weight.  Where several entries fit a word the longest decides,
so a longer exception phrase of weight zero acquits a word or word pair that a
shorter entry would charge.  The weights found, set against the text's length,
give the score through a small logistic model.

Entries, weights, exceptions and the model are learned from labelled texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.samples import sample_per_label

#: Labelled texts read for each of the two labels.
SAMPLE_PER_LABEL = 2000
ENTRY_LENGTHS = range(4, 11)
#: Share of the toxic texts an entry must occur in, and its least weight.
LEAST_SHARE = 0.01
LEAST_WEIGHT = 1.5

#: Letters of other scripts that look like Latin ones, and digits written for letters.
LOOKALIKES = dict(zip("аеорсухіѕјԁԛԝһ" "αειοκνρτυ" "01345789@", "aeopcyxisjdqwh" "aeiokvptu" "oieastbga"))
#: Full-width forms of the printable ASCII characters.
LOOKALIKES |= {chr(0xFEE0 + code): LOOKALIKES.get(chr(code).lower(), chr(code).lower()) for code in range(0x21, 0x7F)}
FOLD = str.maketrans(LOOKALIKES)


def fold(text: str) -> str:
    return text.lower().translate(FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights (exceptions weigh 0) and the model over :func:`measures`."""

    weights: dict[str, float]
    model: list[float] = field(default_factory=lambda: [-4.0, 1.0, 1.0, 1.0, 0.0])

    def with_exceptions(self, phrases: list[str]) -> Lexicon:
        """Also acquits the given words or phrases."""
        return Lexicon(self.weights | {fold(p): 0.0 for p in phrases}, self.model)


def automaton_of(lexicon: Lexicon) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        automaton.add_word(entry, (len(entry), weight))
    automaton.make_automaton()
    return automaton


def measures(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float, float, float]:
    """Of a text's charged words: total weight, weight per hundred words, how
    many different ones, each as a logarithm; and that of the number of words."""
    folded = fold(text or "")
    words = folded.count(" ") + 1
    at_start: dict[int, tuple[int, float]] = {}
    if len(automaton):
        for end, (length, weight) in automaton.iter(folded):
            start = end - length + 1
            if (start == 0 or not folded[start - 1].isalnum()) and length > at_start.get(start, (0, 0))[0]:
                at_start[start] = (length, weight)
    until, total, kinds = -1, 0.0, set()
    for start, (length, weight) in sorted(at_start.items()):
        if weight == 0:
            until = max(until, start + length)
        elif start >= until:
            total += weight
            kinds.add(folded[start:start + length])
    return math.log1p(total), math.log1p(100 * total / words), math.log1p(len(kinds)), math.log(words)


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[float]:
    """Weighted logistic regression with a small ridge, by Newton's method."""
    x, beta = np.column_stack((np.ones(len(x)), x)), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.1 * beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), slope)
        beta = beta + step
    return beta.tolist()


def learn_lexicon(texts: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
                  per_label: int = SAMPLE_PER_LABEL) -> Lexicon:
    """Learns from at most ``per_label`` texts of label 1 and as many of label 0, chosen by a hash of their id.

    Rows without id, text or label are passed over.  What is broadcast and
    collected is bounded by ``per_label``.  Without texts of both labels the
    lexicon is empty."""
    known = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)").dropna()
    sizes = dict(known.groupBy("label").count().collect())
    sample = (texts.select(F.col(id).alias("id"), F.col(text).alias("text")).dropna()
              .join(F.broadcast(sample_per_label(known, per_label)), "id").select("text", "label"))

    def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        texts_seen = [0, 0]
        for batch in batches:
            for t, y in zip(batch["text"], batch["label"]):
                words = set(regex.findall(r"[^\W_]+", fold(t)))
                counts[y].update({w[:n] for w in words for n in ENTRY_LENGTHS if len(w) >= n})
                texts_seen[y] += 1
        entries = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"entry": ["", *entries], "clean": [texts_seen[0], *(counts[0][e] for e in entries)],
                            "toxic": [texts_seen[1], *(counts[1][e] for e in entries)]})

    counted = (sample.mapInPandas(starts, "entry string, clean long, toxic long").groupBy("entry")
               .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where((F.col("toxic") >= max(5, LEAST_SHARE * min(per_label, sizes.get(1, 0)))) | (F.col("entry") == "")))
    found = {r["entry"]: (r["clean"], r["toxic"]) for r in counted.collect()}
    clean, toxic = found.pop("", (0, 0))
    if not clean or not toxic:
        return Lexicon({})
    odds = {e: math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1)) for e, (c, t) in found.items()}
    weights: dict[str, float] = {}
    for entry in sorted(odds, key=len):  # a longer entry stays only if it says something else than its start
        shorter = next((weights[entry[:n]] for n in range(len(entry) - 1, 3, -1) if entry[:n] in weights), None)
        if shorter is None and odds[entry] >= LEAST_WEIGHT or shorter and odds[entry] >= shorter + 0.7:
            weights[entry] = odds[entry]
        elif shorter and odds[entry] <= 0:
            weights[entry] = 0.0
    lexicon = Lexicon(weights)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = automaton_of(lexicon)
        for batch in batches:
            rows = [(*measures(t, automaton), float(y)) for t, y in zip(batch["text"], batch["label"])]
            yield pd.DataFrame(rows, columns=list("abcdy"))

    rows = np.array(sorted(tuple(r) for r in sample.mapInPandas(measured, "a double, b double, c double, d double, y double").collect()))
    y = rows[:, -1]
    share = sizes[1] / (sizes[0] + sizes[1])
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    return Lexicon(weights, _fit(rows[:, :-1], y, weight))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The score of a text, from 0 to 1; a null text counts as empty."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton, model = automaton_of(lexicon), lexicon.model
        for batch in batches:
            sums = (model[0] + sum(b * x for b, x in zip(model[1:], measures(t if isinstance(t, str) else "", automaton)))
                    for t in batch)
            yield pd.Series([1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in sums], dtype=float)

    return F.pandas_udf(score, "double")(text)


def score_texts(texts: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Adds ``score`` and ``predicted`` (1 from a score of 0.5), which replace columns of those names."""
    scored = texts.withColumn("score", toxicity(F.col(text), lexicon))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

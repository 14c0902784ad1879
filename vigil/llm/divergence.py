"""How far the word use of each source departs from its language and from other sources.

1. Tasks count terms of whole texts and pass on one row per source and term.
2. Every language keeps the terms that enough of its documents hold, each as a
   row of counts by source.
3. A source's smoothed share of a term is a whole number of billionths, so all
   sums are exact.
4. The distance of two sources adds up over all kept terms, most of which stand
   in few sources.  It starts from two sources without any term.  Terms that
   one of them holds correct it, counted once for each distinct share.
5. Terms that both hold correct it again.  They come from frequent-pattern
   trees: term rows are inserted in source order, rows that begin alike share a
   path, and each node meets each of its ancestors once for all rows through it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.components import save
from vigil.session import new_run_dir

SCALE, SMOOTHING = 1_000_000_000, 5
#: Terms counted and tree nodes held in a task before it passes them on.
COUNTED_TERMS = 400_000
TREE_NODES = 200_000
#: For each byte, what it adds to a term: letters and non-ASCII bytes stay, A-Z in lower case, others part terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``: uses of each term and the documents that hold it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups: dict = {}

        def counted() -> Iterator[pd.DataFrame]:
            for (lang, source), (uses, holders) in groups.items():
                yield pd.DataFrame({"lang": lang, "source": source, "term": [term.decode() for term in uses],
                                    "n": list(uses.values()), "documents": [holders[term] for term in uses]})
            groups.clear()

        for batch in batches:
            for lang, source, text in batch[["lang", "source", "text"]].itertuples(index=False, name=None):
                terms = text.encode().translate(LETTERS).split()
                if not terms:
                    continue
                uses, holders = groups.setdefault((lang, source), (Counter(), Counter()))
                uses.update(terms)
                holders.update(set(terms))
                if sum(len(uses) for uses, _ in groups.values()) > COUNTED_TERMS:
                    yield from counted()
        yield from counted()

    part = documents.mapInPandas(count, "lang string, source string, term string, n long, documents long")
    return part.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms))``, null without terms."""
    above, below = (count + SMOOTHING).cast("decimal(27,0)") * F.lit(SCALE), F.nullif(total + SMOOTHING * terms, F.lit(0))
    return F.call_function("div", above, below.cast("decimal(27,0)")) + 1


class TermTree:
    """Term rows as paths of ``(source, share)`` items, with the number of rows through each node."""

    def __init__(self) -> None:
        self.nodes: dict[tuple[int, int, int], int] = {}
        self.unused: list[int] = []
        self.rows: list[int] = []

    def insert(self, sources: list[int], shares: list[int], unused: list[int]) -> None:
        node = -1
        for source, value, without in zip(sources, shares, unused):
            node = self.nodes.setdefault((node, source, value), len(self.nodes))
            if node == len(self.rows):
                self.rows.append(0)
                self.unused.append(without)
            self.rows[node] += 1

    def corrections(self) -> pd.DataFrame | None:
        """``a, b, value`` for sources that share terms, ``a`` before ``b``: what their common terms add to
        the distance beyond what each source's terms add alone.  None if no two do."""
        parent, source, value = np.array(list(self.nodes), dtype=np.int64).reshape(-1, 3).T
        unused, rows = np.array(self.unused, dtype=np.int64), np.array(self.rows, dtype=np.int64)
        sums, low, high = [], parent, np.arange(len(parent))
        while len(high := high[low >= 0]):
            low = low[low >= 0]
            extra = (np.abs(value[high] - value[low]) - np.abs(value[high] - unused[low])
                     - np.abs(unused[high] - value[low]) + np.abs(unused[high] - unused[low]))
            found = pd.DataFrame({"a": source[low], "b": source[high], "value": extra * rows[high]})
            sums.append(found.groupby(["a", "b"], as_index=False).sum())
            low = parent[low]
        return pd.concat(sums).groupby(["a", "b"], as_index=False).sum() if sums else None


def common_terms(paths: DataFrame) -> DataFrame:
    """``lang, a, b, value`` summed over rows of ``lang, sources, shares, unused``, each pair in both orders."""

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees: dict[str, TermTree] = {}

        def summed() -> Iterator[pd.DataFrame]:
            for lang, tree in trees.items():
                if (found := tree.corrections()) is not None:
                    yield found.assign(lang=lang)
            trees.clear()

        for batch in batches:
            for lang, sources, shares, unused in batch[["lang", "sources", "shares", "unused"]].itertuples(index=False, name=None):
                trees.setdefault(lang, TermTree()).insert(sources.tolist(), shares.tolist(), unused.tolist())
                if sum(len(tree.nodes) for tree in trees.values()) > TREE_NODES:
                    yield from summed()
        yield from summed()

    one_way = paths.mapInPandas(grow, "lang string, a long, b long, value long")
    return one_way.select("lang", F.explode(F.array(F.struct("a", "b", "value"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "value"))).alias("x")).select("lang", "x.*")


def source_divergence(documents: DataFrame, min_documents: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` lists all other sources of the language by their distance,
    which is 0 for a language without kept terms.  Part ``term`` lists the
    ``top`` terms that the source uses more than its language does.  Equal
    values are ranked by item.  Null texts, languages and sources count as
    empty ones, repeated rows count each, and other columns are left out.
    An empty table gives no rows."""
    folder = new_run_dir(documents.sparkSession, "divergence")
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = (count_terms(rows).groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"), F.sum("n").alias("all_n"), F.collect_list(F.struct("source", "n")).alias("uses"))
            .where(F.col("documents") >= min_documents))
    uses = save(kept.select("lang", "term", "all_n", F.explode("uses").alias("use")).select("lang", "term", "all_n", "use.*"), folder, "uses")

    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = uses.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("all_total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source"))
    known = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
             .na.fill(0, ["total", "terms", "all_total"]))
    groups = save(known.select("*", number.alias("a"), F.coalesce(share(F.lit(0), F.col("total"), F.col("terms")), F.lit(0)).alias("unused")), folder, "groups")

    shares = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "a", "unused", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("all_n"), F.col("all_total"), F.col("terms")).alias("usual"))

    def ranked(found: DataFrame, part: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    marked = ranked(shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value")), "term")

    other = groups.select("lang", F.col("source").alias("item"), F.col("a").alias("b"), F.col("unused").alias("other_unused"))
    apart = F.abs(F.col("unused") - F.col("other_unused"))
    pairs = groups.join(other, "lang").where("a != b")
    alone = (shares.groupBy("lang", "a", "unused", "share").agg(F.count("*").alias("n")).join(other, "lang").where("a != b")
             .select("lang", "a", "b", (F.col("n") * (F.abs(F.col("share") - F.col("other_unused")) - apart)).alias("value")))
    path = (shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("a", "share", "unused"))).alias("path"))
            .select("lang", F.col("path.a").alias("sources"), F.col("path.share").alias("shares"), F.col("path.unused").alias("unused")))
    corrections = (alone.unionByName(alone.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value")).unionByName(common_terms(path))
                   .groupBy("lang", "a", "b").agg(F.sum("value").alias("correction")))
    distance = F.col("terms") * apart + F.coalesce("correction", F.lit(0))
    return ranked(pairs.join(corrections, ["lang", "a", "b"], "left").withColumn("value", distance), "pair").unionByName(marked.where(F.col("rank") <= top))

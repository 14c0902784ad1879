"""Screening of review and document text against the lexicons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import add_once
from vigil.functions.text import mask_all
from vigil.operators.grading import level_expr, tier_terms
from vigil.operators import matching as matcher
from vigil.operators.matching import (MAX_BROADCAST_TERMS, LexiconTooLarge, collect_bounded, count_hits, hits, labels_of, terms_at,
                                      tier_lookup)
from vigil.plans.common import (batch_lexicon, batch_terms, graded_entries, stream_lexicon, stream_terms, tier_keywords,
                                tier_map, word_lists)
from vigil.sources.lexicon import lexicon_alternatives, text_file_lines
from vigil.tables import read_table

REVIEWS = "order_reviews"
REVIEW_COLS = ["order_id", "created_time", "ai_review"]

# The fixed lexicon of the document screening report, by tier.
DOCUMENT_LEXICON = {
    "p0": ["rights reserved", "token"],
    "p1": ["shw", "qui", "@"],
    "p2": ["tion", "tioning", "whst", "erth", "License", "zzzzqq"],
}


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REVIEWS).select(*REVIEW_COLS)


def with_batch_hits(df: DataFrame, terms: list[str], text: str = "ai_review",
                    out: str = "hits") -> DataFrame:
    return df.withColumn(out, hits(F.col(text), terms, spark=df.sparkSession))


def _terms_or_none(load) -> list[str] | None:
    try:
        return load()
    except LexiconTooLarge:
        return None


def match_terms(spark: SparkSession, folder: str, max_terms: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """Case-sensitive batch-lexicon hits of each review."""
    terms = _terms_or_none(lambda: batch_terms(spark, folder)) if max_terms == MAX_BROADCAST_TERMS else None
    df = matcher.with_hits(reviews(spark, folder), F.col("ai_review"), batch_lexicon(spark, folder),
                           terms=terms, max_terms=max_terms)
    return df.select(*REVIEW_COLS, "hits", (F.size("hits") > 0).alias("has_hits"))


def match_terms_folded(spark: SparkSession, folder: str, max_terms: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """Stream-lexicon hits of each lower-cased review."""
    terms = _terms_or_none(lambda: stream_terms(spark, folder)) if max_terms == MAX_BROADCAST_TERMS else None
    df = matcher.with_hits(reviews(spark, folder), F.lower(F.col("ai_review")), stream_lexicon(spark, folder),
                           terms=terms, max_terms=max_terms)
    return df.select(*REVIEW_COLS, "hits")


def _tier_lists(hit_col: Column, tiers: dict[str, str]) -> list[Column]:
    return [tier_lookup(hit_col, tiers, t).alias(t) for t in ("p0", "p1", "p2")]


def match_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-lexicon hits of each review split into p0, p1 and p2 lists."""
    tiers = tier_map(spark, folder)
    df = with_batch_hits(reviews(spark, folder), sorted(tiers))
    return df.select(*REVIEW_COLS, *_tier_lists(F.col("hits"), tiers))


def graded_text(text: Column, entries: list[tuple[str, str, str, int]], spark=None) -> tuple[Column, Column]:
    """``term(level)`` hits in lexicon order, and whether one is P0 or P1."""
    if not entries:
        return F.lit(""), F.lit(False)
    # line, severity and level of each term as one label of fixed places
    labels = {term: f"{line:019d}{int(tier in ('P0', 'P1'))}{level}" for term, level, tier, line in entries}
    h = hits(text, [e[0] for e in entries], spark=spark)
    found = F.array_sort(F.zip_with(labels_of(h, labels), h, lambda label, term: F.struct(label.alias("label"), term.alias("term"))))
    shown = F.transform(found, lambda x: F.concat(x["term"], F.lit("("), F.substr(x["label"], F.lit(21)), F.lit(")")))
    return F.array_join(shown, ","), F.exists(found, lambda x: F.substring(x["label"], 20, 1) == "1")


def match_graded(spark: SparkSession, folder: str) -> DataFrame:
    """Graded-lexicon hits as ``term(level)`` text, flagged for P0 or P1."""
    text, flag = graded_text(F.col("ai_review"), graded_entries(spark, folder), spark)
    return reviews(spark, folder).select(*REVIEW_COLS, F.coalesce(flag, F.lit(False)).alias("flagged"),
                                         F.coalesce(text, F.lit("")).alias("graded_hits"))


def mask_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Each review with every hit replaced by ``***``, longest hit first."""
    df = with_batch_hits(reviews(spark, folder), batch_terms(spark, folder))
    return df.select(*REVIEW_COLS, mask_all(F.col("ai_review"), F.col("hits")).alias("masked_review"))


def tier_counts(hit_col: Column, tiers: dict[str, str]) -> list[Column]:
    return [F.size(tier_lookup(hit_col, tiers, t)).cast("int").alias(f"{t}_count")
            for t in ("p0", "p1", "p2")]


def violation_level(spark: SparkSession, folder: str) -> DataFrame:
    """Each review graded CRITICAL, HIGH, MEDIUM or LOW."""
    tiers = tier_map(spark, folder)
    df = with_batch_hits(reviews(spark, folder), sorted(tiers))
    df = df.select(*REVIEW_COLS, *tier_counts(F.col("hits"), tiers))
    return df.withColumn("violation_level", level_expr(F.col("p0_count"), F.col("p1_count"), F.col("p2_count")))


def regrade(texts: DataFrame, text: str, old: DataFrame, new: DataFrame, keywords: DataFrame) -> DataFrame:
    """Rows whose violation level changes when the ``new`` terms replace the ``old`` ones.

    Adds ``old_level`` and ``new_level``, null without a hit, and the hits that
    only one of the lists has as ``added_words`` and ``removed_words``.  Each text
    is matched once, against the terms of both lists: a term's label tells which
    lists hold it and its tier, which doesn't depend on the list."""
    held = (old.select("term", F.lit("old").alias("held")).unionByName(new.select("term", F.lit("new").alias("held")))
            .groupBy("term").agg(F.when(F.count_distinct("held") == 2, "both").otherwise(F.min("held")).alias("held")))
    labels = {r["term"]: f"{r['held']} {r['tier']}" for r in collect_bounded(held.join(tier_terms(held, keywords), "term"))}
    matched = add_once(texts, "_hits", hits(F.col(text), sorted(labels), spark=texts.sparkSession))
    matched = add_once(matched, "_labels", labels_of(F.col("_hits"), labels))

    def level(held_by: str) -> Column:
        def count(tier: str) -> Column:
            return F.size(F.filter("_labels", lambda x: x.isin(f"both {tier}", f"{held_by} {tier}")))
        p0, p1, p2 = count("p0"), count("p1"), count("p2")
        return F.when(p0 + p1 + p2 > 0, level_expr(p0, p1, p2))

    def only(held_by: str) -> Column:
        return F.array_compact(F.zip_with("_hits", "_labels", lambda term, label: F.when(label.startswith(held_by), term)))

    graded = matched.withColumns({"old_level": level("old"), "new_level": level("new")})
    return (graded.where(~F.col("old_level").eqNullSafe(F.col("new_level")))
            .withColumns({"added_words": only("new"), "removed_words": only("old")}).drop("_hits", "_labels"))


def word_list_changes(spark: SparkSession, folder: str, new_list: str) -> DataFrame:
    """Reviews whose violation level changes when a text file of terms replaces the batch lexicon."""
    lines = word_lists(spark, folder)
    new = lexicon_alternatives(text_file_lines(spark, new_list, "alternatives"))
    return regrade(reviews(spark, folder), "ai_review", batch_lexicon(spark, folder), new, tier_keywords(lines))


def violation_level_counts(spark: SparkSession, folder: str,
                           lexicon: dict[str, list[str]] | None = None) -> DataFrame:
    """Documents with at least one hit of a fixed lexicon, counted per level."""
    lexicon = lexicon or DOCUMENT_LEXICON
    docs = read_table(spark, folder, "documents").select("text")
    counts = {t: count_hits(F.col("text"), lexicon.get(t, [])) for t in ("p0", "p1", "p2")}
    graded = docs.select(*[c.alias(t) for t, c in counts.items()])
    graded = graded.where((F.col("p0") + F.col("p1") + F.col("p2")) > 0)
    graded = graded.select(level_expr(F.col("p0"), F.col("p1"), F.col("p2")).alias("violation_level"))
    return graded.groupBy("violation_level").agg(F.count("*").alias("documents"))


def _row_hash(seed: int, *cols: str) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def _unit(h: Column) -> Column:
    """A hash mapped to [0, 1)."""
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def _distinct_indices(h: Column, n: int, k: Column) -> Column:
    """Up to three distinct indices in ``[0, n)`` from a row hash, in O(1):
    the second skips the first and the third skips both, so no per-row
    sort of the lexicon is needed."""
    def draw(tag: str, m: int) -> Column:
        return F.pmod(F.xxhash64(h, F.lit(tag)), F.lit(max(m, 1)))
    a = draw("a", n)
    b = F.pmod(a + 1 + draw("b", n - 1), F.lit(n))
    lo, hi = F.least(a, b), F.greatest(a, b)
    r = draw("c", n - 2)
    c = F.when(r >= lo, r + 1).otherwise(r)
    c = F.when(c >= hi, c + 1).otherwise(c)
    picks = F.array(a, b, c)
    return F.slice(picks, 1, k)


def plant_terms(df: DataFrame, text: str, terms: list[str], p: float, seed: int,
                key_cols: list[str], max_terms: int = 3) -> DataFrame:
    """With probability ``p`` per row, insert 1 to ``max_terms`` (at most
    three) distinct lexicon terms between white-space-separated tokens.

    Every choice is a hash of the seed and the row, so a rerun or a retried
    task plants the same terms in the same places.
    """
    if not 1 <= max_terms <= 3:
        raise ValueError("max_terms must be 1, 2 or 3")
    h = _row_hash(seed, *key_cols, text)
    uniq = sorted(set(terms))
    n_terms = len(uniq)
    planted = _unit(F.xxhash64(h, F.lit("p"))) < p
    k = F.least(F.lit(n_terms), F.pmod(F.xxhash64(h, F.lit("k")), F.lit(max_terms)) + 1).cast("int")
    picks = terms_at(_distinct_indices(h, n_terms, k), uniq)
    chosen = F.when(planted & (F.lit(n_terms) > 0), picks).otherwise(F.array().cast("array<string>"))
    tokens = F.split(F.col(text), r"(?U)\s+")

    def insert(acc, t):
        at = F.pmod(F.xxhash64(h, t, F.lit("at")), F.size(acc) + 1) + 1
        return F.array_insert(acc, at.cast("int"), t)

    new_tokens = F.aggregate(chosen, tokens, insert)
    return df.withColumns({
        "planted": chosen,
        "planted_text": F.when(F.size(chosen) > 0, F.array_join(new_tokens, " ")).otherwise(F.col(text)),
    })


def detector_recall_audit(spark: SparkSession, folder: str, p: float = 0.3, seed: int = 7) -> DataFrame:
    """Plant terms at random and report how many the matcher finds."""
    terms = batch_terms(spark, folder)
    df = reviews(spark, folder).where(F.col("ai_review").isNotNull() & (F.col("ai_review") != ""))
    df = plant_terms(df, "ai_review", terms, p, seed, ["order_id", "created_time"])
    df = df.withColumn("found", hits(F.col("planted_text"), terms, spark=spark))
    df = df.select(F.size("planted").alias("n"),
                   F.size(F.array_intersect("planted", "found")).alias("f"))
    r = df.agg(F.count("*").alias("texts"), F.count_if(F.col("n") > 0).alias("planted_texts"),
               F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("planted_terms"),
               F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("found_terms"))
    return r.select(
        "texts", "planted_texts", "planted_terms", "found_terms",
        (F.col("planted_terms") - F.col("found_terms")).alias("missed_terms"),
        F.when(F.col("planted_terms") == 0, F.lit(1.0))
        .otherwise(F.col("found_terms") / F.col("planted_terms")).alias("recall"))


# Documents per violation level under the fixed lexicon, in DuckDB SQL.
VIOLATION_LEVEL_COUNTS_SQL = """
WITH g AS (
  SELECT
    (coalesce(contains(text, 'rights reserved'), false)::INT + coalesce(contains(text, 'token'), false)::INT) AS p0,
    (coalesce(contains(text, 'shw'), false)::INT + coalesce(contains(text, 'qui'), false)::INT
      + coalesce(contains(text, '@'), false)::INT) AS p1,
    (coalesce(contains(text, 'tion'), false)::INT + coalesce(contains(text, 'tioning'), false)::INT
      + coalesce(contains(text, 'whst'), false)::INT + coalesce(contains(text, 'erth'), false)::INT
      + coalesce(contains(text, 'License'), false)::INT + coalesce(contains(text, 'zzzzqq'), false)::INT) AS p2
  FROM documents
)
SELECT CASE WHEN p0 > 0 THEN 'CRITICAL' WHEN p1 >= 2 THEN 'HIGH'
            WHEN p1 >= 1 OR p2 >= 3 THEN 'MEDIUM' ELSE 'LOW' END AS violation_level,
       count(*) AS documents
FROM g WHERE p0 + p1 + p2 > 0 GROUP BY 1
"""

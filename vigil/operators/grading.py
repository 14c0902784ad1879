"""Tiers of terms and violation levels of texts.

A term's tier comes from two caller keyword lists and its length; a text's
violation level from how many distinct hits it has in each tier.  Grading is
per text, never per user, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.matching import MAP_MAX_TERMS, collect_bounded, hits


def _contains_any(term: Column, keywords: Sequence[str]) -> Column:
    if not keywords:
        return F.lit(False)
    if len(keywords) > MAP_MAX_TERMS:
        return F.size(hits(term, keywords)) > 0
    arr = F.array(*[F.lit(k) for k in sorted(set(keywords))])
    return F.exists(arr, lambda k: F.instr(term, k) > 0)


def tier_expr(term: Column, severe: Sequence[str], abusive: Sequence[str],
              short_max: int = 3) -> Column:
    """First rule that applies: a severe keyword inside, p0; an abusive one,
    p1; at most ``short_max`` characters, p1; otherwise p2."""
    return (F.when(_contains_any(term, severe), F.lit("p0"))
            .when(_contains_any(term, abusive), F.lit("p1"))
            .when(F.length(term) <= short_max, F.lit("p1"))
            .otherwise(F.lit("p2")))


def tier_terms(terms: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(term, tier)`` for every term.

    ``keywords`` has ``(kind, keyword)`` rows with kind ``severe`` or
    ``abusive``; both are collected in one job, after a size check.
    """
    rows = collect_bounded(keywords.select("kind", "keyword").distinct())
    sev = [r["keyword"] for r in rows if r["kind"] == "severe"]
    abu = [r["keyword"] for r in rows if r["kind"] == "abusive"]
    return terms.select("term", tier_expr(F.col("term"), sev, abu).alias("tier"))


def level_expr(p0: Column, p1: Column, p2: Column) -> Column:
    """CRITICAL if p0 > 0; else HIGH if p1 >= 2; else MEDIUM if p1 >= 1 or
    p2 >= 3; else LOW."""
    return (F.when(p0 > 0, F.lit("CRITICAL"))
            .when(p1 >= 2, F.lit("HIGH"))
            .when((p1 >= 1) | (p2 >= 3), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def lexicon_stats(tiered: DataFrame) -> DataFrame:
    """Term count per tier and in total."""
    return tiered.agg(
        F.count_if(F.col("tier") == "p0").alias("p0_terms"),
        F.count_if(F.col("tier") == "p1").alias("p1_terms"),
        F.count_if(F.col("tier") == "p2").alias("p2_terms"),
        F.count("*").alias("total_terms"),
    )

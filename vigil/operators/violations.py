"""The violation table and its work queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.text import cut, join_sorted
from vigil.operators.grading import level_expr
from vigil.operators.matching import tier_lookup

PENDING_LEVELS = ("CRITICAL", "HIGH", "MEDIUM")
REVIEW_CONTENT_CHARS = 1000


def violation_records(enhanced: DataFrame, tiers: dict[str, str]) -> DataFrame:
    """One unhandled record per enhanced row whose raw review has hits.

    ``enhanced`` carries the review's hits in a ``hits`` column.
    """
    v = enhanced.where(F.size("hits") > 0)
    counts = {t: F.size(tier_lookup(F.col("hits"), tiers, t)).cast("int") for t in ("p0", "p1", "p2")}
    v = v.select("line_id", "user_id", "order_id", join_sorted(F.col("hits")).alias("sensitive_words"),
                 cut(F.col("ai_review"), REVIEW_CONTENT_CHARS).alias("review_content"),
                 *[c.alias(f"{t}_count") for t, c in counts.items()])
    return v.select("line_id", "user_id", "order_id", "sensitive_words", "review_content",
                    level_expr(F.col("p0_count"), F.col("p1_count"), F.col("p2_count")).alias("violation_level"),
                    "p0_count", "p1_count", "p2_count", F.lit(False).alias("handled"))


def pending_users(violations: DataFrame) -> DataFrame:
    """Users with an unhandled CRITICAL, HIGH or MEDIUM record (null never)."""
    return (violations.where(~F.col("handled") & F.col("violation_level").isin(*PENDING_LEVELS)
                             & F.col("user_id").isNotNull())
            .select("user_id").distinct())


def mark_handled(violations: DataFrame) -> DataFrame:
    """Mark every unhandled record of each pending user handled.

    The distinct pending users are a grouped aggregate (partial per task, so
    a hot user costs one row per task) joined back on ``user_id``; applying
    it twice gives the same table.
    """
    pend = pending_users(violations).withColumn("_pending", F.lit(True))
    j = violations.join(pend, "user_id", "left")
    return j.withColumn("handled", F.col("handled") | F.coalesce(F.col("_pending"), F.lit(False))) \
        .drop("_pending").select(*violations.columns)


def pending_violations(violations: DataFrame) -> DataFrame:
    """Unhandled CRITICAL, HIGH and MEDIUM records, newest first."""
    p = violations.where(~F.col("handled") & F.col("violation_level").isin(*PENDING_LEVELS))
    return p.select("line_id", "user_id", "violation_level", "sensitive_words", "p0_count", "p1_count",
                    "p2_count", "created_time").orderBy(F.desc("created_time"), "line_id")


def moderation_summary(enhanced: DataFrame) -> DataFrame:
    """Row count, sensitive count and sensitive percentage to one decimal."""
    s = enhanced.agg(F.count("*").alias("total_rows"),
                     F.sum(F.when(F.col("has_sensitive_content") == 1, 1).otherwise(0)).cast("long")
                     .alias("sensitive_rows"))
    pct = F.round(F.col("sensitive_rows").cast("decimal(20,0)") * 100 / F.col("total_rows"), 1)
    return s.select("total_rows", "sensitive_rows",
                    F.when(F.col("total_rows") > 0, pct).cast("decimal(5,1)").alias("sensitive_pct"))

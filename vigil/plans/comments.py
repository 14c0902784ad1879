"""Batch moderation of the comment topic: verdicts, alerts, errors and
blacklist rows, each a projection of one parsed and scored frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import moderation as mod
from vigil.operators.asof import known_before
from vigil.plans.common import clock, stream_terms
from vigil.session import allow_duplicate_json_keys
from vigil.tables import read_table

COMMENTS = "comment_topic"


def scored_comments(spark: SparkSession, folder: str, messages: DataFrame | None = None,
                    terms: list[str] | None = None) -> DataFrame:
    allow_duplicate_json_keys(spark)
    msgs = messages if messages is not None else read_table(spark, folder, COMMENTS)
    terms = terms if terms is not None else stream_terms(spark, folder)
    return mod.with_hits(mod.parse_comments(msgs), terms, fold=True)


def moderation_verdicts(spark: SparkSession, folder: str, clock_ms: int | None = None) -> DataFrame:
    """One verdict per readable comment message."""
    return mod.verdicts(scored_comments(spark, folder), clock(clock_ms))


def moderation_alerts(spark: SparkSession, folder: str, clock_ms: int | None = None) -> DataFrame:
    """One alert per sensitive comment message."""
    return mod.alerts(scored_comments(spark, folder), clock(clock_ms))


def dead_letters(spark: SparkSession, folder: str, clock_ms: int | None = None) -> DataFrame:
    """Error records of comment messages that get no verdict."""
    allow_duplicate_json_keys(spark)
    parsed = mod.parse_comments(read_table(spark, folder, COMMENTS))
    return mod.dead_letters(parsed, clock(clock_ms))


def moderation_output(spark: SparkSession, folder: str, clock_ms: int | None = None) -> DataFrame:
    """Verdicts, alerts and errors of the comment topic as one bag."""
    return mod.moderation_output(scored_comments(spark, folder), clock(clock_ms))


def blacklist_rows(spark: SparkSession, folder: str, clock_ms: int | None = None) -> DataFrame:
    """Blacklist rows of the sensitive comment verdicts."""
    return mod.blacklist_rows(scored_comments(spark, folder), clock(clock_ms))


def blacklist_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Blacklisted comments per message day and hit term: which terms drive
    blocking.  A comment with several terms counts once for each; repeated
    messages count again, as they are blacklisted again."""
    rows = mod.blacklist_rows(scored_comments(spark, folder), 0)
    terms = rows.select("ds", F.explode(F.split("sensitive_words", ",")).alias("term"))
    return terms.groupBy("ds", "term").agg(F.count("*").alias("comments"))


def blacklisted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines of users who had been blacklisted for a comment by then, to be held for review."""
    blocks = blacklist_rows(spark, folder).where((F.col("user_id") != "") & (F.col("ts") != 0))
    lines = read_table(spark, folder, "order_lines").select("line_id", "order_id", "user_id", "total_amount", "ts")
    found = known_before(lines, blocks.select("user_id", "ts", "record_offset", "sensitive_words"), "user_id", "ts", "record_offset")
    return found.select(*lines.columns, F.col("first").alias("first_blocked_ts"), F.col("last.ts").alias("last_blocked_ts"),
                        F.col("last.sensitive_words").alias("sensitive_words"))

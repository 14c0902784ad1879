"""Shared set-up of the jobs: lexicons, clocks and tier maps."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import grading
from pyspark.sql import functions as F

from vigil.operators.matching import collect_bounded, collect_terms
from vigil.sources import lexicon as lx
from vigil.tables import read_table, table_path

WORD_LISTS = "word_list_lines"


def now_ms() -> int:
    return int(time.time() * 1000)


def clock(clock_ms: int | None) -> int:
    return now_ms() if clock_ms is None else int(clock_ms)


def word_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WORD_LISTS)


def batch_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return lx.lexicon_alternatives(word_lists(spark, folder))


def stream_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return lx.lexicon_folded(word_lists(spark, folder))


def tier_keywords(lines: DataFrame) -> DataFrame:
    """Severe and abusive keyword lists as ``(kind, keyword)``."""
    return (lx.keyword_list(lines, "severe_keywords").withColumn("kind", F.lit("severe"))
            .unionByName(lx.keyword_list(lines, "abusive_keywords").withColumn("kind", F.lit("abusive"))))


def tiered_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    lines = word_lists(spark, folder)
    return grading.tier_terms(lx.lexicon_alternatives(lines), tier_keywords(lines))


_LEXICONS: dict[tuple, object] = {}


def _table_stamp(spark: SparkSession, path: str) -> tuple | None:
    """Modification time and length of a table's files, read through the
    Hadoop file system so any cluster store works; None when unknown."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(p)
        return (fs.getFileStatus(p).getModificationTime(), summary.getLength(), summary.getFileCount())
    except Exception:
        return None


def _once_per_session(spark: SparkSession, folder: str, kind: str, compute):
    """A collected lexicon, reused within a session while its word-list
    table is unchanged, so a job loads each lexicon once."""
    path = table_path(folder, WORD_LISTS)
    stamp = _table_stamp(spark, path)
    if stamp is None:
        return compute()
    key = (spark.sparkContext.applicationId, path, stamp, kind)
    if key not in _LEXICONS:
        _LEXICONS[key] = compute()
    return _LEXICONS[key]


def _with_fallback(load, fallback: list[str] | None) -> list[str]:
    """The loaded terms; an unreadable word list raises unless the caller
    gives fallback terms."""
    try:
        return list(load())
    except Exception:
        if fallback is None:
            raise
        return sorted(set(fallback))


def batch_terms(spark: SparkSession, folder: str, fallback: list[str] | None = None) -> list[str]:
    return _with_fallback(lambda: _once_per_session(
        spark, folder, "batch", lambda: collect_terms(batch_lexicon(spark, folder))), fallback)


def stream_terms(spark: SparkSession, folder: str, fallback: list[str] | None = None) -> list[str]:
    return _with_fallback(lambda: _once_per_session(
        spark, folder, "stream", lambda: collect_terms(stream_lexicon(spark, folder))), fallback)


def tier_map(spark: SparkSession, folder: str) -> dict[str, str]:
    return dict(_once_per_session(spark, folder, "tiers", lambda: {
        r["term"]: r["tier"] for r in collect_bounded(tiered_lexicon(spark, folder))}))


def graded_entries(spark: SparkSession, folder: str) -> list[tuple[str, str, str, int]]:
    def compute():
        g = lx.lexicon_graded(word_lists(spark, folder))
        return [(r["term"], r["level"], r["tier"], r["first_line"]) for r in collect_bounded(g)]
    return list(_once_per_session(spark, folder, "graded", compute))

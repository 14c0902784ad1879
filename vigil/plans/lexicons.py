"""Lexicon jobs over the word-list table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import grading
from vigil.plans.common import tiered_lexicon, word_lists
from vigil.sources import lexicon as lx


def lexicon_folded(spark: SparkSession, folder: str) -> DataFrame:
    """The stream lexicon of the ``flat`` list."""
    return lx.lexicon_folded(word_lists(spark, folder))


def lexicon_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    """The batch lexicon of the ``alternatives`` list."""
    return lx.lexicon_alternatives(word_lists(spark, folder))


def lexicon_graded(spark: SparkSession, folder: str) -> DataFrame:
    """The graded lexicon of the ``graded`` list."""
    return lx.lexicon_graded(word_lists(spark, folder))


def tier_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-lexicon terms with their tier."""
    return tiered_lexicon(spark, folder)


def lexicon_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-lexicon term counts per tier and in total."""
    return grading.lexicon_stats(tiered_lexicon(spark, folder))


# Unicode white space as a DuckDB (RE2) class, for stripping word-list lines.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# The batch lexicon of the alternatives list, in DuckDB SQL.
LEXICON_ALTERNATIVES_SQL = f"""
WITH l AS (
  SELECT regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS t
  FROM word_list_lines WHERE list_name = 'alternatives'
), p AS (
  SELECT regexp_replace(unnest(string_split(t, '|')), '^{_WS}+|{_WS}+$', '', 'g') AS term
  FROM l WHERE t <> '' AND NOT starts_with(t, '#')
)
SELECT DISTINCT term FROM p WHERE term <> ''
"""

# The stream lexicon of the flat list, in DuckDB SQL.
LEXICON_FOLDED_SQL = f"""
WITH l AS (
  SELECT regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS t
  FROM word_list_lines WHERE list_name = 'flat'
)
SELECT DISTINCT term FROM (
  SELECT t AS term FROM l WHERE length(t) > 1
  UNION ALL SELECT lower(t) FROM l WHERE length(t) > 1
)
"""

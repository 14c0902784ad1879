"""Word lists: raw lines of several caller lists in one table.

The table has ``list_name``, ``line_no`` (1-based within its list) and
``line`` exactly as read.  Three line formats are supported:

* ``flat``: one term per line (:func:`lexicon_folded`),
* ``alternatives``: ``a|b|c`` with ``#`` comment lines (:func:`lexicon_alternatives`),
* ``graded``: ``term,level`` (:func:`lexicon_graded`),

plus plain keyword lists used to tier terms (:func:`keyword_list`).  Lists kept
as text files come in by :func:`text_file_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.text import ustrip


def _lines(lines: DataFrame, list_name: str) -> DataFrame:
    return lines.where(F.col("list_name") == list_name)


def text_file_lines(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """The lines of a UTF-8 text file as a word list of the given name.

    LF, CR or CRLF ends a line, and a byte order mark is left out.  The file is
    read as one row, since line numbers decide which of repeated terms counts;
    so it must stay well below 2 GB, as any list does that is matched in memory."""
    content = F.regexp_replace("value", "^\ufeff", "")
    return (spark.read.text(path, wholetext=True)
            .select(F.posexplode(F.split(content, r"\r\n|\r|\n")).alias("at", "line"))
            .select(F.lit(list_name).alias("list_name"), (F.col("at") + 1).alias("line_no"), "line"))


def lexicon_folded(lines: DataFrame, list_name: str = "flat") -> DataFrame:
    """Stripped terms longer than one character, each also in lower case.

    Distinct is case-sensitive, so ``Zorvek`` and ``zorvek`` both stay; a
    term with upper-case letters can never match lower-cased text.
    """
    t = _lines(lines, list_name).select(ustrip(F.col("line")).alias("t")).where(F.length("t") > 1)
    return (t.select(F.explode(F.array(F.col("t"), F.lower(F.col("t")))).alias("term"))
            .distinct())


def lexicon_alternatives(lines: DataFrame, list_name: str = "alternatives") -> DataFrame:
    """Terms of ``a|b`` lines: comments and blank lines skipped, each piece
    stripped, empty pieces dropped, case and one-character terms kept."""
    t = (_lines(lines, list_name).select(ustrip(F.col("line")).alias("t"))
         .where((F.col("t") != "") & ~F.col("t").startswith("#")))
    pieces = t.select(F.explode(F.split(F.col("t"), r"\|")).alias("p"))
    return pieces.select(ustrip(F.col("p")).alias("term")).where(F.col("term") != "").distinct()


def lexicon_graded(lines: DataFrame, list_name: str = "graded") -> DataFrame:
    """``term,level`` lines split at the first comma.

    For a repeated term the level of its last line wins; ``first_line``
    keeps the line of its first appearance, which fixes lexicon order.  The
    tier is P0 or P1 only for exactly those levels, else P2.
    """
    t = (_lines(lines, list_name)
         .select("line_no", ustrip(F.col("line")).alias("t"))
         .where((F.col("t") != "") & F.col("t").contains(",")))
    parts = t.select(
        "line_no",
        ustrip(F.substring_index(F.col("t"), ",", 1)).alias("term"),
        ustrip(F.expr("substr(t, instr(t, ',') + 1)")).alias("level"),
    )
    g = parts.groupBy("term").agg(
        F.max_by("level", "line_no").alias("level"),
        F.min("line_no").cast("int").alias("first_line"),
    )
    tier = F.when(F.col("level") == "P0", "P0").when(F.col("level") == "P1", "P1").otherwise("P2")
    return g.select("term", "level", tier.alias("tier"), "first_line")


def keyword_list(lines: DataFrame, list_name: str) -> DataFrame:
    """A plain keyword list: stripped lines, empty ones dropped."""
    return (_lines(lines, list_name).select(ustrip(F.col("line")).alias("keyword"))
            .where(F.col("keyword") != "").distinct())

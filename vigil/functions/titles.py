"""Product titles: encoding repair and ``brand丨English 中文`` splitting."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.text import ustrip

SEPARATOR = "丨"
# CJK unified ideographs as the strict splitter counts them (U+4E00..U+9FA5),
# and the wider block the lenient splitter uses when there is no separator.
HAN = "一-龥"
HAN_WIDE = "一-鿿"
DEFAULT_CODECS = ("utf-8", "gbk", "gb2312")


def _repairer(codecs: Sequence[str]):
    codecs = tuple(codecs)

    def repair(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            if t is None:
                out.append(None)
                continue
            try:
                raw = t.encode("latin-1")
            except UnicodeEncodeError:
                out.append(t)
                continue
            fixed = t
            for codec in codecs:
                try:
                    fixed = raw.decode(codec)
                    break
                except UnicodeDecodeError:
                    continue
            out.append(fixed)
        return pd.Series(out, dtype=object)

    return repair


def repair_encoding(text: Column, codecs: Sequence[str] = DEFAULT_CODECS) -> Column:
    """Re-read text whose bytes were shown as Latin-1.

    Text with a character above U+00FF is already decoded and is kept, and
    plain ASCII decodes to itself.  When UTF-8 comes first, that step runs
    in the JVM (Latin-1 bytes validated as UTF-8); only the rows it rejects
    are sent to the Python worker for the other codecs, and the rest travel
    as nulls.
    """
    suspect = text.rlike(r"[\x{80}-\x{FF}]") & ~text.rlike(r"[^\x{00}-\x{FF}]")
    codecs = tuple(codecs)
    if codecs and codecs[0].lower().replace("_", "-") in ("utf-8", "utf8"):
        utf8 = F.try_validate_utf8(F.encode(F.when(suspect, text), "ISO-8859-1").cast("string"))
        rest = codecs[1:]
    else:
        utf8, rest = F.lit(None).cast("string"), codecs
    if not rest:
        return F.when(suspect & utf8.isNotNull(), utf8).otherwise(text)
    needs_python = suspect & utf8.isNull()
    udf = F.pandas_udf(_repairer(rest), "string")
    return (F.when(~suspect, text).when(utf8.isNotNull(), utf8)
            .otherwise(udf(F.when(needs_python, text))))


def _at_first(text: Column, characters: str) -> tuple[Column, Column]:
    """The text before its first character of a class, and the text from it on."""
    before = F.regexp_extract(text, f"^[^{characters}]*", 0)
    return before, F.substring(text, F.length(before) + 1, F.length(text))


def split_title(text: Column, repaired: Column | None = None) -> Column:
    """Strict split after encoding repair.

    Returns ``struct<brand, english_name, chinese_name, full_text>``.  A brand
    needs Han text after the separator, with no line feed but a last one.  The
    separator is itself in the Han range, so without such text it starts the
    Chinese part (``acme丨Go Far`` gives '', acme, 丨Go Far).
    """
    t = repaired if repaired is not None else repair_encoding(text)
    brand, tail = _at_first(t, SEPARATOR)
    english, chinese = _at_first(F.substring(tail, F.lit(2), F.length(tail)), HAN)
    plain_english, plain_chinese = _at_first(t, HAN)
    branded = (brand != "") & (chinese != "") & ~F.substring(chinese, F.lit(1), F.length(chinese) - 1).contains("\n")
    blank, empty = text.isNull() | (ustrip(text) == ""), F.lit("")
    return F.struct(
        F.when(~blank & branded, ustrip(brand)).otherwise(empty).alias("brand"),
        F.when(blank, empty).when(branded, ustrip(english)).when(plain_chinese != "", ustrip(plain_english)).otherwise(t).alias("english_name"),
        F.when(blank, empty).when(branded, ustrip(chinese)).otherwise(ustrip(plain_chinese)).alias("chinese_name"),
        F.when(blank, text).otherwise(t).alias("full_text"))


def split_title_lenient(text: Column) -> Column:
    """Split at the first separator first, so the brand survives without Han
    text; no encoding repair.  Returns ``struct<brand, english_name, chinese_name>``."""
    t = ustrip(F.coalesce(text, F.lit("")))
    brand, tail = _at_first(t, SEPARATOR)
    english, chinese = _at_first(ustrip(F.substring(tail, F.lit(2), F.length(tail))), HAN)
    plain_english, plain_chinese = _at_first(t, HAN_WIDE)
    separated = tail != ""
    return F.struct(
        F.when(separated, ustrip(brand)).otherwise(F.lit("")).alias("brand"),
        F.when(separated, ustrip(english)).otherwise(ustrip(plain_english)).alias("english_name"),
        F.when(separated, ustrip(chinese)).otherwise(ustrip(plain_chinese)).alias("chinese_name"))

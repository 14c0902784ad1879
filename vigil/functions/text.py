"""Column functions for text: Unicode stripping, width cuts, code-point order.

All are built from Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property) plus the four ASCII
# separators U+001C to U+001F, which Python's str.strip also removes.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"


def ustrip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (CR, tab, U+3000...)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STRIP, "")


def is_blank(col: Column) -> Column:
    """True when the text is null or only white space."""
    return col.isNull() | (ustrip(col) == "")


def cut(col: Column | str, width: int) -> Column:
    """The first ``width`` characters (code points); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, width)


def sort_by_length_desc(arr: Column) -> Column:
    """Sort strings longest first, ties by code point."""
    return F.array_sort(
        arr,
        lambda left, right: F.when(F.length(left) > F.length(right), F.lit(-1))
        .when(F.length(left) < F.length(right), F.lit(1))
        .when(left < right, F.lit(-1))
        .when(left > right, F.lit(1))
        .otherwise(F.lit(0)),
    )


def join_sorted(arr: Column, sep: str = ",") -> Column:
    """Comma-join an array after sorting it by code point; '' when empty."""
    return F.coalesce(F.array_join(F.array_sort(arr), sep), F.lit(""))


def mask_all(text: Column, hits: Column, mask: str = "***") -> Column:
    """Replace every occurrence of each hit, longest hit first.

    Each replacement works on the text as the previous ones left it, and
    replaces non-overlapping occurrences from left to right.
    """
    ordered = sort_by_length_desc(F.coalesce(hits, F.array().cast("array<string>")))
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(
        F.aggregate(ordered, text, lambda acc, term: F.replace(acc, term, F.lit(mask))))


def camel_case(name: str) -> str:
    """``user_id`` and ``USER_ID`` both become ``userId``."""
    parts = name.lower().split("_")
    return parts[0] + "".join(p[:1].upper() + p[1:] for p in parts[1:])

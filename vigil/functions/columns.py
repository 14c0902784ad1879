"""Columns that are costly to compute."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that later filters read instead of computing it again.

    Catalyst pushes filters through projections by substituting their
    expressions, so a parse or a match would run once per predicate.  It does
    not push a filter on a generator's output below the generator, and this
    value comes from one (``inline`` over a one-row array)."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns], value.alias(name)))))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))

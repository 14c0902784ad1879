"""Helpers for strict JSON held as Spark variants.

``try_parse_json`` rejects single quotes, bare words and cut documents, so a
NULL variant means the text was not JSON.  Field types are read with
``schema_of_variant`` and values with ``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.columns import add_once


END_MARK = "end of text 5f0c7a"


def parse(text: Column) -> Column:
    """The variant of a text that is one JSON value and nothing else, else NULL.

    The parser stops after the first value and ignores what follows.  So the
    text is parsed as the first element of a list whose second is a mark:
    anything between the value and the end breaks the list, closes it early or
    takes the mark's place."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    only = F.transform(F.array(listed), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == END_MARK, F.try_variant_get(v, "$[0]", "variant")))
    return F.get(only, F.lit(0))


def with_parsed(df, text_col: str, out: str = "_v"):
    """Add the parsed variant of a text column as ``out``, parsed once per row."""
    return add_once(df, out, parse(F.col(text_col)))


def kind(v: Column) -> Column:
    """The JSON type of a variant: OBJECT, ARRAY, STRING, BIGINT, DECIMAL,
    DOUBLE, BOOLEAN or VOID (JSON null); NULL when the variant is NULL."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_object(v: Column, text: Column | None = None) -> Column:
    """True for a JSON object.  Given the raw text, the test is a parse check
    plus the first non-blank character, which avoids walking the variant."""
    if text is not None:
        return v.isNotNull() & F.coalesce(text.rlike(r"^[ \t\n\r]*\{"), F.lit(False))
    return F.coalesce(kind(v) == "OBJECT", F.lit(False))


def is_array(v: Column, text: Column) -> Column:
    return v.isNotNull() & F.coalesce(text.rlike(r"^[ \t\n\r]*\["), F.lit(False))


def text_at(v: Column, path: str) -> Column:
    """The value at a JSON path as text: a string as itself, other values as
    JSON text, JSON null and absent paths as NULL."""
    return F.try_variant_get(v, path, "string")


def field(v: Column, name: str) -> Column:
    """The variant of an object field; NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def has_key(v: Column, name: str) -> Column:
    """True when the object holds the key, even with a null value (a present
    null reads back as a VOID variant, an absent key as NULL)."""
    return field(v, name).isNotNull()


def as_text(v: Column) -> Column:
    """A JSON string as itself, other scalars and containers as JSON text,
    JSON null and absent fields as NULL."""
    return F.try_variant_get(v, "$", "string")


def is_number(v: Column) -> Column:
    return kind(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def is_integer(v: Column) -> Column:
    """A JSON number without a fraction."""
    k = kind(v)
    return k.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | (
        (k == "DECIMAL") & F.schema_of_variant(v).endswith(",0)"))


def digits_or_integer(v: Column) -> Column:
    """A long from a JSON integer or a string of ASCII digits, else NULL."""
    k = kind(v)
    text = F.try_variant_get(v, "$", "string")
    return F.when(is_integer(v), F.try_variant_get(v, "$", "decimal(38,0)").try_cast("long")) \
        .when((k == "STRING") & text.rlike(r"^[0-9]+$"), text.try_cast("long"))


def whole_number(v: Column) -> Column:
    """The whole part of a JSON number as a long (fraction dropped), else NULL."""
    x = F.try_variant_get(v, "$", "decimal(38,6)")
    return F.when(is_number(v), _trunc(x))


def _trunc(x: Column) -> Column:
    """Drop the fraction of a decimal, toward zero, as a long."""
    return (F.signum(x) * F.floor(F.abs(x))).try_cast("long")


def with_whole_number(df, v: Column, out: str):
    """Add ``out``, the whole part of a numeric JSON value, extracting the
    value once into its own column so it is not re-read per branch."""
    tmp = f"_{out}_v"
    df = df.withColumn(tmp, v)
    return df.withColumn(out, whole_number(F.col(tmp))).drop(tmp)

"""Event-time extraction and watermarks.

Each extractor is a column expression over a JSON text value, so it works
on batch and streaming frames alike; :func:`with_watermark` then declares a
bounded-delay watermark.  A watermark alone drops nothing: only stateful
operators downstream discard rows older than it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import jsonv
from vigil.functions.epoch import ms_to_timestamp, usable_ms


def _v(value: Column, parsed: Column | None = None) -> Column:
    return parsed if parsed is not None else jsonv.parse(value)


def _epoch(c: Column) -> Column:
    """A JSON integer or a string of digits as a long, else NULL."""
    return jsonv.digits_or_integer(c)


def fallback_field_seconds(value: Column, first: str = "block_timestamp", second: str = "timestamp",
                           parsed: Column | None = None) -> Column:
    """Seconds from ``first`` when present and usable, else from ``second``.
    ``parsed`` is the value already parsed (see ``jsonv.with_parsed``)."""
    v = _v(value, parsed)
    s = F.coalesce(_epoch(jsonv.field(v, first)), _epoch(jsonv.field(v, second)))
    return F.when(jsonv.is_object(v, value), F.timestamp_seconds(F.when(usable_ms(F.try_multiply(s, F.lit(1000))).isNotNull(), s)))


def first_element_ms(value: Column, list_field: str = "windows", field: str = "window_start_time",
                     parsed: Column | None = None) -> Column:
    """Milliseconds from a field of the first element of a list."""
    v = _v(value, parsed)
    ms = _epoch(F.try_variant_get(v, f"$.{list_field}[0].{field}", "variant"))
    return F.when(jsonv.is_object(v, value), ms_to_timestamp(ms))


def json_field_ms(value: Column, field: str, parsed: Column | None = None) -> Column:
    """Milliseconds from a named field; 0 when missing, null or unreadable."""
    v = _v(value, parsed)
    return F.timestamp_millis(F.coalesce(usable_ms(_epoch(jsonv.field(v, field))), F.lit(0).cast("long")))


def expression_or_clock(expr: Column, now_ms: int) -> Column:
    """A caller's event-time expression in milliseconds, or the clock when it
    is null or fails."""
    return F.timestamp_millis(F.coalesce(usable_ms(expr), F.lit(now_ms).cast("long")))


def ts_ms_field(value: Column, field: str = "ts_ms", parsed: Column | None = None) -> Column:
    """The supplied extractor: a ``ts_ms`` field in milliseconds."""
    return _epoch(jsonv.field(_v(value, parsed), field))


def with_watermark(df: DataFrame, column: str, delay: str) -> DataFrame:
    """Declare ``column`` as event time with a bounded delay, e.g. '5 seconds'."""
    return df.withWatermark(column, delay)

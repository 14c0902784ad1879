"""Epoch normalisation and time formatting that do not depend on the
session time zone.

Values below ten billion are read as seconds, the rest as milliseconds, so
one topic may mix both units.  Days and local times are computed with plain
arithmetic on the epoch, so the same data gives the same folders and text
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_LIMIT = 10_000_000_000
MS_PER_DAY = 86_400_000
# Epoch milliseconds of the years 1 to 9999; a value outside is no event time.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def usable_ms(ms: Column) -> Column:
    """Epoch milliseconds, NULL where they lie outside the years 1 to 9999."""
    ms = ms.try_cast("long")
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def epoch_to_ms(v: Column) -> Column:
    """Seconds below ten billion become milliseconds; larger values already are.
    A value that gives no usable time is NULL."""
    v = v.try_cast("long")
    return usable_ms(F.when(v < SECONDS_LIMIT, F.try_multiply(v, F.lit(1000))).otherwise(v))


def ms_to_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(usable_ms(ms) / F.lit(MS_PER_DAY)).cast("int"))


def ms_to_day_text(ms: Column) -> Column:
    """UTC day of epoch milliseconds as ``yyyyMMdd``."""
    return F.date_format(ms_to_date(ms), "yyyyMMdd")


def seconds_to_local_text(seconds: Column, offset_hours: int = 8,
                          fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds as wall-clock text at a fixed UTC offset."""
    shifted = seconds.cast("long") + F.lit(offset_hours * 3600)
    ntz = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), shifted.cast("decimal(18,6)"))
    return F.date_format(ntz, fmt)


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(usable_ms(ms))

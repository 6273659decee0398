"""Time expressions that do not depend on the session time zone.

Landed times are wall-clock values without a zone (``timestamp_ntz``). Every
helper here keeps them zone-free, so results are the same whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-free timestamp literal."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def parse_timestamp(col: Column | str) -> Column:
    """ISO text with 'T' or a space between date and time to ``timestamp_ntz``;
    unreadable text gives NULL."""
    return _c(col).try_cast("timestamp_ntz")


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp."""
    return micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), _c(col).cast("timestamp_ntz"))


def _micros_of_day(ts: Column) -> Column:
    """Microseconds since midnight, read from the wall-clock fields (no zone involved)."""
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with a six-digit fraction
    return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000 + (seconds * 1_000_000).cast("long")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` of two zone-free timestamps.

    Built from calendar days and wall-clock fields, so the session time zone and
    its daylight-saving shifts never enter the result.
    """
    a, b = _c(start), _c(end)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    return days * 86_400_000_000 + _micros_of_day(b) - _micros_of_day(a)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    us = micros_between(start, end)
    whole = F.floor(F.abs(us) / F.lit(60_000_000)).cast("long")
    return F.when(us < 0, -whole).otherwise(whole)


def wall_clock_text(col: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a zone-free timestamp, without the fraction."""
    return F.substring(_c(col).cast("timestamp_ntz").cast("string"), 1, 19)


def micros_text(col: Column | str) -> Column:
    """The six-digit microsecond fraction of a zone-free timestamp."""
    seconds = F.date_part(F.lit("SECOND"), _c(col).cast("timestamp_ntz"))
    return F.lpad(F.pmod((seconds * 1_000_000).cast("long"), F.lit(1_000_000)).cast("string"), 6, "0")


def compact_stamp(col: Column | str) -> Column:
    """'yyyyMMdd_HHmmss_ffffff' of a zone-free timestamp."""
    text = wall_clock_text(col)
    return F.concat(
        F.regexp_replace(F.substring(text, 1, 10), "-", ""),
        F.lit("_"),
        F.regexp_replace(F.substring(text, 12, 8), ":", ""),
        F.lit("_"),
        micros_text(col),
    )


def iso_text(col: Column | str) -> Column:
    """ISO 8601 text ('T' separator), with the microsecond fraction only when non-zero."""
    frac = micros_text(col)
    return F.concat(
        F.regexp_replace(wall_clock_text(col), " ", "T"),
        F.when(frac == F.lit("000000"), F.lit("")).otherwise(F.concat(F.lit("."), frac)),
    )


def date_key(col: Column | str) -> Column:
    """Integer yyyyMMdd of a timestamp or date."""
    d = F.to_date(_c(col))
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def month_start(col: Column | str) -> Column:
    """First instant of the month, as a zone-free timestamp."""
    return F.trunc(F.to_date(_c(col)), "month").cast("timestamp_ntz")


def week_start(col: Column | str) -> Column:
    """Monday 00:00 of the ISO week, as a zone-free timestamp."""
    d = F.to_date(_c(col))
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7))).cast("timestamp_ntz")


def day_start(col: Column | str) -> Column:
    """Midnight of the day, as a zone-free timestamp."""
    return F.to_date(_c(col)).cast("timestamp_ntz")

"""Time rules, written so that results never depend on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = "dd-MM-yyyy HH:mm:ss"
ISO_WITH_ZONE = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX"

_UNITS_US = {
    "microsecond": 1, "millisecond": 1000, "second": 1_000_000,
    "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
}


def interval_micros(text: str) -> int:
    """'30 seconds' -> 30000000."""
    match = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", text.lower())
    if not match or match.group(2) not in _UNITS_US:
        raise ValueError(f"unsupported interval: {text!r}")
    return int(match.group(1)) * _UNITS_US[match.group(2)]


def utc_wall_clock(ts: Column) -> Column:
    """TIMESTAMP -> TIMESTAMP_NTZ holding the UTC wall-clock time."""
    # Counted from the epoch: the session's own wall clock has an hour that comes twice.
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)


def local_wall_clock(ts: Column, tz: str) -> Column:
    """TIMESTAMP -> TIMESTAMP_NTZ holding the wall-clock time in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def _clock_fields(wall: Column):
    """Fields of a TIMESTAMP_NTZ wall clock, read without any zone conversion.

    (``date_format`` would first turn the wall clock back into an instant in
    the session zone, which moves times that fall in a daylight-saving gap.)
    """
    return (F.year(wall), F.month(wall), F.dayofmonth(wall),
            F.hour(wall), F.minute(wall), F.second(wall))


def format_day_first_utc(ts: Column) -> Column:
    """Instant -> 'dd-MM-yyyy HH:mm:ss' in UTC, fractions dropped."""
    year, month, day, hour, minute, second = _clock_fields(utc_wall_clock(ts))
    return F.when(ts.isNotNull(), F.format_string("%02d-%02d-%04d %02d:%02d:%02d",
                                                  day, month, year, hour, minute, second))


def format_clock(ts: Column, tz: str) -> Column:
    """Instant -> 'HH:mm:ss' of its wall-clock time in ``tz``."""
    _, _, _, hour, minute, second = _clock_fields(local_wall_clock(ts, tz))
    return F.when(ts.isNotNull(), F.format_string("%02d:%02d:%02d", hour, minute, second))


def parse_day_first_utc(text: Column) -> Column:
    """'dd-MM-yyyy HH:mm:ss' read as UTC; any other form or impossible date -> NULL."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(DAY_FIRST + "XXX"))


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text with a zone (Z or an offset) -> instant; no zone -> NULL."""
    return F.try_to_timestamp(text, F.lit(ISO_WITH_ZONE))


def format_iso_utc_millis(ts: Column) -> Column:
    """Instant -> '2026-03-02T10:00:01.123Z'."""
    year, month, day, hour, minute, second = _clock_fields(utc_wall_clock(ts))
    millis = F.floor(F.pmod(F.unix_micros(ts), F.lit(1_000_000)) / 1000)
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d-%02dT%02d:%02d:%02d.%03dZ",
                                                  year, month, day, hour, minute, second, millis))


def bucket_start(ts: Column, bucket: str = "30 seconds") -> Column:
    """Start of the epoch-aligned tumbling bucket holding ``ts``.

    Same result as ``window(ts, bucket).start`` but a plain projection; the
    streaming jobs use ``window`` so the watermark can evict state.
    """
    width = interval_micros(bucket)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wall_clock(ts))

"""Time parsing and formatting, independent of the session time zone.

Event time comes from the message's ``timestamp`` attribute: RFC 3339 text
(any number of fraction digits, ``Z`` or a numeric offset) or epoch
milliseconds as digits. Both are turned into epoch milliseconds with column
arithmetic, so nothing depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
MINUTE_MS = 60_000
DAY_MS = 86_400_000

# yyyy-MM-ddTHH:mm:ss, optional fraction, then Z or +hh:mm / -hh:mm.
RFC3339 = r"^(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})\z"
EPOCH_DIGITS = r"^-?[0-9]+\z"

# Milliseconds whose microseconds fit a Spark timestamp; the least is the start of a day, so that windows fit too.
_MAX_MS = ((1 << 63) - 1) // 1000
_MIN_MS = -(_MAX_MS // DAY_MS) * DAY_MS

# Text form of an instant: UTC, always three fraction digits.
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def rfc3339_millis(text: Column) -> Column:
    """Epoch milliseconds of RFC 3339 text, truncated to the millisecond; null if not valid.

    The date must exist and the clock read 00:00:00 to 23:59:59. One regular
    expression checks the shape; the fields then sit at fixed positions.
    """
    shape_ok = text.rlike(RFC3339)
    utc = F.endswith(text, F.lit("Z"))
    zone_len = F.when(utc, F.lit(1)).otherwise(F.lit(6))
    zone = F.substring(text, -6, 6)
    date = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    hh, mm, ss = (F.substring(text, 12, 2).cast("int"), F.substring(text, 15, 2).cast("int"),
                  F.substring(text, 18, 2).cast("int"))
    frac_len = F.length(text) - zone_len - F.lit(20)
    frac = F.when(frac_len > 0, F.rpad(F.substring(text, 21, 3).substr(F.lit(1), F.least(frac_len, F.lit(3))),
                                        3, "0").cast("int")).otherwise(F.lit(0))
    off_h, off_m = F.substring(zone, 2, 2).cast("int"), F.substring(zone, 5, 2).cast("int")
    off_min = F.when(utc, F.lit(0)).otherwise(off_h * 60 + off_m)
    off_sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_ok = utc | ((off_h <= 23) & (off_m <= 59))
    ms = (F.unix_date(date).cast("long") * DAY_MS + hh * HOUR_MS + mm * MINUTE_MS + ss * 1000
          + frac - off_sign * off_min * MINUTE_MS)
    ok = shape_ok & date.isNotNull() & (hh <= 23) & (mm <= 59) & (ss <= 59) & off_ok
    return F.when(ok, ms)


def attribute_millis(text: Column) -> Column:
    """Event time in epoch ms from a timestamp attribute: RFC 3339 or epoch-ms digits.

    Null when missing, empty or unparseable.
    """
    digits = F.when(text.rlike(EPOCH_DIGITS), text.try_cast("long"))
    digits = F.when(digits.between(_MIN_MS, _MAX_MS), digits)
    return F.coalesce(digits, rfc3339_millis(text))


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a Spark timestamp (an instant)."""
    return F.timestamp_millis(ms)


def timestamp_to_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def utc_text(ms: Column, pattern: str) -> Column:
    """Epoch ms as text in UTC, whatever the session zone."""
    return F.date_format(F.timestamp_add("MILLISECOND", ms, _epoch_ntz()), pattern)


def iso_millis(ms: Column) -> Column:
    """Epoch ms as UTC text yyyy-MM-ddTHH:mm:ss.SSSZ."""
    return utc_text(ms, ISO_MILLIS)


def compact_utc(ms: Column) -> Column:
    """Epoch ms as compact UTC text yyyyMMddTHHmmZ, usable as a directory value."""
    return utc_text(ms, "yyyyMMdd'T'HHmm'Z'")


def compact_utc_millis(text: Column) -> Column:
    """Epoch ms of compact UTC text, the inverse of `compact_utc`; null for other text."""
    return rfc3339_millis(F.regexp_replace(text, r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)Z$", "$1-$2-$3T$4:$5:00Z"))


def floor_ms(ms: Column, unit_ms: int) -> Column:
    """Start of the epoch-aligned unit holding ms (works for negative ms too)."""
    return ms - F.pmod(ms, F.lit(unit_ms).cast("long"))


def utc_date(ms: Column) -> Column:
    """UTC calendar date of epoch ms."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def as_utc(instant: dt.datetime | None) -> dt.datetime:
    """A datetime as an aware UTC instant; naive values are read as UTC; None is now."""
    if instant is None:
        return dt.datetime.now(dt.timezone.utc)
    if instant.tzinfo is None:
        return instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc)


def run_stamp(run_time: dt.datetime | None) -> tuple[str, str]:
    """Date (MM/dd/yyyy) and hour (HH:00) labels of a run, in UTC, read once."""
    t = as_utc(run_time)
    return t.strftime("%m/%d/%Y"), t.strftime("%H:00")


def instant_literal(instant: dt.datetime) -> Column:
    """A literal timestamp column for an instant, independent of the session zone."""
    t = as_utc(instant)
    ms = int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(milliseconds=1))
    return F.timestamp_millis(F.lit(ms))

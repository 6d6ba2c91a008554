"""Lenient date parsing for trending-list snapshots.

Both parsers return null instead of failing on malformed input, whatever
the session's ANSI setting, and neither depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trending day is written year.day.month with a two-digit year, and one or
# two digits for day and month, e.g. "19.21.11" or "20.5.6".
TRENDING_DATE_SHAPE = r"^\d{2}\.\d{1,2}\.\d{1,2}\z"
TRENDING_DATE_FORMAT = "yy.d.M"

# In both patterns \z is the very end of the text; $ would also match before a final line break.
# ISO 8601 date-time: date, 'T' or a space, time, optional fraction, and an
# optional 'Z' or numeric offset (+09:00, +0900 or +09).
ISO_DATE_TIME = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?"
    r"(Z|([+-])(\d{2}):?(\d{2})?)?\z"
)


def trending_day(s: Column | str) -> Column:
    """Date a `yy.d.M` trending date denotes (years 2000-2099); null when invalid."""
    s = F.col(s) if isinstance(s, str) else s
    return F.when(s.rlike(TRENDING_DATE_SHAPE), F.try_to_date(s, TRENDING_DATE_FORMAT))


def trending_year(s: Column | str) -> Column:
    """Year of a `yy.d.M` trending date as an int; null when invalid."""
    return F.year(trending_day(s))


def upload_time(s: Column | str) -> Column:
    """UTC wall-clock time of an ISO 8601 date-time, as TIMESTAMP_NTZ.

    Offsets are subtracted so that `2020-01-01T05:00:00+09:00` becomes
    `2019-12-31 20:00:00`. Anything else, including impossible dates, is null.
    Once the shape matches, date and time sit at fixed positions; only the
    zone at the end needs a (short) pattern.
    """
    s = F.col(s) if isinstance(s, str) else s

    def num(pos: int, size: int) -> Column:
        return F.substring(s, pos, size).try_cast("int")

    local = F.try_make_timestamp_ntz(num(1, 4), num(6, 2), num(9, 2),
                                     num(12, 2), num(15, 2), num(18, 2))
    zone = F.regexp_extract(s.substr(F.lit(20), F.length(s)), r"[Z+-][0-9:]*$", 0)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.when(F.length(zone) >= 3, F.substring(zone, 2, 2).try_cast("int")).otherwise(F.lit(0))
    minutes = F.when(F.length(zone) >= 5, F.substring(zone, -2, 2).try_cast("int")).otherwise(F.lit(0))
    offset = sign * (hours * 60 + minutes)
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), offset)
    # make_timestamp would roll a seconds field of 60 into the next minute;
    # a date-time with one is rejected like any other impossible time.
    return F.when(s.rlike(ISO_DATE_TIME) & (minutes < 60) & (num(18, 2) < 60), utc)


def utc_instant(time: Column | str) -> Column:
    """The instant that a time without zone denotes in UTC, as TIMESTAMP, whatever the session's time zone."""
    time = F.col(time) if isinstance(time, str) else time
    since = (time - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second")
    return F.timestamp_seconds(since.cast("decimal(20,6)"))


def upload_year(s: Column | str) -> Column:
    """UTC year of an ISO 8601 upload time as an int; null when unreadable."""
    return F.year(upload_time(s))

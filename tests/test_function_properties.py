"""Column functions against plain-Python statements of the same rules, on random text."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendlens.functions import search_key, to_number, trending_day

NUMBER_CHARS = "0123456789 .,+-eExXdfNaInity"
DATE_CHARS = "0123456789.-"


def number_rule(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def day_rule(text):
    if text is None or not re.fullmatch(r"\d{2}\.\d{1,2}\.\d{1,2}", text):
        return None
    yy, d, m = (int(p) for p in text.split("."))
    try:
        return dt.date(2000 + yy, m, d)
    except ValueError:
        return None


def key_rule(text):
    return "" if text is None else re.sub(r"[^a-z0-9]", "", text.lower())


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.r for r in df.select("i", fn(F.col("v")).alias("r")).orderBy("i").collect()]


SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(NUMBER_CHARS, max_size=8)), min_size=50, max_size=200))
def test_to_number_follows_the_decimal_rule(spark, values):
    assert _apply(spark, to_number, values) == [number_rule(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(DATE_CHARS, max_size=9)), min_size=50, max_size=200))
def test_trending_day_follows_the_date_rule(spark, values):
    assert _apply(spark, trending_day, values) == [day_rule(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=50, max_size=200))
def test_search_key_follows_the_ascii_rule(spark, values):
    # Characters whose lower-case form differs between Java and Python are left out.
    values = [v if v is None or v.lower().isascii() or v.isascii() else v.encode("ascii", "ignore").decode()
              for v in values]
    assert _apply(spark, search_key, values) == [key_rule(v) for v in values]


ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|([+-])(\d{2}):?(\d{2})?)?")


def upload_rule(text):
    m = ISO.fullmatch(text) if text is not None else None
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    om = int(m.group(11)) if m.group(11) else 0
    if om >= 60:
        return None
    # Python's calendar starts at year 1; a shift by a whole 400-year cycle of
    # the Gregorian calendar keeps every date valid or invalid as it was.
    shift = 400 if y < 5000 else -400
    try:
        local = dt.datetime(y + shift, mo, d, h, mi, s)
    except ValueError:
        return None
    sign = -1 if m.group(9) == "-" else 1
    oh = int(m.group(10)) if m.group(10) else 0
    return (local - sign * dt.timedelta(hours=oh, minutes=om)).year - shift


def _two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


date_times = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}",
    st.sampled_from(["1999", "2019", "2020", "2021"]), _two(0, 13), _two(0, 32),
    st.sampled_from(["T", " ", "t"]), _two(0, 24), _two(0, 60), _two(0, 60),
    st.sampled_from(["", ".0", ".000", ".123456789"]),
    st.sampled_from(["", "Z", "+09:00", "-05:00", "+0530", "+09", "-23:59", "+01:75"]),
)


@SETTINGS
@given(st.lists(st.one_of(st.none(), date_times, st.text("0123456789-:T ", max_size=20)),
                min_size=50, max_size=200))
def test_upload_year_follows_the_iso_rule(spark, values):
    from trendlens.functions import upload_year

    assert _apply(spark, upload_year, values) == [upload_rule(v) for v in values]

"""Column functions on single values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trendlens.functions import (
    clean_tags,
    format_rate,
    match_normalized,
    normalize_tag,
    search_key,
    split_tags,
    to_number,
    trending_day,
    trending_year,
    upload_year,
)


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,year", [
    ("17.14.11", 2017), ("20.5.6", 2020), ("20.05.06", 2020), ("19.11.32", None),
    ("2020-01-03", None), ("20.5.6x", None), (None, None), ("20.29.2", 2020), ("21.29.2", None),
])
def test_trending_day(spark, text, year):
    day = _one(spark, trending_day, text)
    assert (day.year if day else None) == year


@pytest.mark.parametrize("text,year", [
    ("2017-11-13T17:13:01.000Z", 2017), ("2020-03-21 19:47:10", 2020),
    ("2020-01-01T05:00:00+09:00", 2019), ("2019-12-31T20:00:00-05:00", 2020),
    ("unknown", None), ("2020-02-30T00:00:00Z", None), ("2020-01-01", None), (None, None),
])
def test_upload_year_converts_offsets_to_utc(spark, text, year):
    assert _one(spark, upload_year, text) == year


@pytest.mark.parametrize("text,value", [
    ("12345", 12345.0), (" 95358 ", 95358.0), ("13092.0", 13092.0), ("12,345", None),
    ("n/a", None), ("NaN", None), ("", None), (None, None), ("Infinity", None), ("1e999", None),
])
def test_to_number(spark, text, value):
    assert _one(spark, to_number, text) == value


def test_tag_cleaning_and_split(spark):
    assert _one(spark, clean_tags, '"a"|[b]|c\r\n\nd') == "a|b|c d"
    assert _one(spark, split_tags, "a||b|") == ["a", "", "b", ""]
    assert _one(spark, split_tags, None) is None


def test_normalize_tag_trims_spaces_only(spark):
    assert _one(spark, normalize_tag, "  Cats ") == "cats"
    assert _one(spark, normalize_tag, "\tCats ") == "\tcats "


@pytest.mark.parametrize("title,query,found", [
    ("की बात", "की", True), ("का", "की", False), ("Café au lait", "cafe\u0301", False), ("cafe\u0301!", "CAFE\u0301", True),
    ("葛\U000e0100城", "葛城", True), ("❤\ufe0f love", "love", True), ("love", "❤\ufe0f", True), ("서울 FM", "울f", True), (None, "a", False)])
def test_unicode_search_keeps_marks_and_drops_variation_selectors(spark, title, query, found):
    df = spark.createDataFrame([(title,)], "title string")
    assert df.select(match_normalized("title", query, unicode=True)).first()[0] is found


def test_dates_end_where_the_text_ends(spark):
    assert _one(spark, upload_year, "2020-01-03T10:00:00.000Z") == 2020
    assert _one(spark, upload_year, "2020-01-03T10:00:00.000Z\n") is None
    assert _one(spark, trending_year, "20.03.01\n") is None


def test_search_key(spark):
    assert _one(spark, search_key, "J-Hope!") == "jhope"
    assert _one(spark, search_key, None) == ""
    assert _one(spark, search_key, "日本語") == ""
    assert _one(spark, lambda c: search_key(c, unicode=True), "日本語 ABC!") == "日本語abc"


@pytest.mark.parametrize("value,text", [(0.11, "0.1100"), (0.0005, "0.0005"), (0.00005, "0.0001"),
                                        (1.23456, "1.2346"), (None, None)])
def test_format_rate_plain_four_decimals(spark, value, text):
    assert _one(spark, format_rate, value, "double") == text


def test_upload_year_reads_the_zone_after_a_long_fraction(spark):
    text = "2020-01-01T05:00:00." + "0" * 100 + "+09:00"
    assert _one(spark, upload_year, text) == 2019

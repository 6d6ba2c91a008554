"""Jobs on relations and time series against reference SQL, brute force and cases worked out by hand. Rows built here are made up."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from trendlens.operators import series
from trendlens.operators.latest import latest_before
from trendlens.operators.tag_rules import tag_rules
from trendlens.plans import  purge
from trendlens.plans.load import MEASURES, TableStore
from trendlens.sources import tables
from trendlens.streaming import sessions


def day(n: int) -> dt.date:
    return dt.date(2020, 3, n)


def at(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2020, 3, n, hour)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Related videos ------------------------------------------------------------------

def brute_related(profiles: list[tuple], kept: int) -> set[tuple]:
    found = set()
    for video, tags, _ in profiles:
        near = []
        for other, theirs, rate in profiles:
            shared = len(set(tags) & set(theirs))
            if other != video and 2 * shared >= len(set(tags) | set(theirs)):
                near.append((rate is None, -(rate or 0), other, shared / len(set(tags) | set(theirs)), rate))
        found |= {(video, k + 1, *one[2:]) for k, one in enumerate(sorted(near)[:kept])}
    return found


# Tag rules -----------------------------------------------------------------------

def test_tag_rules_match_brute_force(spark):
    chance = random.Random(3)
    baskets = {k: {t for t, p in zip("abcde", (0.9, 0.6, 0.5, 0.3, 0.04)) if chance.random() < p} for k in range(180)}
    baskets = {k: v for k, v in baskets.items() if v}
    total = len(baskets)

    def count(tags) -> int:
        return sum(set(tags) <= basket for basket in baskets.values())

    wanted = set()
    for size in range(2, 6):
        for tags in combinations("abcde", size):
            for last in tags:
                first, both = tuple(t for t in tags if t != last), count(tags)
                if both >= 10 and both / count(first) >= 0.5:
                    wanted.add(("|".join(first), last, both, round(both / total, 9), round(both / count(first), 9), round(both / count(first) / (count(last) / total), 9)))
    df = spark.createDataFrame([(str(k), t) for k, basket in baskets.items() for t in basket], "video_id string, tag string")
    found = {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in tag_rules(df).collect()}
    assert found == wanted and wanted
    assert tag_rules(df.limit(0)).collect() == [] and tag_rules(df.where("video_id < '2'").limit(8)).collect() == []


# Series --------------------------------------------------------------------------

def test_view_gains_take_the_latest_delivery(spark):
    data = [
        ("US", "v", day(3), at(3), "USa.csv", 1, 10.0), ("US", "v", day(1), at(9), "USlate.csv", 1, 4.0), ("US", "v", day(3), at(5), "USb.csv", 1, 12.0),
        ("US", "v", day(3), at(5), "USb.csv", 2, None), ("US", "v", day(9), at(9), "USc.csv", 1, 20.0), ("US", "v", day(10), at(10), "USd.csv", 1, 15.0),
        ("JP", "v", day(3), at(3), "JPa.csv", 1, 1.0), ("US", None, day(3), at(3), "USa.csv", 2, 1.0), ("US", "v", None, at(3), "USa.csv", 3, 1.0),
    ]
    df = spark.createDataFrame(data, "country string, video_id string, trending_day date, arrived_at timestamp_ntz, file_name string, line_no long, views double")
    assert rows(series.view_gains(df)) == sorted([
        ("JP", "v", day(3), 1.0, None, None), ("US", "v", day(1), 4.0, None, None), ("US", "v", day(3), None, day(1), None),
        ("US", "v", day(9), 20.0, day(3), None), ("US", "v", day(10), 15.0, day(9), -5.0)], key=repr)


def test_rising_tags_count_missing_weeks_as_none(spark):
    # The 2nd, 9th, 16th and 23rd of March 2020 are Mondays. No video has a tag in the week of the 16th.
    listed = [(2, "v1 v2", "A"), (8, "v3", " a |[none]"), (9, "v1 v2 v3 v4", '"a"|b'), (23, "v1", "a|a"), (29, "v2", "b|a")]
    data = [("US", video, day(n), tags) for n, videos, tags in listed for video in videos.split()]
    df = spark.createDataFrame(data, "country string, video_id string, trending_day date, tags string")
    assert [tuple(r) for r in series.rising_tags(df).orderBy("week", "rank").collect()] == [
        ("US", day(2), 1, "a", 3, 0, 3), ("US", day(9), 1, "b", 4, 0, 4), ("US", day(9), 2, "a", 4, 3, 1),
        ("US", day(23), 1, "a", 2, 0, 2), ("US", day(23), 2, "b", 1, 0, 1)]


def test_totals_tell_null_keys_from_subtotals(spark):
    data = [("US", None, 2020, "v1", 10.0, 1.0, 1.0), ("US", "Music", None, "v1", 10.0, 3.0, 1.0), ("US", "Music", 2020, None, 0.0, 3.0, 1.0)]
    df = spark.createDataFrame(data, "country string, category string, trending_year int, video_id string, views double, likes double, comment_count double")
    found = {tuple(r)[:6]: r.engagement_rate for r in series.trending_totals(df).collect()}
    assert len(found) == 1 + 1 + 2 + 2 + 2 + 2 + 3 + 3
    assert found["", None, None, None, 3, 1] == pytest.approx(0.3)
    assert found["category", None, None, None, 1, 1] == pytest.approx(0.2)
    assert found["country,category", "US", "Music", None, 2, 1] == pytest.approx(0.4)
    assert found["country,category,trending_year", "US", "Music", 2020, 1, 0] is None
    assert series.trending_totals(df.limit(0)).collect() == []


def test_purge_leaves_the_tables_of_the_remaining_records(spark, small, scratch):
    raw, docs = tables.read_table(spark, small, tables.TRENDING_ROWS), tables.read_table(spark, small, tables.CATEGORY_DOCS)
    gone = [r.video_id for r in raw.where("video_error_or_removed = 'True' AND video_id IS NOT NULL").select("video_id").distinct().collect()]
    gone = gone or [r.video_id for r in raw.where("video_id IS NOT NULL").select("video_id").distinct().orderBy("video_id").limit(5).collect()]
    marked = raw.withColumn("video_error_or_removed", F.when(F.col("video_id").isin(gone) & (F.col("line_no") % 2 == 0), "True").otherwise("False"))
    listed = marked.where("video_error_or_removed = 'True'").select("video_id").distinct()
    rest = marked.join(listed, "video_id", "left_anti").select(raw.columns)
    assert 0 < rest.count() < raw.count()

    store, fresh = TableStore(spark, f"{scratch}/store"), TableStore(spark, f"{scratch}/fresh")
    purge.store_with_records(marked, docs, store)
    found = purge.purge_removed(docs, store).collect()
    purge.store_with_records(rest, docs, fresh)

    def same(name: str) -> bool:
        def rounded(df):
            return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)
        return rounded(store.read(name)) == rounded(fresh.read(name))

    assert all(same(name) for name in MEASURES)
    assert sum(r.total_after for r in found if r.table_name == "tag_count") == fresh.read("tag_count").agg(F.sum("num_tags")).first()[0]
    again = purge.purge_removed(docs, store).collect()
    assert all((r.rows_before, r.total_before) == (r.rows_after, r.total_after) for r in again)


# Search requests -----------------------------------------------------------------

def test_latest_mark_at_equal_times_and_across_tasks(spark):
    chance = random.Random(11)
    marks = [("US", at(chance.randint(1, 28), chance.randint(0, 3)), f"f{k}") for k in range(60)] + [("JP", at(5), "a"), ("JP", at(5), "b"), ("KR", at(9), "k")]
    events = [(k, "US", at(chance.randint(1, 28), chance.randint(0, 3))) for k in range(150)] + [
        (200, "JP", at(5)), (201, "JP", at(4)), (202, None, at(5)), (203, "jp", at(9)), (204, "KR", at(28)), (200, "JP", at(5))]
    found = latest_before(spark.createDataFrame(events, "id long, country string, at timestamp_ntz"),
                          spark.createDataFrame(marks, "country string, at timestamp_ntz, file string"), "country", "at", ["file"])
    wanted = []
    for k, country, time in events:
        seen = [(t, f) for c, t, f in marks if c == country and t <= time]
        wanted.append((k, max(seen)[1] if seen else None))
    assert rows(found.select("id", "latest.file")) == sorted(wanted, key=repr)


def test_sessions_end_after_a_longer_pause(spark):
    minute = dt.timedelta(minutes=1)
    times = [0, 30, 60, 91, 200]
    data = [("US", at(1) + k * minute) for k in times] + [("US", at(1) + 230 * minute + dt.timedelta(microseconds=1)), (None, at(1)), ("", at(1))]
    found = sessions.search_sessions(spark.createDataFrame(data, "country string, requested_at timestamp_ntz"))
    last = at(1) + 230 * minute + dt.timedelta(microseconds=1)
    assert rows(found) == sorted([
        ("US", at(1), at(1, 1), 3), ("US", at(1) + 91 * minute, at(1) + 91 * minute, 1), ("US", at(1) + 200 * minute, at(1) + 200 * minute, 1),
        ("US", last, last, 1), (None, at(1), at(1), 1), ("", at(1), at(1), 1)], key=repr)


def test_sessions_cover_all_requests(spark, small):
    requests = tables.read_table(spark, small, tables.SEARCH_REQUESTS)
    assert sessions.search_sessions(requests).agg({"requests": "sum"}).first()[0] == requests.count()

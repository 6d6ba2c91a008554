"""Views over snapshot records, on small cases worked out by hand. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from trendlens.operators import activity, approx, graph, metrics


def day(n: int) -> dt.date:
    return dt.date(2020, 2, n)


def rows(df) -> set[tuple]:
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def records(spark):
    data = [
        # v1 trends on the 1st to 3rd and on the 5th, with a second record on the 2nd, and changes its title.
        ("US", "v1", "A", day(1), dt.datetime(2020, 2, 1)), ("US", "v1", "A", day(2), dt.datetime(2020, 2, 9, 23)),
        ("US", "v1", "A", day(2), dt.datetime(2020, 2, 10)), ("US", "v1", "B", day(3), dt.datetime(2020, 2, 3)),
        ("US", "v1", "B", day(5), dt.datetime(2020, 2, 5)), ("US", None, "A", day(1), dt.datetime(2020, 2, 1)),
        ("JP", "v2", "B", day(1), dt.datetime(2020, 2, 20)), ("JP", "v2", "  ", None, dt.datetime(2020, 2, 1)),
        ("US", "v3", " ", day(5), None),
    ]
    return spark.createDataFrame(data, "country string, video_id string, title string, trending_day date, arrived_at timestamp_ntz")


def test_daily_counts(records):
    assert rows(activity.daily_counts(records)) == {
        ("US", day(1), 2, 1), ("US", day(2), 2, 1), ("US", day(3), 1, 1), ("US", day(5), 2, 2), ("JP", day(1), 1, 1)}


def test_trending_streaks(records):
    assert rows(activity.trending_streaks(records)) == {
        ("US", "v1", day(1), day(5), 4, 5, 3), ("US", "v3", day(5), day(5), 1, 1, 1), ("JP", "v2", day(1), day(1), 1, 1, 1)}


def test_titles_across_countries_and_title_changes(records):
    assert rows(activity.cross_country_titles(records)) == {("B", 2, 3)}
    assert rows(activity.title_changes(records)) == {("US", "v1", ("A", "B"), 5), ("JP", "v2", ("  ", "B"), 2)}


def test_late_records_start_at_midnight_of_the_eighth_day(records):
    assert rows(activity.late_records(records)) == {("US", day(2), 1), ("JP", day(1), 1)}


def test_components_join_videos_through_titles(spark):
    pairs = [("v1", "A"), ("v2", "A"), ("v2", "B"), ("v3", "B"), ("v4", "C"), ("v5", None), ("v6", " "), (None, "C"), ("v4", "C")]
    found = graph.video_components(spark.createDataFrame(pairs, "video_id string, title string"))
    assert rows(found) == {("v1", "v1", 3, 2), ("v2", "v1", 3, 2), ("v3", "v1", 3, 2), ("v4", "v4", 1, 1), ("v5", "v5", 1, 0), ("v6", "v6", 1, 0)}


def test_frequent_tags_of_each_country(spark):
    data = [("US", "cats")] * 60 + [("US", "dogs")] * 40 + [("US", f"t{n}") for n in range(300)] + [("JP", "dogs")]
    found = approx.approx_top_tags(spark.createDataFrame(data, "country string, tag string"), share=0.1)
    assert rows(found) == {("US", "cats", 60.0), ("US", "dogs", 40.0), ("JP", "dogs", 1.0)}


def test_category_shares(spark):
    joined = spark.createDataFrame([("US", "Music"), ("US", "Music"), ("US", "Music"), ("US", None), ("JP", "Music")], "country string, category string")
    assert rows(metrics.category_share(joined)) == {("US", "Music", 3, 0.75), ("US", None, 1, 0.25), ("JP", "Music", 1, 1.0)}

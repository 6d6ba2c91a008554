"""Worked edge cases: mean of ratios, year splits, lookups per country, both
tag pipelines, ordinal ranks and search that keeps overall ranks."""

from __future__ import annotations

from collections import Counter

import pytest

from tests import fixtures
from trendlens.operators import metrics, ranking, tags
from trendlens.operators.prepare import joined_rows
from trendlens.sources.snapshots import snapshot_records, split_possible_copies

B_TITLE = 'B, "two"\nlines'


@pytest.fixture(scope="module")
def joined(spark):
    raw = fixtures.raw_records(spark)
    docs = fixtures.category_docs(spark)
    return joined_rows(raw, docs, metrics.ENGAGEMENT_INPUT + ["tags"]).cache()


@pytest.fixture(scope="module")
def engagement(joined):
    return metrics.engagement_metrics(joined).cache()


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_engagement_metrics(engagement):
    got = {(r.country, r.trending_year, r.upload_year, r.category, r.title):
           (r.video_count, r.avg_views, r.avg_likes, r.avg_comments, r.engagement_rate)
           for r in engagement.collect()}
    assert got[("US", 2017, 2017, "Music", "Alpha")][:4] == (2, 550, 13, 8)
    assert got[("US", 2017, 2017, "Music", "Alpha")][4] == pytest.approx(0.11)
    assert got[("US", 2018, 2017, "Music", "Alpha")] == (1, 0, 1, 1, None)
    assert got[("US", 2018, 2018, None, B_TITLE)] == (1, 200, None, 4, None)
    assert got[("US", None, None, "Entertainment", "J-Hope!")] == (1, 50, 20, 5, 0.5)
    jp = got[("JP", 2018, None, None, "日本語")]
    assert jp[:4] == (1, 3_000_000_000, 30_000_000, 0)
    assert jp[4] == pytest.approx(0.01)
    assert len(got) == 5


def test_engagement_averages_keep_null_pairs_apart(joined):
    avg = {r.title: r for r in metrics.engagement_averages(joined).collect()}
    assert avg[B_TITLE].avg_likes_plus_comments is None
    assert avg["J-Hope!"].avg_likes_plus_comments == 25.0


def test_category_count_counts_groups(engagement):
    got = _rows(metrics.category_count(engagement), ["country", "category", "num_categories"])
    assert got == sorted([("US", "Music", 2), ("US", "Entertainment", 1), ("US", None, 1),
                          ("JP", None, 1)], key=repr)


def test_normalized_tags_fold_case_and_count_placeholder(joined):
    got = _rows(tags.tag_count_normalized(joined), ["country", "upload_year", "tag", "num_tags"])
    assert got == sorted([("US", 2017, "funny", 2), ("US", 2017, "cats", 2), ("US", 2017, "none", 1),
                          ("US", 2018, "cats", 2), ("JP", None, "猫", 1)], key=repr)


def test_normalized_tags_drop_none_option(joined):
    got = _rows(tags.tag_count_normalized(joined, drop_none=True), ["tag"])
    assert ("none",) not in got


def test_raw_tags_keep_case_and_spaces(joined):
    got = _rows(tags.tag_count_raw(joined), ["country", "upload_year", "tag", "num_tags"])
    assert got == sorted([("US", 2017, "Funny", 1), ("US", 2017, "funny", 1), ("US", 2017, "cats", 1),
                          ("US", 2017, " cats ", 1), ("US", 2018, "cats", 2), ("JP", None, "猫", 1)],
                         key=repr)


def test_top_engagement_orders_nulls_last_and_breaks_ties(engagement):
    got = _rows(ranking.top_engagement(engagement, 5).where("country = 'US'"), ["rank", "title"])
    assert got == [(1, "J-Hope!"), (2, "Alpha"), (3, "Alpha"), (4, B_TITLE)]


def test_top_tags_do_not_merge_years(joined):
    top = ranking.top_tags(tags.tag_count_normalized(joined), 3).where("country = 'US'")
    assert _rows(top, ["rank", "tag"]) == [(1, "cats"), (2, "cats"), (3, "funny")]


def test_negative_n_is_rejected(engagement):
    with pytest.raises(ValueError):
        ranking.top_engagement(engagement, -2)


def test_report_columns_and_digest(engagement):
    from trendlens.operators import summary

    rep = summary.report_columns(engagement)
    assert rep.columns == ["title", "category", "upload_year", "likes", "comments", "views",
                           "engagement_rate"]
    digests = {r.country: r for r in summary.country_digests(
        engagement, metrics.category_count(engagement), tags_table(engagement)).collect()}
    assert digests["US"].engagement_digest.startswith("J-Hope! — 0.5000<br><br>Alpha — 0.1100")
    assert digests["US"].category_digest == "Music — 2<br>Entertainment — 1<br>(unknown) — 1"


def tags_table(engagement):
    spark = engagement.sparkSession
    return spark.createDataFrame([("US", 2017, "cats", 2)],
                                 "country string, upload_year int, tag string, num_tags long")


def test_materialize_and_views(spark, engagement):
    from trendlens.plans import layout

    laid = layout.materialize(engagement, 3)
    assert laid.rdd.getNumPartitions() == 3
    assert laid.count() == engagement.count()
    layout.register_views({"engagement_metrics": laid})
    top = spark.sql("select title from engagement_metrics where country = 'US' order by engagement_rate desc limit 1").collect()
    assert top[0].title == "J-Hope!"
    laid.unpersist()


def test_whole_records_are_shuffled_only_from_files_with_copies(spark):
    rows = [("a.csv", 1, "x"), ("a.csv", 1, "x"), ("a.csv", 2, "x"), ("b.csv", 1, "x"), ("b.csv", 2, None), (None, 1, "y"), (None, 1, "y"),
            ("c.csv", None, None), ("c.csv", None, None), ("d.csv", 1, "one"), ("d.csv", 1, "other")]
    raw = spark.createDataFrame(rows, "file_name string, line_no long, title string")
    records = snapshot_records(raw)
    assert Counter((r.file_name, r.line_no, r.title) for r in records.collect()) == Counter(set(rows))
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftAnti" in plan.split("Aggregate")[0]


def test_one_repeated_record_leaves_the_rest_of_its_file_unshuffled(spark):
    rows = [(f"{name}.csv", n, f"{name}{n}") for name in "ab" for n in range(1, 501)]
    raw = spark.createDataFrame([*rows, rows[99], rows[700]], "file_name string, line_no long, title string")
    single, copies = split_possible_copies(raw)
    found = Counter((r.file_name, r.line_no, r.title) for r in copies.collect())
    assert found[rows[99]] == found[rows[700]] == 2 and sum(found.values()) < 30
    assert single.count() + copies.count() == len(rows) + 2
    assert Counter((r.file_name, r.line_no, r.title) for r in snapshot_records(raw).collect()) == Counter(rows)

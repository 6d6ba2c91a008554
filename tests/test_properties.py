"""Laws the tables and rankings obey, whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trendlens.operators import metrics, ranking
from trendlens.plans import jobs


@pytest.fixture(scope="module")
def engagement(spark, small):
    return jobs.engagement_table(spark, small).cache()


def test_video_count_sums_to_joined_rows(spark, small, engagement):
    joined = jobs.joined(spark, small, metrics.ENGAGEMENT_INPUT)
    assert engagement.agg(F.sum("video_count")).first()[0] == joined.count()


def test_category_counts_sum_to_engagement_rows(engagement):
    cats = metrics.category_count(engagement)
    assert cats.agg(F.sum("num_categories")).first()[0] == engagement.count()


def test_top_five_is_prefix_of_top_ten(engagement):
    t5 = {tuple(r) for r in ranking.top_engagement(engagement, 5).collect()}
    t10 = {tuple(r) for r in ranking.top_engagement(engagement, 10).collect()}
    assert t5 <= t10
    assert all(r[1] <= 5 for r in t5)


def test_ranks_are_dense_and_stable_under_repartitioning(engagement):
    a = ranking.rank_engagement(engagement).collect()
    b = ranking.rank_engagement(engagement.repartition(7, "title")).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    per = {}
    for r in a:
        per.setdefault(r.country, []).append(r["rank"])
    for ranks in per.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_full_rank_agrees_with_window_rank(engagement):
    full = {(r.country, r["rank"]): r.title for r in ranking.rank_engagement(engagement).collect()}
    top = ranking.top_n_within(engagement, ["country"], ranking.engagement_order(), 50).collect()
    for r in top:
        assert full[(r.country, r["rank"])] == r.title


def test_search_hit_keeps_unfiltered_rank(engagement):
    ranked = {(r.country, r.title, r["rank"]) for r in ranking.rank_engagement(engagement).collect()}
    hits = jobs.search.search_engagement(engagement, "US", "roundup").collect()
    assert hits
    for h in hits:
        assert (h.country, h.title, h["rank"]) in ranked


def test_global_order_is_a_permutation(spark, small):
    out = jobs.tag_global_order(spark, small)
    n = out.count()
    assert sorted(r.position for r in out.select("position").collect()) == list(range(1, n + 1))


def test_hot_country_is_ranked_across_many_tasks(spark):
    # Made-up measures: one country holds 90% of the rows.
    rows = [("US" if i % 10 else "JP", f"t{i % 997}", float((i * 7919) % 1000)) for i in range(20000)]
    df = spark.createDataFrame(rows, "country string, title string, m double").repartition(8)
    order = [ranking.desc("m"), ranking.asc("title")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = ranking.rank_within(df, ["country"], order).withColumn("_p", F.spark_partition_id())
        spread = ranked.where("country = 'US'").select("_p").distinct().count()
        got = {(r.country, r.title, r.m, r["rank"]) for r in ranked.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spread > 1
    from pyspark.sql import Window

    w = Window.partitionBy("country").orderBy(*order)
    want = {(r.country, r.title, r.m, r.rank)
            for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want

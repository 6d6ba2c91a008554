"""Approximate answers within their stated bounds; models beat trivial baselines."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendlens.plans import jobs


def test_distinct_estimate_within_five_percent(spark, odd):
    est = {r.country: r.videos for r in jobs.approx_distinct_videos_per_country(spark, odd).collect()}
    raw = spark.read.parquet(f"{odd}/trending_rows.parquet")
    exact = {r.country: r.n for r in raw.groupBy(F.substring("file_name", 1, 2).alias("country"))
             .agg(F.count_distinct("video_id").alias("n")).collect()}
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, small):
    out = jobs.approx_engagement_rate_quantiles(spark, small).collect()
    records = jobs.type_counters(jobs.snapshot_records(jobs._raw(spark, small),
                                                       ["views", "likes", "comment_count"]))
    rates = {}
    for r in records.collect():
        if None not in (r.views, r.likes, r.comment_count) and r.views != 0:
            rates.setdefault(r.country, []).append((r.likes + r.comment_count) / r.views)
    for row in out:
        values = sorted(rates[row.country])
        n = len(values)
        assert row.rated == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n + 1


def test_heavy_hitters_bounds(spark, small):
    got = {(r.country, r.tag): r.est_count for r in jobs.approx_top_tags(spark, small).collect()}
    exact = jobs.top_tags_merged_years.__globals__["tags"].merge_tag_years(
        jobs.normalized_tag_table(spark, small)).collect()
    totals = {}
    for r in exact:
        totals[r.country] = totals.get(r.country, 0) + r.num_tags
    for r in exact:
        n = totals[r.country]
        if r.num_tags >= 0.01 * n:
            assert (r.country, r.tag) in got
        if r.num_tags < 0.009 * n:
            assert (r.country, r.tag) not in got
        if (r.country, r.tag) in got:
            assert abs(got[(r.country, r.tag)] - r.num_tags) <= 0.001 * n


def test_category_model_beats_majority_on_held_out_videos(spark, data_root):
    from trendlens.operators import models

    folder = f"{data_root}/sf0.01"
    rows = jobs.joined(spark, folder, ["video_id", "title", "tags", "category_id"])
    known = rows.where(F.col("category").isNotNull()).withColumn("split", models.split_of())
    train, test = known.where("split = 'train'"), known.where("split = 'test'")
    model, labels = models.category_classifier(train)
    scored = models.predict_categories(model, labels, test)
    acc = scored.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()[0]
    majority = test.groupBy("category").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority


def test_rate_model_beats_mean_on_held_out_videos(spark, data_root):
    out = jobs.engagement_rate_model(spark, f"{data_root}/sf0.01")
    train_mean = out.where("split = 'train'").agg(F.avg("engagement_rate")).first()[0]
    test = out.where("split = 'test'")
    model_err = test.agg(F.avg((F.col("predicted_rate") - F.col("engagement_rate")) ** 2)).first()[0]
    base_err = test.agg(F.avg((F.lit(train_mean) - F.col("engagement_rate")) ** 2)).first()[0]
    assert model_err < base_err

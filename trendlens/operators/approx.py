"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import engagement_ratio

# HyperLogLog++ relative standard deviation; 1% keeps a 5% bound five
# standard deviations away.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]
# Tags that a country's frequency sketch tracks. It holds a table of 16,384 slots, which keeps counts
# within 3.5 / 16,384 of all occurrences, well below a thousandth.
TRACKED_TAGS = 12_000
COUNT_ERROR = 0.001


def approx_distinct_videos(rows: DataFrame) -> DataFrame:
    """Per country, an estimate of distinct non-null video ids (HyperLogLog++).

    Sketches are merged map-side, so no video id is shuffled; repeated rows do
    not change a distinct count, so no de-duplication pass is needed.
    """
    return rows.groupBy("country").agg(
        F.approx_count_distinct("video_id", DISTINCT_RSD).cast("double").alias("videos")
    )


def approx_rate_quantiles(records: DataFrame) -> DataFrame:
    """Per country with rated records: the exact number of rates and approximate
    median, 90th and 99th percentiles of the per-record engagement rate."""
    rate = engagement_ratio("likes", "comment_count", "views")
    rated = records.select("country", rate.alias("rate")).where(F.col("rate").isNotNull())
    q = F.percentile_approx("rate", QUANTILES, QUANTILE_ACCURACY)
    return rated.groupBy("country").agg(F.count(F.lit(1)).alias("rated"), q.alias("q")).select(
        "country", "rated",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_top_tags(occurrences: DataFrame, share: float = 0.01) -> DataFrame:
    """Per country, the tags that hold at least `share` of its occurrences, with estimated counts.

    An estimate is at most COUNT_ERROR of the country's occurrences above the exact count and never
    below it. So no tag at or above `share` is missed, and none below share - COUNT_ERROR is returned.
    Sketches are merged map-side; a country's size doesn't depend on how many tags it has.
    """
    most = math.ceil(1 / (share - COUNT_ERROR))
    sketched = occurrences.groupBy("country").agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(tag, {most}, {TRACKED_TAGS})").alias("top"))
    return sketched.select("country", "total", F.inline("top")).where(F.col("count") >= share * F.col("total")).select(
        "country", F.col("item").alias("tag"), F.col("count").cast("double").alias("est_count"))

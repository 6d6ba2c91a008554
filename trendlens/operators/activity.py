"""Trending activity over time: daily counts, streaks and titles across countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.text import BLANK


def daily_counts(records: DataFrame) -> DataFrame:
    """Per (country, trending_day): records and distinct non-null video ids.

    Counted in two steps (per video, then per day) so that no distinct
    aggregate has to hold a whole day's videos in one place.
    """
    dated = records.where(F.col("trending_day").isNotNull())
    per_video = dated.groupBy("country", "trending_day", "video_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_video.groupBy("country", "trending_day").agg(
        F.sum("n").cast("long").alias("records"),
        F.count("video_id").alias("videos"),
    )


def trending_streaks(records: DataFrame) -> DataFrame:
    """Per (country, video_id): first and last day, distinct days, records and the
    longest run of consecutive days.

    Days are de-duplicated first; runs are found by the gaps-and-islands trick
    (day minus its position is constant along a run). A video's distinct days
    are bounded by the span of the list, so each window partition is small.
    """
    dated = records.where(F.col("trending_day").isNotNull() & F.col("video_id").isNotNull())
    days = dated.groupBy("country", "video_id", "trending_day").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("country", "video_id").orderBy("trending_day")
    islands = days.withColumn("_island", F.date_sub("trending_day", F.row_number().over(w)))
    runs = islands.groupBy("country", "video_id", "_island").agg(F.count(F.lit(1)).alias("run"))
    longest = runs.groupBy("country", "video_id").agg(F.max("run").cast("long").alias("longest_run"))
    stats = days.groupBy("country", "video_id").agg(
        F.min("trending_day").alias("first_day"),
        F.max("trending_day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.sum("n").cast("long").alias("records"),
    )
    return stats.join(longest, ["country", "video_id"]).select(
        "country", "video_id", "first_day", "last_day", "days", "records", "longest_run"
    )


def cross_country_titles(records: DataFrame) -> DataFrame:
    """Titles (exact text, not blank) trending in two or more countries."""
    titled = records.where(F.col("title").isNotNull() & ~F.col("title").rlike(BLANK))
    per_country = titled.groupBy("title", "country").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_country.groupBy("title")
        .agg(F.count(F.lit(1)).alias("countries"), F.sum("n").cast("long").alias("records"))
        .where(F.col("countries") >= 2)
    )


def late_records(records: DataFrame, days: int = 8) -> DataFrame:
    """Per (country, trending_day): records that arrived at or after midnight
    starting day + `days`, the ones a stream with that lateness limit drops."""
    dated = records.where(F.col("trending_day").isNotNull())
    limit = F.date_add("trending_day", days).cast("timestamp_ntz")
    return (
        dated.where(F.col("arrived_at").cast("timestamp_ntz") >= limit)
        .groupBy("country", "trending_day")
        .agg(F.count(F.lit(1)).alias("late_records"))
    )


def title_changes(records: DataFrame) -> DataFrame:
    """Per (country, video_id) listed under two or more distinct titles: the
    titles in code point order and the number of records. Title-keyed tables
    split such videos into several groups."""
    titled = records.where(F.col("video_id").isNotNull() & F.col("title").isNotNull())
    per_title = titled.groupBy("country", "video_id", "title").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_title.groupBy("country", "video_id")
        .agg(F.array_sort(F.collect_list("title")).alias("titles"),
             F.sum("n").cast("long").alias("records"))
        .where(F.size("titles") >= 2)
    )


def category_trend(joined: DataFrame) -> DataFrame:
    """Per (country, trending_day, category): joined records on the list that day.

    Records without a readable trending day are left out; a record whose
    category id repeats in the lookup counts once per matching item, as in
    the engagement table."""
    dated = joined.where(F.col("trending_day").isNotNull())
    return dated.groupBy("country", "trending_day", "category").agg(
        F.count(F.lit(1)).alias("records"))

"""Engagement and category aggregates.

All aggregates here are algebraic (count, sum, avg), so Spark combines them
map-side before the shuffle: a hot group such as one show title that fills a
tenth of all records reaches the reducer as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions import engagement_ratio, round_to_int

ENGAGEMENT_KEY = ["country", "trending_year", "upload_year", "category", "title"]
ENGAGEMENT_INPUT = ["trending_date", "publish_time", "title", "category_id",
                    "views", "likes", "comment_count"]


def engagement_metrics(joined: DataFrame) -> DataFrame:
    """Per engagement group: rows, rounded average counters and the mean per-row rate.

    The rate is a mean of ratios, (likes + comments) / views per row, over the
    rows where all three are known and views is not 0.
    """
    rate = engagement_ratio("likes", "comment_count", "views")
    return joined.groupBy(*ENGAGEMENT_KEY).agg(
        F.count(F.lit(1)).alias("video_count"),
        round_to_int(F.avg("views")).alias("avg_views"),
        round_to_int(F.avg("likes")).alias("avg_likes"),
        round_to_int(F.avg("comment_count")).alias("avg_comments"),
        F.avg(rate).alias("engagement_rate"),
    )


def engagement_averages(joined: DataFrame) -> DataFrame:
    """Per engagement group: rows, unrounded average counters and mean of likes + comments."""
    return joined.groupBy(*ENGAGEMENT_KEY).agg(
        F.count(F.lit(1)).alias("video_count"),
        F.avg("views").alias("avg_views"),
        F.avg("likes").alias("avg_likes"),
        F.avg("comment_count").alias("avg_comments"),
        F.avg(F.col("likes") + F.col("comment_count")).alias("avg_likes_plus_comments"),
    )


def engagement_history(joined: DataFrame) -> DataFrame:
    """Every version of each engagement group: what `engagement_metrics` gave after each arrival of its rows.

    A version holds from `valid_from`, an arrival time, until `valid_to`, the next one, or still if that is null.
    Rows are summed up per arrival first, so the running sums go over a group's arrivals and not its rows.
    """
    rate = engagement_ratio("likes", "comment_count", "views")
    measures = {"avg_views": F.col("views"), "avg_likes": F.col("likes"), "avg_comments": F.col("comment_count"), "engagement_rate": rate}
    sums = [total for name, c in measures.items() for total in (F.sum(c).alias(f"s_{name}"), F.count(c).alias(f"n_{name}"))]
    arrivals = joined.groupBy(*ENGAGEMENT_KEY, F.col("arrived_at").alias("valid_from")).agg(F.count(F.lit(1)).alias("rows"), *sums)
    group = Window.partitionBy(*ENGAGEMENT_KEY).orderBy("valid_from")
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    means = {name: F.try_divide(F.sum(f"s_{name}").over(so_far), F.sum(f"n_{name}").over(so_far)) for name in measures}
    return arrivals.select(
        *ENGAGEMENT_KEY, "valid_from", F.lead("valid_from").over(group).alias("valid_to"), F.sum("rows").over(so_far).alias("video_count"),
        *(round_to_int(means[c]).alias(c) for c in ("avg_views", "avg_likes", "avg_comments")), means["engagement_rate"].alias("engagement_rate"))


def category_count(engagement: DataFrame) -> DataFrame:
    """Per (country, category): the number of engagement groups, not of records."""
    return engagement.groupBy("country", "category").agg(
        F.count(F.lit(1)).alias("num_categories")
    )


def count_where(df: DataFrame, column: str, value) -> DataFrame:
    """One row `n`: the rows whose column equals the literal (0 when none; null matches nothing)."""
    cond = F.lit(False) if value is None else (F.col(column) == F.lit(value))
    return df.agg(F.count(F.when(cond, F.lit(1))).alias("n"))


def count_matching(df: DataFrame, condition) -> DataFrame:
    """One row `n`: the rows where a boolean column expression holds (0 when none)."""
    return df.agg(F.count(F.when(condition, F.lit(1))).alias("n"))


def category_share(joined: DataFrame) -> DataFrame:
    """Per (country, category): joined rows and their share of the country's rows."""
    per = joined.groupBy("country", "category").agg(F.count(F.lit(1)).alias("rows"))
    totals = per.groupBy("country").agg(F.sum("rows").alias("country_rows"))
    return per.join(totals, "country").select(
        "country", "category", "rows",
        (F.col("rows") / F.col("country_rows")).alias("share"),
    )


def category_engagement_by_year(joined: DataFrame) -> DataFrame:
    """Per (country, trending_year, category): rows, rated rows and mean per-row rate."""
    rate = engagement_ratio("likes", "comment_count", "views")
    return joined.groupBy("country", "trending_year", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(rate).alias("rated_rows"),
        F.avg(rate).alias("mean_rate"),
    )


def new_year_split_titles(engagement: DataFrame) -> DataFrame:
    """Groups of one title that two or more trending years split apart."""
    dated = engagement.where(F.col("trending_year").isNotNull())
    return (
        dated.groupBy("country", "upload_year", "category", "title")
        .agg(
            F.count_distinct("trending_year").alias("years"),
            F.sum("video_count").alias("video_count"),
        )
        .where(F.col("years") >= 2)
    )


# Reference SQL over `joined` (see prepare.JOINED_ROWS_SQL).
ENGAGEMENT_METRICS_SELECT = """
SELECT country, trending_year, upload_year, category, title,
  count(*)::BIGINT AS video_count,
  CAST(round(avg(n_views)) AS BIGINT) AS avg_views,
  CAST(round(avg(n_likes)) AS BIGINT) AS avg_likes,
  CAST(round(avg(n_comments)) AS BIGINT) AS avg_comments,
  avg(CASE WHEN n_views <> 0 THEN (n_likes + n_comments) / n_views END) AS engagement_rate
FROM joined GROUP BY ALL
"""

ENGAGEMENT_AVERAGES_SELECT = """
SELECT country, trending_year, upload_year, category, title,
  count(*)::BIGINT AS video_count,
  avg(n_views) AS avg_views, avg(n_likes) AS avg_likes, avg(n_comments) AS avg_comments,
  avg(n_likes + n_comments) AS avg_likes_plus_comments
FROM joined GROUP BY ALL
"""

CATEGORY_COUNT_SELECT = f"""
SELECT country, category, count(*)::BIGINT AS num_categories
FROM ({ENGAGEMENT_METRICS_SELECT}) GROUP BY ALL
"""

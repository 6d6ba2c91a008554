"""Time series and comparisons over snapshot records: views, tags, lists, channels and countries.

`records` are distinct snapshot records with `country` and, where a function says so, `trending_day` and
typed counters. Everything is counted per video first, so a record delivered again in another file changes
nothing but the numbers of records, and no task holds all videos of a country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions import engagement_ratio, normalize_tag, upload_time, valid_tag
from trendlens.operators.ranking import asc, desc, top_n_within
from trendlens.operators.tags import explode_tags

LIST_KEY = ["country", "video_id"]


def _listed(records: DataFrame) -> DataFrame:
    """Records that place a known video on a known day."""
    return records.where(F.col("video_id").isNotNull() & F.col("trending_day").isNotNull())


def listing_periods(records: DataFrame) -> DataFrame:
    """Per country and video the first and last day on the list."""
    return _listed(records).groupBy(*LIST_KEY).agg(F.min("trending_day").alias("first_day"), F.max("trending_day").alias("last_day"))


def view_gains(records: DataFrame) -> DataFrame:
    """Views of each country's videos on each trending day, and the gain since their previous day on the list.

    Of several records for a day, the one delivered last counts: by arrival, then file name and line. Its
    views count even if null. A video has at most one row a day, so the window over its days stays small.
    """
    delivery = F.struct("arrived_at", "file_name", "line_no", "views")
    days = _listed(records).groupBy(*LIST_KEY, "trending_day").agg(F.max(delivery)["views"].alias("views"))
    before = Window.partitionBy(*LIST_KEY).orderBy("trending_day")
    return days.select(*LIST_KEY, "trending_day", "views", F.lag("trending_day").over(before).alias("previous_day"),
                       (F.col("views") - F.lag("views").over(before)).alias("views_gained"))


def monday(day: str) -> Column:
    """The Monday on or before a day."""
    return F.date_sub(F.col(day), F.weekday(F.col(day)))


def rising_tags(records: DataFrame, n: int = 10) -> DataFrame:
    """Per country and week, the n normalized tags that gained most videos over the calendar week before.

    A week in which a tag has no video counts as 0, also when the country has no data for it.
    """
    pieces = explode_tags(_listed(records).select("country", "video_id", monday("trending_day").alias("week"), "tags"))
    tagged = pieces.withColumn("tag", normalize_tag("tag")).where(valid_tag("tag")).select("country", "week", "tag", "video_id").distinct()
    weeks = tagged.groupBy("country", "week", "tag").agg(F.count(F.lit(1)).alias("videos"))
    before = Window.partitionBy("country", "tag").orderBy("week")
    follows = F.lag("week").over(before) == F.date_sub("week", 7)
    gains = weeks.withColumn("previous_videos", F.when(follows, F.lag("videos").over(before)).otherwise(0).cast("long"))
    gains = gains.withColumn("gain", F.col("videos") - F.col("previous_videos")).where("gain > 0")
    return top_n_within(gains, ["country", "week"], [desc("gain"), asc("tag")], n).select(
        "country", "week", "rank", "tag", "videos", "previous_videos", "gain")


def list_turnover(records: DataFrame) -> DataFrame:
    """Per country and calendar day: videos entering and leaving the list, and those in their period on it.

    A sweep over the first and last days: both are counted per day before anything else, so the running sum
    that gives `active` goes over one row a day and not over videos.
    """
    periods = listing_periods(records)
    events = periods.select("country", F.explode(F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("entering"), F.lit(0).alias("leaving")),
        F.struct(F.col("last_day").alias("day"), F.lit(0).alias("entering"), F.lit(1).alias("leaving")))).alias("e")).select("country", "e.*")
    spans = events.groupBy("country").agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        "country", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).alias("entering"), F.lit(0).alias("leaving"))
    days = events.unionByName(spans).groupBy("country", "day").agg(F.sum("entering").alias("entering"), F.sum("leaving").alias("leaving"))
    so_far = Window.partitionBy("country").orderBy("day")
    active = F.sum(F.col("entering") - F.col("leaving")).over(so_far) + F.col("leaving")
    return days.select("country", "day", "entering", "leaving", active.alias("active"))


def channel_profile(records: DataFrame) -> DataFrame:
    """Per country and channel: distinct videos and days on the list, mean engagement rate and greatest views."""
    return records.groupBy("country", "channel_title").agg(
        F.countDistinct("video_id").alias("videos"), F.countDistinct("trending_day").alias("listed_days"),
        F.avg(engagement_ratio("likes", "comment_count", "views")).alias("engagement_rate"), F.max("views").alias("peak_views"))


def country_overlap(records: DataFrame) -> DataFrame:
    """Pairs of countries: the videos listed in each and in both, and who listed the shared ones first.

    Both the countries of a video and the list of all countries are short, so pairs come from arrays and
    no table is joined to itself.
    """
    first = listing_periods(records).select("country", "video_id", "first_day")

    def pairs(df: DataFrame, value: str) -> DataFrame:
        """Rows (country, other_country, mine, theirs) of each array of (country, value) in `places`."""
        one = df.select(F.explode("places").alias("a"), "places").select("a", F.explode("places").alias("b"))
        return one.where("a.country < b.country").select(
            F.col("a.country").alias("country"), F.col("b.country").alias("other_country"), F.col(f"a.{value}").alias("mine"), F.col(f"b.{value}").alias("theirs"))

    totals = first.groupBy("country").agg(F.count(F.lit(1)).alias("videos"))
    every = pairs(totals.agg(F.collect_list(F.struct("country", "videos")).alias("places")), "videos")
    shared = pairs(first.groupBy("video_id").agg(F.collect_list(F.struct("country", "first_day")).alias("places")), "first_day")
    lead = F.datediff("theirs", "mine")
    both = shared.groupBy("country", "other_country").agg(
        F.count(F.lit(1)).alias("shared_videos"), F.count(F.when(lead > 0, 1)).alias("first_in_country"),
        F.count(F.when(lead < 0, 1)).alias("first_in_other"), F.count(F.when(lead == 0, 1)).alias("same_day"), F.avg(lead).alias("mean_lead_days"))
    found = every.join(both, ["country", "other_country"], "left").fillna(0, ["shared_videos", "first_in_country", "first_in_other", "same_day"])
    return found.select(
        "country", "other_country", F.col("mine").alias("country_videos"), F.col("theirs").alias("other_videos"), "shared_videos",
        (F.col("shared_videos") / (F.col("mine") + F.col("theirs") - F.col("shared_videos"))).alias("overlap"),
        "first_in_country", "first_in_other", "same_day", "mean_lead_days")


def time_to_trend(joined: DataFrame) -> DataFrame:
    """Per country and category: days from upload to the list, the median and the slowest tenth's least.

    joined: records joined to categories, with publish_time and trending_day. A video counts once in each of
    its categories. The delays are counted per day, and running sums find the wanted ones, which occur as such.
    """
    known = joined.where(F.col("video_id").isNotNull())
    videos = known.groupBy(*LIST_KEY).agg(F.min(upload_time("publish_time")).cast("date").alias("uploaded"), F.min("trending_day").alias("first_day"))
    delays = videos.select(*LIST_KEY, F.datediff("first_day", "uploaded").alias("delay")).where("delay is not null")
    categories = known.select(*LIST_KEY, "category").distinct()
    counts = categories.join(delays, LIST_KEY).groupBy("country", "category", "delay").agg(F.count(F.lit(1)).alias("videos"))
    group = Window.partitionBy("country", "category")
    running = counts.withColumn("so_far", F.sum("videos").over(group.orderBy("delay"))).withColumn("all", F.sum("videos").over(group))
    return running.groupBy("country", "category").agg(
        F.sum("videos").alias("videos"), F.min(F.when(F.col("so_far") * 2 >= F.col("all"), F.col("delay"))).alias("median_days"),
        F.min(F.when(F.col("so_far") * 10 >= F.col("all") * 9, F.col("delay"))).alias("p90_days"))


TOTALS_KEY = ["country", "category", "trending_year"]


def trending_totals(joined: DataFrame) -> DataFrame:
    """Rows, distinct videos and mean engagement rate for every subset of country, category and trending year.

    `grouped_by` names the columns of the subset; the others are null. Rows are summed up per video first, so
    the eight groupings repeat one row for each video of a group and not each record.
    """
    rate = engagement_ratio("likes", "comment_count", "views")
    videos = joined.groupBy(*TOTALS_KEY, "video_id").agg(F.count(F.lit(1)).alias("n"), F.sum(rate).alias("rates"), F.count(rate).alias("rated"))
    subsets = [[c for k, c in enumerate(TOTALS_KEY) if mask >> k & 1] for mask in range(8)]
    names = F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in TOTALS_KEY))
    groups = videos.groupingSets([[F.col(c) for c in [*subset, "video_id"]] for subset in subsets], *TOTALS_KEY, "video_id").agg(
        names.alias("grouped_by"), F.sum("n").alias("n"), F.sum("rates").alias("rates"), F.sum("rated").alias("rated"))
    return groups.groupBy("grouped_by", *TOTALS_KEY).agg(
        F.sum("n").alias("rows"), F.count("video_id").alias("videos"), (F.sum("rates") / F.nullif(F.sum("rated"), F.lit(0))).alias("engagement_rate"))

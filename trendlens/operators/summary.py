"""Per-country summaries: which countries have data, their display attributes,
ranked top-5 lists and the display strings built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions import format_rate, result_label
from trendlens.operators import ranking

ENTRY_TYPE = "array<struct<rank:int,label:string,value:double>>"


def countries_with_data(countries: DataFrame, engagement_countries: DataFrame,
                        tag_countries: DataFrame) -> DataFrame:
    """Known countries that appear in both the engagement and the tag table."""
    return (
        countries.join(engagement_countries.select("country").distinct(), "country", "left_semi")
        .join(tag_countries.select("country").distinct(), "country", "left_semi")
    )


def country_attributes(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Record counts per country with display name and position; unknown codes drop out.

    The country list is a small dimension table; the planner broadcasts it.
    """
    counts = records.groupBy("country").agg(F.count(F.lit(1)).alias("records"))
    return counts.join(countries, "country", "inner").select(
        "country", "name", "lat", "lon", "records"
    )


def ranked_list(top: DataFrame, label: str, value: str, name: str) -> DataFrame:
    """(country, name) where name is the country's rows as rank-ordered
    struct<rank, label, value> entries. Each list holds at most n rows."""
    entry = F.struct(
        F.col("rank").cast("int").alias("rank"),
        F.col(label).cast("string").alias("label"),
        F.col(value).cast("double").alias("value"),
    )
    return top.groupBy("country").agg(F.sort_array(F.collect_list(entry)).alias(name))


def _or_empty(c: str) -> Column:
    return F.coalesce(F.col(c), F.array().cast(ENTRY_TYPE)).alias(c)


def country_map_summary(countries: DataFrame, engagement: DataFrame, categories: DataFrame,
                        tags: DataFrame, n: int = 5) -> DataFrame:
    """One row per displayable country with its three top-n lists.

    A country has engagement (or tag) rows exactly when it appears in the
    top-n list for n >= 1, so the lists decide which countries are shown and
    the tables are aggregated once.
    """
    eng_top = ranking.top_engagement(engagement, n)
    tag_top = ranking.top_tags(tags, n)
    shown = (countries_with_data(countries, eng_top, tag_top) if n >= 1
             else countries_with_data(countries, engagement, tags))
    eng = ranked_list(eng_top, "title", "engagement_rate", "top_engagement")
    cat = ranked_list(ranking.top_categories(categories, n), "category", "num_categories",
                      "top_categories")
    tag = ranked_list(tag_top, "tag", "num_tags", "top_tags")
    return (
        shown.join(eng, "country", "left").join(cat, "country", "left").join(tag, "country", "left")
        .select("country", "name", "lat", "lon", _or_empty("top_engagement"),
                _or_empty("top_categories"), _or_empty("top_tags"))
    )


def ranked_digest(top: DataFrame, label: str, value: Column, sep: str, name: str) -> DataFrame:
    """Per country, the top rows as 'label — value' lines joined by `sep` in rank order."""
    line = F.struct(F.col("rank"), result_label(label, value).alias("line"))
    return top.groupBy("country").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(line)), lambda e: e["line"]), sep)
        .alias(name)
    )


def country_digests(engagement: DataFrame, categories: DataFrame, tags: DataFrame,
                    n: int = 5) -> DataFrame:
    """Per country of the engagement table, the three top-n lists as display strings:
    'label — value' lines in rank order, rates with four decimals."""
    eng_top = ranking.top_engagement(engagement, n)
    eng = ranked_digest(eng_top, "title",
                        format_rate("engagement_rate"), "<br><br>", "engagement_digest")
    cat = ranked_digest(ranking.top_categories(categories, n), "category",
                        F.col("num_categories").cast("string"), "<br>", "category_digest")
    tag = ranked_digest(ranking.top_tags(tags, n), "tag", F.col("num_tags").cast("string"),
                        "<br>", "tag_digest")
    base = (eng_top if n >= 1 else engagement).select("country").distinct()
    return (
        base.join(eng, "country", "left").join(cat, "country", "left").join(tag, "country", "left")
        .select("country", *[F.coalesce(F.col(c), F.lit("")).alias(c)
                             for c in ("engagement_digest", "category_digest", "tag_digest")])
    )


def report_columns(engagement: DataFrame, *keys: str) -> DataFrame:
    """The report's view of engagement rows: `keys`, title, category, upload year, the
    averages renamed likes, comments and views, and the rate."""
    return engagement.select(
        *keys, "title", "category", "upload_year", F.col("avg_likes").alias("likes"),
        F.col("avg_comments").alias("comments"), F.col("avg_views").alias("views"),
        "engagement_rate",
    )


def trending_report(engagement: DataFrame, normalized_tags: DataFrame, country: str = "US",
                    k: int = 20) -> DataFrame:
    """The printed report: one country's k highest-rate titles and k most frequent
    normalized tags, as two sections of one table."""
    top = ranking.country_top(engagement, country, ranking.engagement_order(), k, "rank")
    eng = report_columns(top, "rank").select(
        F.lit("engagement").alias("section"), "rank", F.col("title").alias("label"), "category",
        "upload_year", "likes", "comments", "views", F.col("engagement_rate").cast("double").alias("value"),
    )
    tag = ranking.country_top(normalized_tags, country, ranking.tag_order(), k, "rank").select(
        F.lit("tags").alias("section"), "rank", F.col("tag").alias("label"),
        F.lit(None).cast("string").alias("category"), "upload_year",
        F.lit(None).cast("long").alias("likes"), F.lit(None).cast("long").alias("comments"),
        F.lit(None).cast("long").alias("views"), F.col("num_tags").cast("double").alias("value"),
    )
    return eng.unionByName(tag)

"""Ready-to-run jobs over a folder of stored tables.

Every function takes a SparkSession and the folder holding the Parquet tables
(`trending_rows.parquet`, `category_docs.parquet`, ...) and returns a
DataFrame. They are thin compositions of the operators; the operators take
and return DataFrames and can be reused on any table of the same shape.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions import normalize_tag, valid_tag
from trendlens.operators import (
    activity,
    approx,
    graph,
    metrics,
    models,
    quality,
    ranking,
    search,
    summary,
    tags,
)
from trendlens.operators.prepare import (
    derive_years,
    joined_rows,
    type_counters,
    with_trending_day,
)
from trendlens.operators.setops import union_by_name
from trendlens.plans import ingest, load
from trendlens.plans.session import work_dir
from trendlens.sources import csv_files, jdbc, tables
from trendlens.sources.categories import check_documents, flatten_categories
from trendlens.sources.snapshots import (
    SNAPSHOT_COLUMNS,
    country_of,
    country_rows,
    snapshot_records,
)


# Marker for "every country" in the table helpers below.
ALL = "*all*"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.TRENDING_ROWS)


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.CATEGORY_DOCS)


def _raw_of(spark: SparkSession, folder: str, country: str | None = ALL) -> DataFrame:
    raw = _raw(spark, folder)
    return raw if country is ALL else country_rows(raw, country)


def joined(spark: SparkSession, folder: str, columns, country: str | None = ALL) -> DataFrame:
    """Distinct records projected to `columns`, typed and joined to categories;
    only one country's records when `country` is given."""
    return joined_rows(_raw_of(spark, folder, country), _docs(spark, folder), columns)


def engagement_table(spark: SparkSession, folder: str, country: str | None = ALL) -> DataFrame:
    """The engagement table (see `engagement_metrics`), optionally for one country."""
    return metrics.engagement_metrics(joined(spark, folder, metrics.ENGAGEMENT_INPUT, country))


def raw_tag_table(spark: SparkSession, folder: str, country: str | None = ALL) -> DataFrame:
    """The stored tag table: raw tag text, placeholder dropped; optionally one country."""
    return tags.tag_count_raw(joined(spark, folder, tags.TAG_INPUT, country))


def normalized_tag_table(spark: SparkSession, folder: str, drop_none: bool = False,
                         country: str | None = ALL) -> DataFrame:
    """Normalized tag counts (case and outer spaces folded); optionally one country."""
    return tags.tag_count_normalized(joined(spark, folder, tags.TAG_INPUT, country), drop_none)


def category_table(spark: SparkSession, folder: str, country: str | None = ALL) -> DataFrame:
    """Category counts: engagement groups per country and category; optionally one country."""
    return metrics.category_count(engagement_table(spark, folder, country))


# Stored tables ---------------------------------------------------------------

def engagement_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per engagement group: rows, rounded average counters, mean per-row rate."""
    return engagement_table(spark, folder)


def engagement_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per engagement group: rows, unrounded averages, mean of likes + comments."""
    return metrics.engagement_averages(joined(spark, folder, metrics.ENGAGEMENT_INPUT))


def category_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and category: the number of engagement groups."""
    return category_table(spark, folder)


def tag_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, upload year and raw tag: occurrences, placeholder dropped."""
    return raw_tag_table(spark, folder)


def tag_count_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, upload year and folded tag: occurrences, placeholder counted."""
    return normalized_tag_table(spark, folder)


def tag_count_normalized_drop_none(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized tag counts without the placeholder tag."""
    return normalized_tag_table(spark, folder, drop_none=True)


# Simple scans and counts -------------------------------------------------------

def distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Countries present in the engagement table (every record forms a group,
    so these are the countries of all records)."""
    return _raw(spark, folder).select(country_of("file_name").alias("country")).distinct()


def count_country_rows(spark: SparkSession, folder: str, country: str | None = "US") -> DataFrame:
    """Number of distinct records of one country (exact, case-sensitive match)."""
    records = snapshot_records(_raw_of(spark, folder, country), [])
    return metrics.count_where(records, "country", country)


# Rankings ----------------------------------------------------------------------

def rank_engagement_within_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every engagement group with its rank in its country: rate (six places)
    descending, then title, years and category."""
    return ranking.rank_engagement(engagement_table(spark, folder))


def top_engagement_per_country(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n highest-rate engagement groups of every country, with titles."""
    return ranking.top_engagement(engagement_table(spark, folder), n)


def top_categories_per_country(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n categories with the most engagement groups in every country."""
    return ranking.top_categories(category_table(spark, folder), n)


def rank_tags_within_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored tag row with its rank in its country: count descending, then tag and year."""
    return ranking.rank_tags(raw_tag_table(spark, folder))


def top_tags_per_country(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n largest stored tag rows of every country; a tag places once per upload year."""
    return ranking.top_tags(raw_tag_table(spark, folder), n)


def top_normalized_tags_per_country(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n largest normalized tag rows of every country; the placeholder can place."""
    return ranking.top_tags(normalized_tag_table(spark, folder), n)


def top_tags_merged_years(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n most frequent normalized tags of every country with upload years summed."""
    return ranking.top_tags_merged(normalized_tag_table(spark, folder), n)


def country_top_engagement(spark: SparkSession, folder: str, country: str = "US",
                           k: int = 10) -> DataFrame:
    """One country's k highest-rate engagement groups with all columns and their position."""
    top = ranking.country_top(engagement_table(spark, folder, country), country,
                              ranking.engagement_order(), k)
    return top.select("position", *metrics.ENGAGEMENT_KEY, "video_count", "avg_views",
                      "avg_likes", "avg_comments", "engagement_rate")


def country_top_tags(spark: SparkSession, folder: str, country: str = "US",
                     k: int = 20) -> DataFrame:
    """One country's k largest stored tag rows with their position."""
    top = ranking.country_top(raw_tag_table(spark, folder, country), country,
                              ranking.tag_order(), k)
    return top.select("position", "upload_year", "tag", "num_tags")


def country_categories_sorted(spark: SparkSession, folder: str,
                              country: str = "US") -> DataFrame:
    """All of one country's categories, largest first, with their position."""
    one = category_table(spark, folder, country).where(F.col("country") == F.lit(country))
    return ranking.rank_within(one, ["country"], ranking.category_order(), "position").select(
        "position", "category", "num_categories"
    )


def engagement_global_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every engagement group of every country in one total order by rate."""
    order = [ranking.desc(ranking.rounded("engagement_rate")), ranking.asc("country"),
             ranking.asc("title"), ranking.asc("trending_year"), ranking.asc("upload_year"),
             ranking.asc("category")]
    return ranking.global_order(engagement_table(spark, folder), order).select(
        "position", "country", "title", "trending_year", "upload_year", "category",
        "engagement_rate",
    )


def tag_global_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored tag row of every country in one total order by count."""
    order = [ranking.desc("num_tags"), ranking.asc("country"), ranking.asc("tag"),
             ranking.asc("upload_year")]
    return ranking.global_order(raw_tag_table(spark, folder), order).select(
        "position", "country", "upload_year", "tag", "num_tags"
    )


# Further engagement views --------------------------------------------------------

def category_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each country's joined records that falls in each category."""
    return metrics.category_share(joined(spark, folder, ["category_id"]))


def category_engagement_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rated rows and mean per-row rate per country, trending year and category."""
    return metrics.category_engagement_by_year(
        joined(spark, folder, ["trending_date", "category_id", "views", "likes", "comment_count"])
    )


def new_year_split_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Title groups that two or more trending years split apart."""
    return metrics.new_year_split_titles(engagement_table(spark, folder))


def tag_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept raw tag piece of every record with its position in the list."""
    records = derive_years(snapshot_records(_raw(spark, folder), ["publish_time", "tags"]))
    return tags.tag_occurrences(records)


# Search --------------------------------------------------------------------------

def search_engagement(spark: SparkSession, folder: str, country: str = "US",
                      query: str = "roundup") -> DataFrame:
    """One country's engagement titles whose loose key contains the query's."""
    return search.search_engagement(engagement_table(spark, folder, country), country, query)


def search_engagement_unicode(spark: SparkSession, folder: str, country: str = "JP",
                              query: str = "\u306e") -> DataFrame:
    """As search_engagement, with a key that keeps letters, digits and combining marks of every script."""
    return search.search_engagement(engagement_table(spark, folder, country), country, query,
                                    unicode=True)


def search_categories(spark: SparkSession, folder: str, country: str = "US",
                      query: str = "m.s") -> DataFrame:
    """One country's categories matching a regular expression, with overall ranks."""
    return search.search_categories(category_table(spark, folder, country), country, query)


def search_tags(spark: SparkSession, folder: str, country: str = "US",
                query: str = "^ro") -> DataFrame:
    """One country's stored tag rows matching a regular expression, with overall ranks."""
    return search.search_tags(raw_tag_table(spark, folder, country), country, query)


def search_all_countries(spark: SparkSession, folder: str, table: str = "tags",
                         query: str = "news") -> DataFrame:
    """One search over every country of the chosen table; hits keep their rank in their country."""
    if table == search.ENGAGEMENT:
        return search.search_all_countries(engagement_table(spark, folder), None, None, table, query)
    if table == search.CATEGORIES:
        return search.search_all_countries(None, category_table(spark, folder), None, table, query)
    if table == search.TAGS:
        return search.search_all_countries(None, None, raw_tag_table(spark, folder), table, query)
    return spark.createDataFrame([], "country string, rank int, label string, value double")


def search_result_lines(spark: SparkSession, folder: str, table: str = search.ENGAGEMENT,
                        country: str = "US", query: str = "roundup") -> DataFrame:
    """One search of one country, each hit as the line that a results page shows."""
    hits = search.search(engagement_table(spark, folder, country), category_table(spark, folder, country),
                         raw_tag_table(spark, folder, country), table, country, query)
    return search.result_lines(hits, table)


def search_request_results(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every logged search request: hit count and best-ranked hit."""
    requests = tables.read_table(spark, folder, tables.SEARCH_REQUESTS)
    return search.answer_requests(requests, engagement_table(spark, folder),
                                  raw_tag_table(spark, folder))


# Countries and summaries -------------------------------------------------------------

def _countries(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.COUNTRIES)


def _tagged_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Countries with at least one kept raw tag piece, i.e. the countries of tag_count
    (the category join repeats rows but never removes them, so it is skipped)."""
    records = snapshot_records(_raw(spark, folder), ["tags"])
    return tags.explode_tags(records.select("country", "tags")).where(
        valid_tag("tag", drop_none=True)).select("country").distinct()


def countries_with_data(spark: SparkSession, folder: str) -> DataFrame:
    """Known countries that have both engagement and stored tag rows."""
    engaged = _raw(spark, folder).select(country_of("file_name").alias("country"))
    return summary.countries_with_data(_countries(spark, folder), engaged,
                                       _tagged_countries(spark, folder)).select("country", "name")


def country_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Display name, position and record count of every known country with records."""
    return summary.country_attributes(snapshot_records(_raw(spark, folder), []),
                                      _countries(spark, folder))


def country_map_summary(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Per displayable country: name, position and its top-n engagement, category and tag lists."""
    engagement = engagement_table(spark, folder)
    return summary.country_map_summary(_countries(spark, folder), engagement,
                                       metrics.category_count(engagement),
                                       raw_tag_table(spark, folder), n)


def country_digests(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Per country, the three top-n lists as display strings."""
    engagement = engagement_table(spark, folder)
    return summary.country_digests(engagement, metrics.category_count(engagement),
                                   raw_tag_table(spark, folder), n)


def trending_report(spark: SparkSession, folder: str, country: str = "US", k: int = 20) -> DataFrame:
    """One country's k highest-rate titles and k most frequent normalized tags, as two sections."""
    return summary.trending_report(engagement_table(spark, folder, country),
                                   normalized_tag_table(spark, folder, country=country), country, k)


# Data quality ------------------------------------------------------------------------

_CHECKED = ["trending_date", "publish_time", "title", "category_id", "views", "likes",
            "comment_count"]


def _lookup(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_categories(_docs(spark, folder))


def validate_snapshot_rows(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Set records with unreadable fields aside, each with its sorted list of problem codes.

    The flagged records go to `quarantine` and the others, unchanged, to `clean`, both under `root`
    (by default a fresh folder under the session's checkpoint folder). Returns the flagged ones.
    """
    home = root or work_dir(spark, f"validated_{uuid.uuid4().hex}")
    ingest.quarantine(_raw(spark, folder), _docs(spark, folder), f"{home}/clean", f"{home}/quarantine")
    schema = "file_name string, line_no long, problems array<string>, country string"
    return spark.read.schema(schema).parquet(f"{home}/quarantine").select("file_name", "line_no", "country", "problems")


def data_quality_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: records and how many have each kind of problem."""
    records = snapshot_records(_raw(spark, folder), _CHECKED)
    return quality.quality_by_country(records, _lookup(spark, folder))


def ingest_category_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup rows of every category document; fails naming any malformed one."""
    docs = _docs(spark, folder)
    check_documents(docs)
    return flatten_categories(docs)


def category_lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, the category ids of records that have no lookup entry, with counts."""
    records = snapshot_records(_raw(spark, folder), ["category_id"])
    return quality.lookup_coverage(records, _lookup(spark, folder))


def duplicate_category_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids listed more than once in a country's category document, with their titles."""
    return quality.duplicate_ids(_lookup(spark, folder))


def file_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: distinct snapshot files and records."""
    return quality.file_counts(snapshot_records(_raw(spark, folder), []))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose records repeat an earlier file under another name, with that original."""
    raw = _raw(spark, folder)
    content = [c for c in raw.columns if c not in ("file_name", "arrived_at")]
    return quality.redelivered_files(raw, content)


# Activity ------------------------------------------------------------------------------

def _dated_records(spark: SparkSession, folder: str, columns) -> DataFrame:
    return with_trending_day(snapshot_records(_raw(spark, folder), ["trending_date", *columns]))


def daily_trending_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and trending day: records and distinct videos."""
    return activity.daily_counts(_dated_records(spark, folder, ["video_id"]))


def video_trending_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and video: first and last day, distinct days, records, longest run."""
    return activity.trending_streaks(_dated_records(spark, folder, ["video_id"]))


def cross_country_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles trending in two or more countries."""
    return activity.cross_country_titles(snapshot_records(_raw(spark, folder), ["title"]))


def video_title_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Videos listed under more than one title in a country."""
    return activity.title_changes(snapshot_records(_raw(spark, folder), ["video_id", "title"]))


def category_trend_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, trending day and category: the joined records on the list."""
    rows = with_trending_day(joined(spark, folder, ["trending_date", "category_id"]))
    return activity.category_trend(rows)


def late_trending_records(spark: SparkSession, folder: str, days: int = 8) -> DataFrame:
    """Per country and trending day: records arriving `days` or more days late."""
    return activity.late_records(_dated_records(spark, folder, ["arrived_at"]), days)


def ingest_snapshot_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the snapshot files into the typed table partitioned by country and
    return the table: each record once per matching category item.

    Records already loaded under `root` (by default a fresh folder under the
    session's checkpoint folder) are skipped, so rerunning loads nothing twice.
    """
    path = root or work_dir(spark, f"typed_snapshots_{uuid.uuid4().hex}")
    ingest.load_snapshots(_raw(spark, folder), _docs(spark, folder), path)
    return ingest.typed_snapshots(spark, path)


# Load job and stored tables --------------------------------------------------------------

STORE_FOLDER = "trending_tables"
# Projections the results page reads from the stored tables: (table, label, measure).
PAGE_COLUMNS = [
    ("engagement_metrics", "title", "engagement_rate"),
    ("category_count", "category", "num_categories"),
    ("tag_count", "tag", "num_tags"),
]

PAGE_TYPES = {"engagement_rate": "double", "num_categories": "bigint", "num_tags": "bigint"}


def table_store(spark: SparkSession, root: str | None = None) -> load.TableStore:
    """The store under `root`, or under the session's checkpoint folder."""
    return load.TableStore(spark, root or work_dir(spark, STORE_FOLDER))


def load_trending_tables(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Build and publish the five stored tables; returns (table_name, row_count)."""
    return load.load_trending_tables(spark, _raw(spark, folder), _docs(spark, folder),
                                     table_store(spark, store_root))


def stored_tables_readback(spark: SparkSession, folder: str, url: str | None = None,
                           options: dict[str, str] | None = None,
                           country_sql: str = 'CAST("country" AS VARCHAR(64))') -> DataFrame:
    """Load the tables, publish the three page tables to a JDBC database and read
    them back as (table_name, country, label, value), one task per country.

    `country_sql` is how the database's own SQL names the country as text that it can compare.

    Without `url`, an in-process Derby database is used; it lives inside this
    JVM only, which suits a single-machine session. Pass the URL and options of
    a real database on a cluster.
    """
    store = table_store(spark)
    load.load_trending_tables(spark, _raw(spark, folder), _docs(spark, folder), store)
    if url is None:
        url = f"jdbc:derby:memory:trendlens_{uuid.uuid4().hex};create=true"
        options = {"driver": jdbc.DERBY_DRIVER, "pushDownPredicate": "false", **(options or {})}
    frames = []
    for name, label, value in PAGE_COLUMNS:
        table = store.read(name)
        jdbc.jdbc_overwrite_sink(table, url, name, options, expected={"country": "string", label: "string", value: PAGE_TYPES[value]})
        countries = [r.country for r in table.select("country").where("country is not null").distinct().collect()]
        back = jdbc.jdbc_parallel_scan(spark, url, name, country_sql, countries, options)
        frames.append(back.select(F.lit(name).alias("table_name"), "country",
                                  F.col(label).cast("string").alias("label"),
                                  F.col(value).cast("double").alias("value")))
    return union_by_name(frames)


# CSV sources ------------------------------------------------------------------------------

def snapshot_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct records as quoted multi-line CSV and read them back as text."""
    records = snapshot_records(_raw(spark, folder)).select(*SNAPSHOT_COLUMNS)
    path = work_dir(spark, f"snapshot_csv_{uuid.uuid4().hex}")
    csv_files.write_snapshot_csv(records, path)
    return csv_files.csv_multiline_scan(spark, path, SNAPSHOT_COLUMNS)


# Approximate aggregates, graph and models ----------------------------------------------------

def approx_distinct_videos_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct videos per country (relative error well under 5%)."""
    rows = _raw(spark, folder).select(country_of("file_name").alias("country"), "video_id")
    return approx.approx_distinct_videos(rows)


def approx_engagement_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: rated records and approximate 50th, 90th and 99th rate percentiles."""
    records = type_counters(snapshot_records(_raw(spark, folder), ["views", "likes", "comment_count"]))
    return approx.approx_rate_quantiles(records)


def approx_top_tags(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Per country, normalized tags holding at least `share` of occurrences,
    with estimated counts."""
    occurrences = (
        tags.explode_tags(joined(spark, folder, tags.TAG_INPUT).select("country", "tags"))
        .withColumn("tag", normalize_tag("tag"))
        .where(valid_tag("tag", drop_none=False))
    )
    return approx.approx_top_tags(occurrences, share)


def video_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per video id: its component in the video-title graph and the component's sizes."""
    return graph.video_components(_raw(spark, folder).select("video_id", "title"))


def predict_missing_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category predictions for records whose category id is not in the lookup."""
    rows = joined(spark, folder, ["title", "tags", "category_id"])
    return models.fill_missing_categories(rows)


def engagement_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: actual and predicted engagement rate, with a held-out split."""
    rows = joined(spark, folder, ["video_id", "title", "tags", "category_id", "views", "likes",
                                  "comment_count"])
    return models.engagement_rate_model(rows)

"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from trendlens.plans import job_sql, jobs

PAIRS = [
    ("engagement_metrics", job_sql.ENGAGEMENT_METRICS_SQL),
    ("engagement_averages", job_sql.ENGAGEMENT_AVERAGES_SQL),
    ("category_count", job_sql.CATEGORY_COUNT_SQL),
    ("tag_count", job_sql.TAG_COUNT_SQL),
    ("tag_count_normalized", job_sql.TAG_COUNT_NORMALIZED_SQL),
    ("tag_count_normalized_drop_none", job_sql.TAG_COUNT_NORMALIZED_DROP_NONE_SQL),
    ("distinct_countries", job_sql.DISTINCT_COUNTRIES_SQL),
    ("count_country_rows", job_sql.COUNT_COUNTRY_ROWS_SQL),
    ("rank_engagement_within_country", job_sql.RANK_ENGAGEMENT_WITHIN_COUNTRY_SQL),
    ("top_engagement_per_country", job_sql.TOP_ENGAGEMENT_PER_COUNTRY_SQL),
    ("top_categories_per_country", job_sql.TOP_CATEGORIES_PER_COUNTRY_SQL),
    ("rank_tags_within_country", job_sql.RANK_TAGS_WITHIN_COUNTRY_SQL),
    ("top_tags_per_country", job_sql.TOP_TAGS_PER_COUNTRY_SQL),
    ("top_normalized_tags_per_country", job_sql.TOP_NORMALIZED_TAGS_PER_COUNTRY_SQL),
    ("top_tags_merged_years", job_sql.TOP_TAGS_MERGED_YEARS_SQL),
    ("country_top_engagement", job_sql.COUNTRY_TOP_ENGAGEMENT_SQL),
    ("country_top_tags", job_sql.COUNTRY_TOP_TAGS_SQL),
    ("country_categories_sorted", job_sql.COUNTRY_CATEGORIES_SORTED_SQL),
    ("engagement_global_order", job_sql.ENGAGEMENT_GLOBAL_ORDER_SQL),
    ("tag_global_order", job_sql.TAG_GLOBAL_ORDER_SQL),
    ("category_share_by_country", job_sql.CATEGORY_SHARE_BY_COUNTRY_SQL),
    ("category_engagement_by_year", job_sql.CATEGORY_ENGAGEMENT_BY_YEAR_SQL),
    ("new_year_split_titles", job_sql.NEW_YEAR_SPLIT_TITLES_SQL),
    ("tag_occurrences", job_sql.TAG_OCCURRENCES_SQL),
    ("search_engagement", job_sql.SEARCH_ENGAGEMENT_SQL),
    ("search_engagement_unicode", job_sql.SEARCH_ENGAGEMENT_UNICODE_SQL),
    ("search_categories", job_sql.SEARCH_CATEGORIES_SQL),
    ("search_tags", job_sql.SEARCH_TAGS_SQL),
    ("search_all_countries", job_sql.SEARCH_ALL_COUNTRIES_SQL),
    ("countries_with_data", job_sql.COUNTRIES_WITH_DATA_SQL),
    ("country_attributes", job_sql.COUNTRY_ATTRIBUTES_SQL),
    ("trending_report", job_sql.TRENDING_REPORT_SQL),
    ("validate_snapshot_rows", job_sql.VALIDATE_SNAPSHOT_ROWS_SQL),
    ("data_quality_by_country", job_sql.DATA_QUALITY_BY_COUNTRY_SQL),
    ("ingest_category_docs", job_sql.INGEST_CATEGORY_DOCS_SQL),
    ("category_lookup_coverage", job_sql.CATEGORY_LOOKUP_COVERAGE_SQL),
    ("duplicate_category_ids", job_sql.DUPLICATE_CATEGORY_IDS_SQL),
    ("file_country_counts", job_sql.FILE_COUNTRY_COUNTS_SQL),
    ("redelivered_files", job_sql.REDELIVERED_FILES_SQL),
    ("daily_trending_counts", job_sql.DAILY_TRENDING_COUNTS_SQL),
    ("video_trending_streaks", job_sql.VIDEO_TRENDING_STREAKS_SQL),
    ("cross_country_titles", job_sql.CROSS_COUNTRY_TITLES_SQL),
    ("ingest_snapshot_files", job_sql.INGEST_SNAPSHOT_FILES_SQL),
    ("country_map_summary", job_sql.COUNTRY_MAP_SUMMARY_SQL),
    ("country_digests", job_sql.COUNTRY_DIGESTS_SQL),
    ("load_trending_tables", job_sql.LOAD_TRENDING_TABLES_SQL),
    ("stored_tables_readback", job_sql.STORED_TABLES_READBACK_SQL),
    ("snapshot_csv_roundtrip", job_sql.SNAPSHOT_CSV_ROUNDTRIP_SQL),
    ("video_identity_components", job_sql.VIDEO_IDENTITY_COMPONENTS_SQL),
    ("late_trending_records", job_sql.LATE_TRENDING_RECORDS_SQL),
    ("video_title_changes", job_sql.VIDEO_TITLE_CHANGES_SQL),
    ("category_trend_by_day", job_sql.CATEGORY_TREND_BY_DAY_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def same_rows(df, folder: str, sql: str) -> None:
    rows = df.collect()
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols
    got = sorted((_norm(tuple(r)) for r in rows), key=repr)
    want = sorted((_norm(tuple(r)) for r in expected), key=repr)
    assert got == want


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, small, name, sql):
    same_rows(getattr(jobs, name)(spark, small), small, sql)


ODD_PAIRS = [p for p in PAIRS if p[0] in {
    "engagement_metrics", "tag_count", "tag_count_normalized", "rank_engagement_within_country",
    "validate_snapshot_rows", "redelivered_files", "video_trending_streaks", "country_digests",
    "snapshot_csv_roundtrip", "video_identity_components",
}]


@pytest.mark.parametrize("name,sql", ODD_PAIRS, ids=[p[0] for p in ODD_PAIRS])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    same_rows(getattr(jobs, name)(spark, odd), odd, sql)


TIME_SENSITIVE = [p for p in PAIRS if p[0] in {
    "engagement_metrics", "tag_count", "daily_trending_counts", "late_trending_records",
    "snapshot_csv_roundtrip", "validate_snapshot_rows",
}]


@pytest.mark.parametrize("name,sql", TIME_SENSITIVE, ids=[p[0] for p in TIME_SENSITIVE])
def test_results_do_not_depend_on_session_time_zone(spark, small, name, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        same_rows(getattr(jobs, name)(spark, small), small, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

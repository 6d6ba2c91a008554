"""From raw snapshot rows to typed records joined to their country's categories."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import to_number, trending_day, trending_year, upload_year
from trendlens.sources.categories import flatten_categories
from trendlens.sources.snapshots import snapshot_records

COUNTERS = ["views", "likes", "comment_count"]
# Columns of the typed snapshot table, in order.
TYPED_SNAPSHOT_COLUMNS = [
    "file_name", "line_no", "country", "video_id", "title", "category_id", "category", "tags",
    "trending_year", "upload_year", "views", "likes", "comment_count", "arrived_at",
]
#: Types of the stored typed table. Reading with them keeps a country code such as 01 text.
TYPED_SNAPSHOT_SCHEMA = (
    "file_name string, line_no long, country string, video_id string, title string, category_id string, "
    "category string, tags string, trending_year int, upload_year int, views double, likes double, "
    "comment_count double, arrived_at timestamp_ntz"
)


def derive_years(df: DataFrame) -> DataFrame:
    """Add `trending_year` and `upload_year`; a missing source column gives null years."""
    def year_of(source: str, fn):
        return fn(source) if source in df.columns else F.lit(None).cast("int")

    return df.withColumns({
        "trending_year": year_of("trending_date", trending_year),
        "upload_year": year_of("publish_time", upload_year),
    })


def type_counters(df: DataFrame, counters: Iterable[str] = COUNTERS) -> DataFrame:
    """Replace text counters by doubles; malformed or non-finite values become null."""
    return df.withColumns({c: to_number(c) for c in counters if c in df.columns})


def with_trending_day(df: DataFrame) -> DataFrame:
    return df.withColumn("trending_day", trending_day("trending_date"))


def join_categories(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join each record to its own country's lookup on the exact category id text.

    k matching items give k rows; no match keeps one row with a null category.
    The lookup has one row per item of a fixed set of small documents, so the
    planner's size check picks a broadcast hash join; a larger lookup would
    fall back to a shuffle join on its own.
    """
    return records.join(lookup, ["country", "category_id"], "left")


def joined_rows(raw: DataFrame, docs: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Distinct records (projected to `columns`), typed and joined to categories.

    Adds country, trending_year, upload_year and category; counters listed in
    `columns` become doubles.
    """
    needed = set(columns) | {"category_id"}
    return typed_and_joined(snapshot_records(raw, [c for c in raw.columns if c in needed]), docs)


def typed_and_joined(records: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct records of a table or stream, typed and joined to categories, as by `joined_rows`."""
    return join_categories(type_counters(derive_years(records)), flatten_categories(docs))


# Reference SQL (DuckDB) for the shared steps above; each query's SQL appends
# to it. `records` is the distinct rows, `typed` adds country, years, day and
# numeric counters, `lookup` flattens the category documents, and `joined`
# is the left join of the two.
JOINED_ROWS_SQL = r"""
WITH records AS (SELECT DISTINCT * FROM trending_rows),
parsed AS (
  SELECT *,
    substr(file_name, 1, 2) AS country,
    CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{1,2}\.[0-9]{1,2}')
      THEN try_strptime(
        printf('%04d-%02d-%02d', 2000 + TRY_CAST(split_part(trending_date, '.', 1) AS INT),
               TRY_CAST(split_part(trending_date, '.', 3) AS INT),
               TRY_CAST(split_part(trending_date, '.', 2) AS INT)),
        '%Y-%m-%d')::DATE END AS trending_day,
    regexp_extract(publish_time,
      '^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|([+-])([0-9]{2}):?([0-9]{2})?)?$',
      ['y', 'mo', 'd', 'h', 'mi', 's', 'frac', 'zone', 'sign', 'oh', 'om']) AS pt,
    regexp_full_match(publish_time,
      '([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|([+-])([0-9]{2}):?([0-9]{2})?)?') AS pt_ok,
    CASE WHEN regexp_full_match(trim(views, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(views, ' ') AS DOUBLE) END AS v_views,
    CASE WHEN regexp_full_match(trim(likes, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(likes, ' ') AS DOUBLE) END AS v_likes,
    CASE WHEN regexp_full_match(trim(comment_count, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(comment_count, ' ') AS DOUBLE) END AS v_comments
  FROM records
),
typed AS (
  SELECT * EXCLUDE (pt, pt_ok, v_views, v_likes, v_comments),
    CAST(year(trending_day) AS INT) AS trending_year,
    CAST(year(
      CASE WHEN pt_ok AND (pt.om = '' OR TRY_CAST(pt.om AS INT) < 60) THEN
        try_strptime(pt.y || '-' || pt.mo || '-' || pt.d || ' ' || pt.h || ':' || pt.mi || ':' || pt.s,
                     '%Y-%m-%d %H:%M:%S')
        - to_minutes(CAST(
            (CASE WHEN pt.sign = '-' THEN -1 ELSE 1 END)
            * ((CASE WHEN pt.oh = '' THEN 0 ELSE TRY_CAST(pt.oh AS INT) END) * 60
               + (CASE WHEN pt.om = '' THEN 0 ELSE TRY_CAST(pt.om AS INT) END)) AS BIGINT))
      END) AS INT) AS upload_year,
    CASE WHEN isfinite(v_views) THEN v_views END AS n_views,
    CASE WHEN isfinite(v_likes) THEN v_likes END AS n_likes,
    CASE WHEN isfinite(v_comments) THEN v_comments END AS n_comments
  FROM parsed
),
items AS (
  SELECT substr(file_name, 1, 2) AS country, unnest(json_extract(body, '$.items[*]')) AS item
  FROM category_docs
),
lookup AS (
  SELECT country, item ->> 'id' AS category_id, item -> 'snippet' ->> 'title' AS category
  FROM items
),
joined AS (
  SELECT t.*, l.category
  FROM typed t LEFT JOIN lookup l ON t.country = l.country AND t.category_id = l.category_id
)
"""

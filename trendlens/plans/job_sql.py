"""Reference SQL for the jobs in `trendlens.plans.jobs`, in DuckDB's dialect.

Each constant states what the job of the same name returns, over the stored
tables registered as views under their own names. Tests run them with DuckDB
and compare the results with the Spark jobs.
"""

from __future__ import annotations

from trendlens.operators.metrics import (
    CATEGORY_COUNT_SELECT,
    ENGAGEMENT_AVERAGES_SELECT,
    ENGAGEMENT_METRICS_SELECT,
)
from trendlens.operators.prepare import JOINED_ROWS_SQL
from trendlens.operators.tags import TAG_COUNT_SELECT, tag_count_normalized_select
from trendlens.sources.snapshots import SNAPSHOT_COLUMNS


ENGAGEMENT_METRICS_SQL = JOINED_ROWS_SQL + ENGAGEMENT_METRICS_SELECT
ENGAGEMENT_AVERAGES_SQL = JOINED_ROWS_SQL + ENGAGEMENT_AVERAGES_SELECT
CATEGORY_COUNT_SQL = JOINED_ROWS_SQL + CATEGORY_COUNT_SELECT
TAG_COUNT_SQL = JOINED_ROWS_SQL + TAG_COUNT_SELECT
TAG_COUNT_NORMALIZED_SQL = JOINED_ROWS_SQL + tag_count_normalized_select(False)
TAG_COUNT_NORMALIZED_DROP_NONE_SQL = JOINED_ROWS_SQL + tag_count_normalized_select(True)

DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT substr(file_name, 1, 2) AS country FROM trending_rows"

COUNT_COUNTRY_ROWS_SQL = """
SELECT count(*)::BIGINT AS n FROM (SELECT DISTINCT * FROM trending_rows)
WHERE substr(file_name, 1, 2) = 'US'
"""

_EM = JOINED_ROWS_SQL + f", em AS ({ENGAGEMENT_METRICS_SELECT})"
_ENG_ORDER = ("round(engagement_rate, 6) DESC NULLS LAST, title ASC NULLS LAST, "
              "trending_year ASC NULLS LAST, upload_year ASC NULLS LAST, category ASC NULLS LAST")
_TAG_ORDER = "num_tags DESC NULLS LAST, tag ASC NULLS LAST, upload_year ASC NULLS LAST"
_CAT_ORDER = "num_categories DESC NULLS LAST, category ASC NULLS LAST"


def _with_tags(select: str, normalized: bool = False) -> str:
    """SQL that defines `tc` as a tag table, then runs `select` over it."""
    inner = tag_count_normalized_select(False) if normalized else TAG_COUNT_SELECT
    # The tag SELECT continues the WITH list; wrap its final SELECT as `tc`.
    head, final = inner.rsplit("SELECT country, upload_year,", 1)
    return (JOINED_ROWS_SQL + head + ", tc AS (SELECT country, upload_year," + final + ")\n"
            + select)


RANK_ENGAGEMENT_WITHIN_COUNTRY_SQL = _EM + f"""
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY {_ENG_ORDER}) AS INT) AS rank,
  title, trending_year, upload_year, category, engagement_rate FROM em
"""

TOP_ENGAGEMENT_PER_COUNTRY_SQL = f"""
SELECT country, rank, title, engagement_rate FROM ({RANK_ENGAGEMENT_WITHIN_COUNTRY_SQL}) WHERE rank <= 5
"""

_CC = _EM + f", cc AS (SELECT country, category, count(*)::BIGINT AS num_categories FROM em GROUP BY ALL)"

TOP_CATEGORIES_PER_COUNTRY_SQL = _CC + f"""
SELECT * FROM (SELECT country,
  CAST(row_number() OVER (PARTITION BY country ORDER BY {_CAT_ORDER}) AS INT) AS rank,
  category, num_categories FROM cc) WHERE rank <= 5
"""

RANK_TAGS_WITHIN_COUNTRY_SQL = _with_tags(f"""
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY {_TAG_ORDER}) AS INT) AS rank,
  tag, upload_year, num_tags FROM tc
""")

TOP_TAGS_PER_COUNTRY_SQL = f"""
SELECT country, rank, tag, num_tags FROM ({RANK_TAGS_WITHIN_COUNTRY_SQL}) WHERE rank <= 5
"""

TOP_NORMALIZED_TAGS_PER_COUNTRY_SQL = _with_tags(f"""
SELECT country, rank, tag, num_tags FROM (SELECT *,
  CAST(row_number() OVER (PARTITION BY country ORDER BY {_TAG_ORDER}) AS INT) AS rank FROM tc)
WHERE rank <= 5
""", normalized=True)

TOP_TAGS_MERGED_YEARS_SQL = _with_tags("""
SELECT country, rank, tag, num_tags FROM (SELECT country, tag, num_tags,
  CAST(row_number() OVER (PARTITION BY country ORDER BY num_tags DESC, tag ASC NULLS LAST) AS INT) AS rank
  FROM (SELECT country, tag, sum(num_tags)::BIGINT AS num_tags FROM tc GROUP BY ALL))
WHERE rank <= 5
""", normalized=True)

COUNTRY_TOP_ENGAGEMENT_SQL = _EM + f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {_ENG_ORDER}) AS INT) AS position, *
  FROM em WHERE country = 'US') WHERE position <= 10
"""

COUNTRY_TOP_TAGS_SQL = _with_tags(f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {_TAG_ORDER}) AS INT) AS position,
  upload_year, tag, num_tags FROM tc WHERE country = 'US') WHERE position <= 20
""")

COUNTRY_CATEGORIES_SORTED_SQL = _CC + f"""
SELECT CAST(row_number() OVER (ORDER BY {_CAT_ORDER}) AS INT) AS position, category, num_categories
FROM cc WHERE country = 'US'
"""

ENGAGEMENT_GLOBAL_ORDER_SQL = _EM + """
SELECT row_number() OVER (ORDER BY round(engagement_rate, 6) DESC NULLS LAST, country ASC NULLS LAST,
  title ASC NULLS LAST, trending_year ASC NULLS LAST, upload_year ASC NULLS LAST,
  category ASC NULLS LAST)::BIGINT AS position,
  country, title, trending_year, upload_year, category, engagement_rate FROM em
"""

TAG_GLOBAL_ORDER_SQL = _with_tags("""
SELECT row_number() OVER (ORDER BY num_tags DESC NULLS LAST, country ASC NULLS LAST,
  tag ASC NULLS LAST, upload_year ASC NULLS LAST)::BIGINT AS position,
  country, upload_year, tag, num_tags FROM tc
""")

CATEGORY_SHARE_BY_COUNTRY_SQL = JOINED_ROWS_SQL + """
SELECT country, category, count(*)::BIGINT AS rows,
  count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM joined GROUP BY country, category
"""

CATEGORY_ENGAGEMENT_BY_YEAR_SQL = JOINED_ROWS_SQL + """
SELECT country, trending_year, category, count(*)::BIGINT AS rows,
  count(CASE WHEN n_views <> 0 THEN (n_likes + n_comments) / n_views END)::BIGINT AS rated_rows,
  avg(CASE WHEN n_views <> 0 THEN (n_likes + n_comments) / n_views END) AS mean_rate
FROM joined GROUP BY ALL
"""

NEW_YEAR_SPLIT_TITLES_SQL = _EM + """
SELECT country, upload_year, category, title, count(DISTINCT trending_year)::BIGINT AS years,
  sum(video_count)::BIGINT AS video_count
FROM em WHERE trending_year IS NOT NULL GROUP BY ALL HAVING count(DISTINCT trending_year) >= 2
"""

TAG_OCCURRENCES_SQL = JOINED_ROWS_SQL.replace("joined AS (", "unused AS (") + r"""
, pieces AS (
  SELECT file_name, line_no, country, upload_year,
    string_split(regexp_replace(translate(tags, '"[]', ''), '[\r\n]+', ' ', 'g'), '|') AS parts
  FROM typed WHERE tags IS NOT NULL
)
SELECT file_name, line_no, CAST(pos AS INT) AS position, country, upload_year, parts[pos] AS tag
FROM pieces, range(1, len(parts) + 1) r(pos)
WHERE parts[pos] <> '' AND parts[pos] <> 'none'
"""

SEARCH_ENGAGEMENT_SQL = _EM + f"""
SELECT country, rank, title, engagement_rate FROM (
  SELECT country, CAST(row_number() OVER (ORDER BY {_ENG_ORDER}) AS INT) AS rank, title, engagement_rate
  FROM em WHERE country = 'US')
WHERE contains(coalesce(regexp_replace(lower(title), '[^a-z0-9]', '', 'g'), ''), 'roundup')
"""

SEARCH_ENGAGEMENT_UNICODE_SQL = _EM + f"""
SELECT country, rank, title, engagement_rate FROM (
  SELECT country, CAST(row_number() OVER (ORDER BY {_ENG_ORDER}) AS INT) AS rank, title, engagement_rate
  FROM em WHERE country = 'JP')
WHERE contains(coalesce(regexp_replace(lower(title),
  '[^\\p{{L}}\\p{{Nd}}\\p{{Mn}}\\p{{Mc}}]|[\\x{{FE00}}-\\x{{FE0F}}\\x{{E0100}}-\\x{{E01EF}}]', '', 'g'), ''), '\u306e')
"""

SEARCH_CATEGORIES_SQL = _CC + f"""
SELECT * FROM (SELECT country, CAST(row_number() OVER (ORDER BY {_CAT_ORDER}) AS INT) AS rank,
  category, num_categories FROM cc WHERE country = 'US')
WHERE coalesce(regexp_matches(lower(category), 'm.s'), false)
"""

SEARCH_TAGS_SQL = _with_tags(f"""
SELECT * FROM (SELECT country, CAST(row_number() OVER (ORDER BY {_TAG_ORDER}) AS INT) AS rank,
  tag, upload_year, num_tags FROM tc WHERE country = 'US')
WHERE coalesce(regexp_matches(lower(tag), '^ro'), false)
""")

SEARCH_ALL_COUNTRIES_SQL = _with_tags(f"""
SELECT country, rank, tag AS label, CAST(num_tags AS DOUBLE) AS value FROM (
  SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY {_TAG_ORDER}) AS INT) AS rank,
  tag, num_tags FROM tc)
WHERE coalesce(regexp_matches(lower(tag), 'news'), false)
""")

COUNTRIES_WITH_DATA_SQL = _with_tags("""
SELECT c.country, c.name FROM countries c
WHERE c.country IN (SELECT substr(file_name, 1, 2) FROM trending_rows)
  AND c.country IN (SELECT country FROM tc)
""")

COUNTRY_ATTRIBUTES_SQL = """
SELECT c.country, c.name, c.lat, c.lon, r.records FROM countries c
JOIN (SELECT substr(file_name, 1, 2) AS country, count(*)::BIGINT AS records
      FROM (SELECT DISTINCT * FROM trending_rows) GROUP BY 1) r ON r.country = c.country
"""

TRENDING_REPORT_SQL = _EM + f"""
, eng AS (
  SELECT 'engagement' AS section, CAST(row_number() OVER (ORDER BY {_ENG_ORDER}) AS INT) AS rank,
    title AS label, category, upload_year, avg_likes AS likes, avg_comments AS comments,
    avg_views AS views, engagement_rate AS value
  FROM em WHERE country = 'US'
)
""" + tag_count_normalized_select(False).replace(
    "SELECT country, upload_year, tag, count(*)::BIGINT AS num_tags",
    ", tcn AS (SELECT country, upload_year, tag, count(*)::BIGINT AS num_tags", 1) + f""")
SELECT * FROM eng WHERE rank <= 20
UNION ALL
SELECT * FROM (
  SELECT 'tags' AS section, CAST(row_number() OVER (ORDER BY {_TAG_ORDER}) AS INT) AS rank,
    tag AS label, NULL::VARCHAR AS category, upload_year, NULL::BIGINT AS likes,
    NULL::BIGINT AS comments, NULL::BIGINT AS views, CAST(num_tags AS DOUBLE) AS value
  FROM tcn WHERE country = 'US') WHERE rank <= 20
"""

_CHECKED_SQL = JOINED_ROWS_SQL.replace("joined AS (", "joined_unused AS (") + """
, flags AS (
  SELECT t.file_name, t.line_no, t.country,
    trending_date IS NOT NULL AND trending_year IS NULL AS bad_trending_date,
    publish_time IS NOT NULL AND upload_year IS NULL AS bad_publish_time,
    views IS NOT NULL AND n_views IS NULL AS bad_views,
    likes IS NOT NULL AND n_likes IS NULL AS bad_likes,
    comment_count IS NOT NULL AND n_comments IS NULL AS bad_comments,
    title IS NULL OR regexp_full_match(title, '[\\s\\p{Z}]*') AS missing_title,
    NOT EXISTS (SELECT 1 FROM lookup l WHERE l.country = t.country AND l.category_id = t.category_id)
      AS unknown_category
  FROM typed t
)
"""

VALIDATE_SNAPSHOT_ROWS_SQL = _CHECKED_SQL + """
SELECT file_name, line_no, country, problems FROM (
  SELECT file_name, line_no, country, list_filter([
    CASE WHEN bad_comments THEN 'bad_comments' END, CASE WHEN bad_likes THEN 'bad_likes' END,
    CASE WHEN bad_publish_time THEN 'bad_publish_time' END,
    CASE WHEN bad_trending_date THEN 'bad_trending_date' END,
    CASE WHEN bad_views THEN 'bad_views' END, CASE WHEN missing_title THEN 'missing_title' END,
    CASE WHEN unknown_category THEN 'unknown_category' END], lambda x: x IS NOT NULL) AS problems
  FROM flags) WHERE len(problems) > 0
"""

DATA_QUALITY_BY_COUNTRY_SQL = _CHECKED_SQL + """
SELECT country, count(*)::BIGINT AS records,
  count(*) FILTER (WHERE bad_trending_date)::BIGINT AS bad_trending_date,
  count(*) FILTER (WHERE bad_publish_time)::BIGINT AS bad_publish_time,
  count(*) FILTER (WHERE bad_views)::BIGINT AS bad_views,
  count(*) FILTER (WHERE bad_likes)::BIGINT AS bad_likes,
  count(*) FILTER (WHERE bad_comments)::BIGINT AS bad_comments,
  count(*) FILTER (WHERE missing_title)::BIGINT AS missing_title,
  count(*) FILTER (WHERE unknown_category)::BIGINT AS unknown_category
FROM flags GROUP BY country
"""

_LOOKUP_SQL = """
WITH items AS (
  SELECT substr(file_name, 1, 2) AS country, unnest(json_extract(body, '$.items[*]')) AS item
  FROM category_docs
),
lookup AS (
  SELECT country, item ->> 'id' AS category_id, item -> 'snippet' ->> 'title' AS category
  FROM items
)
"""

INGEST_CATEGORY_DOCS_SQL = _LOOKUP_SQL + "SELECT country, category_id, category FROM lookup"

CATEGORY_LOOKUP_COVERAGE_SQL = _LOOKUP_SQL + """
SELECT country, category_id, count(*)::BIGINT AS records FROM (
  SELECT substr(file_name, 1, 2) AS country, category_id FROM (SELECT DISTINCT * FROM trending_rows)) r
WHERE NOT EXISTS (SELECT 1 FROM lookup l WHERE l.country = r.country AND l.category_id = r.category_id)
GROUP BY ALL
"""

DUPLICATE_CATEGORY_IDS_SQL = _LOOKUP_SQL + """
SELECT country, category_id, count(*)::BIGINT AS entries,
  coalesce(list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))), []) AS titles
FROM lookup GROUP BY ALL HAVING count(*) >= 2
"""

FILE_COUNTRY_COUNTS_SQL = """
SELECT substr(file_name, 1, 2) AS country, count(DISTINCT file_name)::BIGINT AS files,
  count(*)::BIGINT AS records
FROM (SELECT DISTINCT * FROM trending_rows) GROUP BY 1
"""

_CONTENT = [c for c in SNAPSHOT_COLUMNS if c not in ("file_name", "arrived_at")]
REDELIVERED_FILES_SQL = f"""
WITH recs AS (SELECT DISTINCT * FROM trending_rows),
files AS (SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS records FROM recs GROUP BY 1),
content AS (SELECT DISTINCT file_name, {", ".join(_CONTENT)} FROM recs),
matches AS (
  SELECT x.file_name AS f, y.file_name AS g, count(*) AS m FROM content x JOIN content y
    ON x.file_name <> y.file_name AND {" AND ".join(f"x.{c} IS NOT DISTINCT FROM y.{c}" for c in _CONTENT)}
  GROUP BY 1, 2
),
pairs AS (
  SELECT f, g FROM matches JOIN files a ON a.file_name = f JOIN files b ON b.file_name = g
  WHERE m = a.records AND m = b.records
),
groups AS (
  SELECT p.f, min(struct_pack(t := h.arrived_at, n := h.file_name)) AS orig
  FROM (SELECT f, g FROM pairs UNION SELECT f, f FROM pairs) p JOIN files h ON h.file_name = p.g
  GROUP BY p.f
)
SELECT g.f AS file_name, g.orig.n AS original_file, fi.records::BIGINT AS records
FROM groups g JOIN files fi ON fi.file_name = g.f WHERE g.orig.n <> g.f
"""

DAILY_TRENDING_COUNTS_SQL = JOINED_ROWS_SQL + """
SELECT country, trending_day, count(*)::BIGINT AS records, count(DISTINCT video_id)::BIGINT AS videos
FROM typed WHERE trending_day IS NOT NULL GROUP BY ALL
"""

VIDEO_TRENDING_STREAKS_SQL = JOINED_ROWS_SQL + """
, d AS (SELECT country, video_id, trending_day, count(*) AS n FROM typed
        WHERE trending_day IS NOT NULL AND video_id IS NOT NULL GROUP BY ALL),
isl AS (SELECT *, trending_day - CAST(row_number() OVER (PARTITION BY country, video_id
          ORDER BY trending_day) AS INT) AS island FROM d),
runs AS (SELECT country, video_id, count(*) AS run FROM isl GROUP BY country, video_id, island)
SELECT d.country, d.video_id, min(trending_day) AS first_day, max(trending_day) AS last_day,
  count(*)::BIGINT AS days, sum(n)::BIGINT AS records,
  (SELECT max(run) FROM runs r WHERE r.country = d.country AND r.video_id = d.video_id)::BIGINT AS longest_run
FROM d GROUP BY d.country, d.video_id
"""

CROSS_COUNTRY_TITLES_SQL = """
SELECT title, count(DISTINCT substr(file_name, 1, 2))::BIGINT AS countries, count(*)::BIGINT AS records
FROM (SELECT DISTINCT * FROM trending_rows)
WHERE title IS NOT NULL AND NOT regexp_full_match(title, '[\\s\\p{Z}]*')
GROUP BY title HAVING count(DISTINCT substr(file_name, 1, 2)) >= 2
"""

INGEST_SNAPSHOT_FILES_SQL = JOINED_ROWS_SQL + """
SELECT file_name, line_no, country, video_id, title, category_id, category, tags, trending_year,
  upload_year, n_views AS views, n_likes AS likes, n_comments AS comment_count, arrived_at
FROM joined
"""

_TOP_LISTS_SQL = _with_tags(f"""
, cc AS (SELECT country, category, count(*)::BIGINT AS num_categories FROM em GROUP BY ALL),
e5 AS (SELECT * FROM (SELECT country, title AS label, engagement_rate AS value,
  CAST(row_number() OVER (PARTITION BY country ORDER BY {_ENG_ORDER}) AS INT) AS rank FROM em) WHERE rank <= 5),
c5 AS (SELECT * FROM (SELECT country, category AS label, num_categories AS value,
  CAST(row_number() OVER (PARTITION BY country ORDER BY {_CAT_ORDER}) AS INT) AS rank FROM cc) WHERE rank <= 5),
t5 AS (SELECT * FROM (SELECT country, tag AS label, num_tags AS value,
  CAST(row_number() OVER (PARTITION BY country ORDER BY {_TAG_ORDER}) AS INT) AS rank FROM tc) WHERE rank <= 5)
""").replace(", tc AS (", f", em AS ({ENGAGEMENT_METRICS_SELECT}), tc AS (", 1)

COUNTRY_MAP_SUMMARY_SQL = _TOP_LISTS_SQL + """
SELECT c.country, c.name, c.lat, c.lon,
  coalesce((SELECT list(struct_pack(rank := rank, label := label, value := CAST(value AS DOUBLE)) ORDER BY rank)
            FROM e5 WHERE e5.country = c.country), []) AS top_engagement,
  coalesce((SELECT list(struct_pack(rank := rank, label := label, value := CAST(value AS DOUBLE)) ORDER BY rank)
            FROM c5 WHERE c5.country = c.country), []) AS top_categories,
  coalesce((SELECT list(struct_pack(rank := rank, label := label, value := CAST(value AS DOUBLE)) ORDER BY rank)
            FROM t5 WHERE t5.country = c.country), []) AS top_tags
FROM countries c
WHERE c.country IN (SELECT country FROM em) AND c.country IN (SELECT country FROM tc)
"""

COUNTRY_DIGESTS_SQL = _TOP_LISTS_SQL + """
SELECT k.country,
  coalesce((SELECT string_agg(coalesce(label, '(unknown)') || ' — '
      || coalesce(CAST(CAST(round(value, 4) AS DECIMAL(38, 4)) AS VARCHAR), '(unknown)'), '<br><br>' ORDER BY rank)
    FROM e5 WHERE e5.country = k.country), '') AS engagement_digest,
  coalesce((SELECT string_agg(coalesce(label, '(unknown)') || ' — ' || CAST(value AS VARCHAR), '<br>' ORDER BY rank)
    FROM c5 WHERE c5.country = k.country), '') AS category_digest,
  coalesce((SELECT string_agg(coalesce(label, '(unknown)') || ' — ' || CAST(value AS VARCHAR), '<br>' ORDER BY rank)
    FROM t5 WHERE t5.country = k.country), '') AS tag_digest
FROM (SELECT DISTINCT country FROM em) k
"""

LOAD_TRENDING_TABLES_SQL = f"""
SELECT 'engagement_metrics' AS table_name, (SELECT count(*) FROM ({ENGAGEMENT_METRICS_SQL}))::BIGINT AS row_count
UNION ALL SELECT 'engagement_averages', (SELECT count(*) FROM ({ENGAGEMENT_AVERAGES_SQL}))::BIGINT
UNION ALL SELECT 'category_count', (SELECT count(*) FROM ({CATEGORY_COUNT_SQL}))::BIGINT
UNION ALL SELECT 'tag_count', (SELECT count(*) FROM ({TAG_COUNT_SQL}))::BIGINT
UNION ALL SELECT 'tag_count_normalized', (SELECT count(*) FROM ({TAG_COUNT_NORMALIZED_SQL}))::BIGINT
"""

STORED_TABLES_READBACK_SQL = f"""
SELECT 'engagement_metrics' AS table_name, country, title AS label, CAST(engagement_rate AS DOUBLE) AS value
FROM ({ENGAGEMENT_METRICS_SQL})
UNION ALL SELECT 'category_count', country, category, CAST(num_categories AS DOUBLE) FROM ({CATEGORY_COUNT_SQL})
UNION ALL SELECT 'tag_count', country, tag, CAST(num_tags AS DOUBLE) FROM ({TAG_COUNT_SQL})
"""

SNAPSHOT_CSV_ROUNDTRIP_SQL = f"""
SELECT {", ".join(
    "CAST(line_no AS VARCHAR) AS line_no" if c == "line_no"
    else "strftime(arrived_at, '%Y-%m-%d %H:%M:%S') AS arrived_at" if c == "arrived_at"
    else f"nullif({c}, '') AS {c}" for c in SNAPSHOT_COLUMNS)}
FROM (SELECT DISTINCT * FROM trending_rows)
"""

INCREMENTAL_ENGAGEMENT_UPSERT_SQL = ENGAGEMENT_METRICS_SQL
INCREMENTAL_TAG_COUNT_UPSERT_SQL = TAG_COUNT_SQL

STREAM_DAILY_TRENDING_COUNTS_SQL = JOINED_ROWS_SQL + """
SELECT country, trending_day, count(*)::BIGINT AS records, count(DISTINCT video_id)::BIGINT AS videos
FROM typed WHERE trending_day IS NOT NULL AND arrived_at < CAST(trending_day + 8 AS TIMESTAMP)
GROUP BY ALL
"""

VIDEO_IDENTITY_COMPONENTS_SQL = """
WITH RECURSIVE recs AS (SELECT DISTINCT video_id, title FROM trending_rows),
edges AS (SELECT DISTINCT video_id, title FROM recs
          WHERE video_id IS NOT NULL AND title IS NOT NULL AND NOT regexp_full_match(title, '[\\s\\p{Z}]*')),
vv AS (SELECT DISTINCT a.video_id AS v, b.video_id AS w FROM edges a JOIN edges b ON a.title = b.title),
reach(v, w) AS (
  SELECT v, w FROM vv
  UNION
  SELECT r.v, vv.w FROM reach r JOIN vv ON r.w = vv.v
),
videos AS (SELECT DISTINCT video_id FROM recs WHERE video_id IS NOT NULL),
comp AS (
  SELECT x.video_id, coalesce((SELECT min(w) FROM reach WHERE v = x.video_id), x.video_id) AS component
  FROM videos x
)
SELECT c.video_id, c.component,
  (SELECT count(*) FROM comp d WHERE d.component = c.component)::BIGINT AS videos,
  (SELECT count(DISTINCT e.title) FROM edges e JOIN comp d ON d.video_id = e.video_id
   WHERE d.component = c.component)::BIGINT AS titles
FROM comp c
"""

LATE_TRENDING_RECORDS_SQL = JOINED_ROWS_SQL + """
SELECT country, trending_day, count(*)::BIGINT AS late_records
FROM typed WHERE trending_day IS NOT NULL AND arrived_at >= CAST(trending_day + 8 AS TIMESTAMP)
GROUP BY ALL
"""

VIDEO_TITLE_CHANGES_SQL = """
SELECT country, video_id, list_sort(list(title)) AS titles, sum(n)::BIGINT AS records
FROM (SELECT substr(file_name, 1, 2) AS country, video_id, title, count(*) AS n
      FROM (SELECT DISTINCT * FROM trending_rows)
      WHERE video_id IS NOT NULL AND title IS NOT NULL GROUP BY ALL)
GROUP BY country, video_id HAVING count(*) >= 2
"""

CATEGORY_TREND_BY_DAY_SQL = JOINED_ROWS_SQL + """
SELECT country, trending_day, category, count(*)::BIGINT AS records
FROM joined WHERE trending_day IS NOT NULL GROUP BY ALL
"""

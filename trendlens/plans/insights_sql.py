"""Reference SQL for the jobs in `trendlens.plans.insights`, in DuckDB's dialect."""

from __future__ import annotations

from trendlens.operators.prepare import JOINED_ROWS_SQL

# Each record with each of its normalized tags, repeats included, the placeholder left out.
_TAGGED = JOINED_ROWS_SQL + r"""
, split AS (
  SELECT *, unnest(string_split(regexp_replace(translate(tags, '"[]', ''), '[\r\n]+', ' ', 'g'), '|')) AS piece
  FROM typed WHERE tags IS NOT NULL AND video_id IS NOT NULL),
tagged AS (
  SELECT * FROM (SELECT * EXCLUDE (piece), regexp_replace(lower(piece), '^ +| +$', '', 'g') AS tag FROM split)
  WHERE tag NOT IN ('', 'none'))
"""

RELATED_VIDEOS_SQL = _TAGGED + """
, sizes AS (SELECT video_id, count(DISTINCT tag) AS n FROM tagged GROUP BY 1),
rates AS (
  SELECT video_id, avg(CASE WHEN n_views <> 0 THEN (n_likes + n_comments) / n_views END) AS rate FROM typed GROUP BY 1),
pairs AS (
  SELECT a.video_id, b.video_id AS related_id, count(*) AS shared
  FROM (SELECT DISTINCT video_id, tag FROM tagged) a JOIN (SELECT DISTINCT video_id, tag FROM tagged) b
    ON a.tag = b.tag AND a.video_id <> b.video_id GROUP BY 1, 2),
scored AS (
  SELECT p.video_id, related_id, shared / (x.n + y.n - shared) AS similarity, rate AS engagement_rate
  FROM pairs p JOIN sizes x ON x.video_id = p.video_id JOIN sizes y ON y.video_id = related_id
    JOIN rates r ON r.video_id = related_id
  WHERE 2 * shared >= x.n + y.n - shared)
SELECT * FROM (
  SELECT video_id, CAST(row_number() OVER (PARTITION BY video_id
      ORDER BY round(engagement_rate, 6) DESC NULLS LAST, related_id) AS INT) AS rank,
    related_id, similarity, engagement_rate FROM scored)
WHERE rank <= 5
"""

RISING_TAGS_BY_WEEK_SQL = _TAGGED + """
, weeks AS (
  SELECT country, CAST(date_trunc('week', trending_day) AS DATE) AS week, tag, count(DISTINCT video_id) AS videos
  FROM tagged WHERE trending_day IS NOT NULL GROUP BY ALL),
gains AS (
  SELECT w.*, coalesce(p.videos, 0) AS previous_videos, w.videos - coalesce(p.videos, 0) AS gain
  FROM weeks w LEFT JOIN weeks p ON p.country = w.country AND p.tag = w.tag AND p.week = w.week - 7)
SELECT * FROM (
  SELECT country, week, CAST(row_number() OVER (PARTITION BY country, week ORDER BY gain DESC, tag) AS INT) AS rank,
    tag, videos, previous_videos, gain FROM gains WHERE gain > 0)
WHERE rank <= 10
"""

VIDEO_VIEW_GAINS_SQL = JOINED_ROWS_SQL + """
, days AS (
  SELECT *, row_number() OVER (PARTITION BY country, video_id, trending_day
      ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS place
  FROM typed WHERE video_id IS NOT NULL AND trending_day IS NOT NULL)
SELECT country, video_id, trending_day, n_views AS views, lag(trending_day) OVER w AS previous_day,
  n_views - lag(n_views) OVER w AS views_gained
FROM days WHERE place = 1 WINDOW w AS (PARTITION BY country, video_id ORDER BY trending_day)
"""

_PERIODS = JOINED_ROWS_SQL + """
, periods AS (
  SELECT country, video_id, min(trending_day) AS first_day, max(trending_day) AS last_day
  FROM typed WHERE video_id IS NOT NULL AND trending_day IS NOT NULL GROUP BY 1, 2)
"""

TRENDING_LIST_TURNOVER_SQL = _PERIODS + """
, days AS (
  SELECT country, CAST(unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM periods GROUP BY 1)
SELECT d.country, day, count(*) FILTER (first_day = day) AS entering, count(*) FILTER (last_day = day) AS leaving,
  count(video_id) AS active
FROM days d LEFT JOIN periods p ON p.country = d.country AND day BETWEEN first_day AND last_day GROUP BY 1, 2
"""

TIME_TO_TREND_SQL = JOINED_ROWS_SQL + r"""
, times AS (
  SELECT country, video_id, trending_day, category,
    CASE WHEN upload_year IS NOT NULL THEN
      try_strptime(replace(substr(publish_time, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')
      - to_minutes(CAST(CASE WHEN regexp_matches(publish_time, '[+-][0-9]{2}:[0-9]{2}$') THEN
          (CASE WHEN substr(publish_time, -6, 1) = '-' THEN -1 ELSE 1 END)
          * (CAST(substr(publish_time, -5, 2) AS INT) * 60 + CAST(right(publish_time, 2) AS INT)) ELSE 0 END AS BIGINT)) END AS uploaded
  FROM joined WHERE video_id IS NOT NULL),
delays AS (
  SELECT country, video_id, min(trending_day) - CAST(min(uploaded) AS DATE) AS delay FROM times GROUP BY 1, 2),
each AS (
  SELECT c.country, category, delay FROM (SELECT DISTINCT country, video_id, category FROM times) c
  JOIN delays d ON d.country = c.country AND d.video_id = c.video_id WHERE delay IS NOT NULL)
SELECT country, category, count(*) AS videos, CAST(quantile_disc(delay, 0.5) AS INT) AS median_days,
  CAST(quantile_disc(delay, 0.9) AS INT) AS p90_days
FROM each GROUP BY 1, 2
"""

CHANNEL_PROFILE_SQL = JOINED_ROWS_SQL + """
SELECT country, channel_title, count(DISTINCT video_id) AS videos, count(DISTINCT trending_day) AS listed_days,
  avg(CASE WHEN n_views <> 0 THEN (n_likes + n_comments) / n_views END) AS engagement_rate, max(n_views) AS peak_views
FROM typed GROUP BY 1, 2
"""

COUNTRY_OVERLAP_SQL = _PERIODS + """
, sizes AS (SELECT country, count(*) AS videos FROM periods GROUP BY 1),
leads AS (
  SELECT a.country, b.country AS other_country, b.first_day - a.first_day AS lead
  FROM periods a JOIN periods b ON a.video_id = b.video_id AND a.country < b.country)
SELECT a.country, b.country AS other_country, any_value(a.videos) AS country_videos, any_value(b.videos) AS other_videos,
  count(lead) AS shared_videos, count(lead) / (any_value(a.videos) + any_value(b.videos) - count(lead)) AS overlap,
  count(*) FILTER (lead > 0) AS first_in_country, count(*) FILTER (lead < 0) AS first_in_other,
  count(*) FILTER (lead = 0) AS same_day, avg(lead) AS mean_lead_days
FROM sizes a JOIN sizes b ON a.country < b.country
  LEFT JOIN leads l ON l.country = a.country AND l.other_country = b.country
GROUP BY 1, 2
"""

TRENDING_TOTALS_SQL = JOINED_ROWS_SQL + """
SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
    CASE WHEN grouping(trending_year) = 0 THEN 'trending_year' END) AS grouped_by,
  country, category, trending_year, count(*) AS rows, count(DISTINCT video_id) AS videos,
  avg(CASE WHEN n_views <> 0 THEN (n_likes + n_comments) / n_views END) AS engagement_rate
FROM joined GROUP BY CUBE (country, category, trending_year)
"""

SEARCH_REQUEST_FRESHNESS_SQL = """
SELECT request_id, r.country, f.file_name, f.arrived_at,
  CAST(floor(epoch(requested_at - f.arrived_at)) AS BIGINT) AS age_seconds
FROM search_requests r LEFT JOIN (SELECT DISTINCT substr(file_name, 1, 2) AS country, file_name, arrived_at FROM trending_rows) f
  ON f.country = r.country AND f.arrived_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY f.arrived_at DESC NULLS LAST, f.file_name DESC) = 1
"""

ENGAGEMENT_HISTORY_SQL = JOINED_ROWS_SQL + """
, versions AS (
  SELECT DISTINCT country, trending_year, upload_year, category, title, arrived_at AS valid_from, count(*) OVER w AS video_count,
    CAST(round(avg(n_views) OVER w) AS BIGINT) AS avg_views, CAST(round(avg(n_likes) OVER w) AS BIGINT) AS avg_likes,
    CAST(round(avg(n_comments) OVER w) AS BIGINT) AS avg_comments,
    avg(CASE WHEN n_views <> 0 THEN (n_likes + n_comments) / n_views END) OVER w AS engagement_rate
  FROM joined WINDOW w AS (PARTITION BY country, trending_year, upload_year, category, title ORDER BY arrived_at
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT country, trending_year, upload_year, category, title, valid_from,
  lead(valid_from) OVER (PARTITION BY country, trending_year, upload_year, category, title ORDER BY valid_from) AS valid_to,
  video_count, avg_views, avg_likes, avg_comments, engagement_rate
FROM versions
"""


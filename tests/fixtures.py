"""Hand-built snapshot records and category documents for edge-case tests.

All records are made up for the tests. They mirror the dirty shapes the
engine must handle: a quoted multi-line title, a record with unreadable
dates and counters, zero views, a counter above 2^31, a second country with
another column order and no publish time, and lookups that miss ids.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

ARRIVED = dt.datetime(2018, 2, 6, 8, 0, 0)

# (file_name, line_no, trending_date, title, category_id, publish_time, tags,
#  views, likes, comment_count, video_id)
RECORDS = [
    ("USvideos.csv", 1, "17.14.11", "Alpha", "10", "2017-11-13T17:13:01.000Z",
     'Funny|"cats"', "100", "10", "10", "v1"),
    ("USvideos.csv", 2, "17.15.11", "Alpha", "10", "2017-11-13T17:13:01.000Z",
     "funny| cats |", "1000", "15", "5", "v1"),
    ("USvideos.csv", 3, "18.02.01", "Alpha", "10", "2017-11-13T17:13:01.000Z",
     "[none]", "0", "1", "1", "v1"),
    ("USvideos.csv", 4, "18.03.01", 'B, "two"\nlines', "99", "2018-01-02T08:00:00Z",
     "cats|cats", "200", "n/a", "4", "v2"),
    ("USvideos.csv", 5, "junk", "J-Hope!", "24", "junk", None, "50", "20", "5", "v3"),
    ("JPvideos.csv", 1, "18.05.02", "日本語", "24", None, "猫", "3000000000", "30000000", "0", "v4"),
]

COLUMNS = ("file_name line_no trending_date title category_id publish_time tags views likes "
           "comment_count video_id").split()


def _doc(items: list[tuple[object, str | None]]) -> str:
    return json.dumps({
        "kind": "videoCategoryListResponse",
        "items": [{"kind": "videoCategory", "id": i, "snippet": {"title": t}} for i, t in items],
    }, indent=2, ensure_ascii=False)


DOCS = [
    ("US_category_id.json", _doc([("10", "Music"), ("24", "Entertainment")])),
    ("JP_category_id.json", _doc([(10, "Music")])),
]


def raw_records(spark: SparkSession, rows=RECORDS) -> DataFrame:
    df = spark.createDataFrame(
        [tuple(r) + (ARRIVED,) for r in rows],
        ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in COLUMNS)
        + ", arrived_at timestamp_ntz",
    )
    return df


def category_docs(spark: SparkSession, docs=DOCS) -> DataFrame:
    return spark.createDataFrame(
        [(name, ARRIVED, body) for name, body in docs],
        "file_name string, fetched_at timestamp_ntz, body string",
    )

"""Trending-list snapshot records.

A snapshot file `<CC>videos_<yyyymmdd>_<nn>.csv` lists one country's trending
videos for one day. The raw table keeps one row per CSV record with every
field as text, plus `file_name`, `line_no` and `arrived_at`.

Rows that agree on `(file_name, line_no)` are copies of one record (a file
logged twice), so de-duplicating on that pair equals a full-row DISTINCT.
Callers project the columns they need first, so the de-duplicating shuffle
carries only those columns instead of whole records with long descriptions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ["file_name", "line_no"]
#: Lines of a file that are marked together when one of them is repeated, and the number of different marks.
MARKED_LINES = 8
MARKS = 1 << 20

# Columns of a raw snapshot record, in file order.
SNAPSHOT_COLUMNS = [
    "file_name", "line_no", "arrived_at", "video_id", "trending_date", "title",
    "channel_title", "category_id", "publish_time", "tags", "views", "likes",
    "dislikes", "comment_count", "thumbnail_link", "comments_disabled",
    "ratings_disabled", "video_error_or_removed", "description",
]


def country_of(file_name: Column | str = "file_name") -> Column:
    """Country code of a snapshot file: the first two characters of its name, case kept."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring(c, 1, 2)


def snapshot_records(raw: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Distinct snapshot records with `country` added.

    `columns` limits the record to what the caller needs (the key is always
    kept), which the Parquet scan honours as its read schema. Copies are
    identical, so a DISTINCT over the projected columns keeps exactly one
    row per record; it runs as a hash aggregation keyed by the whole
    projected row (key included), which spreads evenly however skewed the
    content is. Whole records are long, so without `columns` only those
    that may have copies are shuffled.
    """
    if columns is None:
        records = _distinct_rows(raw)
    else:
        wanted = [c for c in dict.fromkeys(columns) if c not in RECORD_KEY]
        records = raw.select(*RECORD_KEY, *wanted).distinct()
    return records.withColumn("country", country_of("file_name"))


def split_possible_copies(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that are there once, rows that may have copies).

    Repeated keys mark their file's block of lines, as a file that was logged twice repeats whole blocks.
    Marks are hashes from a fixed range, so there are never too many to broadcast. Rows that share a mark
    by chance count as possible copies.
    """
    mark = F.pmod(F.xxhash64("file_name", F.floor(F.col("line_no") / MARKED_LINES)), F.lit(MARKS))
    repeated = F.broadcast(raw.groupBy(*RECORD_KEY).count().where("count > 1").select(mark.alias("_mark")).distinct())
    return raw.join(repeated, mark == F.col("_mark"), "left_anti"), raw.join(repeated, mark == F.col("_mark"), "left_semi")


def _distinct_rows(raw: DataFrame) -> DataFrame:
    """The distinct rows of `raw`, key first. Rows whose key isn't repeated are distinct as they are."""
    single, copies = split_possible_copies(raw.select(*RECORD_KEY, *(c for c in raw.columns if c not in RECORD_KEY)))
    return single.unionByName(copies.distinct())


def country_rows(raw: DataFrame, country: str | None) -> DataFrame:
    """Raw rows of one country.

    For a two-character code, "the name's first two characters equal the
    code" is the same as "the name starts with the code", which Parquet
    evaluates as a pushed prefix filter and uses to skip row groups. Other
    codes keep the exact comparison.
    """
    if country is None:
        return raw.where(F.lit(False))
    if len(country) == 2:
        return raw.where(F.col("file_name").startswith(country))
    return raw.where(country_of("file_name") == F.lit(country))

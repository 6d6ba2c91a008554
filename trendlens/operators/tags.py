"""Tag lists: exploding, cleaning and counting tag occurrences.

Two tag tables exist. The stored one keeps tag text as written (case and
spaces kept) and drops the placeholder 'none'. The normalized one folds case
and outer spaces and, by default, counts the placeholder. Both count every
occurrence: a tag listed twice counts twice, and a video trending on ten days
counts ten times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import normalize_tag, split_tags, valid_tag
from trendlens.functions.text import NO_TAGS

TAG_KEY = ["country", "upload_year", "tag"]
TAG_INPUT = ["publish_time", "tags", "category_id"]


def explode_tags(df: DataFrame, tags: str = "tags", with_position: bool = False) -> DataFrame:
    """One row per piece of the cleaned, pipe-split tag list; null lists give none.

    With `with_position`, adds the 1-based `position` of the piece in the split.
    """
    pieces = split_tags(tags)
    if with_position:
        return df.select("*", F.posexplode(pieces).alias("pos0", "tag")).withColumn(
            "position", (F.col("pos0") + 1).cast("int")
        ).drop("pos0")
    return df.withColumn("tag", F.explode(pieces))


def tag_count_raw(joined: DataFrame) -> DataFrame:
    """Stored tag table: occurrences of each tag as written, placeholder 'none' dropped."""
    return (
        explode_tags(joined.select("country", "upload_year", "tags"))
        .where(valid_tag("tag", drop_none=True))
        .groupBy(*TAG_KEY)
        .agg(F.count(F.lit(1)).alias("num_tags"))
    )


def tag_count_normalized(joined: DataFrame, drop_none: bool = False) -> DataFrame:
    """Occurrences of each lower-cased, space-trimmed tag; 'none' counted unless drop_none."""
    return (
        explode_tags(joined.select("country", "upload_year", "tags"))
        .withColumn("tag", normalize_tag("tag"))
        .where(valid_tag("tag", drop_none=drop_none))
        .groupBy(*TAG_KEY)
        .agg(F.count(F.lit(1)).alias("num_tags"))
    )


def tag_occurrences(records: DataFrame) -> DataFrame:
    """Every kept raw tag piece of every record, with its position in the list."""
    return (
        explode_tags(records.select("file_name", "line_no", "country", "upload_year", "tags"),
                     with_position=True)
        .where(valid_tag("tag", drop_none=True))
        .select("file_name", "line_no", "position", "country", "upload_year", "tag")
    )


def merge_tag_years(tags: DataFrame) -> DataFrame:
    """Sum tag counts over upload years: one row per (country, tag)."""
    return tags.groupBy("country", "tag").agg(F.sum("num_tags").alias("num_tags"))


# Reference SQL over `joined`. Pieces come from string_split on the cleaned
# list; DuckDB's trim would also strip other white space, so outer U+0020
# spaces are removed with a regex instead.
_PIECES_SQL = r"""
pieces AS (
  SELECT country, upload_year,
    unnest(string_split(regexp_replace(translate(tags, '"[]', ''), '[\r\n]+', ' ', 'g'), '|')) AS piece
  FROM joined WHERE tags IS NOT NULL
)
"""

TAG_COUNT_SELECT = f"""
, {_PIECES_SQL}
SELECT country, upload_year, piece AS tag, count(*)::BIGINT AS num_tags
FROM pieces WHERE piece <> '' AND piece <> '{NO_TAGS}' GROUP BY ALL
"""


def tag_count_normalized_select(drop_none: bool) -> str:
    extra = f" AND tag <> '{NO_TAGS}'" if drop_none else ""
    return f"""
, {_PIECES_SQL},
norm AS (SELECT country, upload_year, regexp_replace(lower(piece), '^ +| +$', '', 'g') AS tag FROM pieces)
SELECT country, upload_year, tag, count(*)::BIGINT AS num_tags
FROM norm WHERE tag <> ''{extra} GROUP BY ALL
"""

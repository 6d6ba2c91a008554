"""Per-country category documents.

Each country has one JSON document `<CC>_category_id.json`:
`{kind, etag, items: [{kind, etag, id, snippet: {channelId, title, assignable}}]}`.
Only `items[].id` and `items[].snippet.title` are used. Declaring `id` a
string makes a JSON number 2 read as the text '2'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.sources.snapshots import country_of

CATEGORY_DOC_SCHEMA = "items array<struct<id: string, snippet: struct<title: string>>>"


class CategoryDocumentError(ValueError):
    """A category document is missing or is not valid JSON."""


def flatten_categories(docs: DataFrame, body: str = "body") -> DataFrame:
    """One lookup row (country, category_id, category) per element of `items`.

    Repeated items give repeated rows; a document without items gives none.
    """
    parsed = docs.select(
        country_of("file_name").alias("country"),
        F.from_json(F.col(body), CATEGORY_DOC_SCHEMA).alias("doc"),
    )
    return parsed.select("country", F.explode("doc.items").alias("item")).select(
        "country",
        F.col("item.id").alias("category_id"),
        F.col("item.snippet.title").alias("category"),
    )


def malformed_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """File names of documents whose body is not valid JSON."""
    return docs.where(F.try_parse_json(F.col(body)).isNull()).select("file_name")


def check_documents(docs: DataFrame, body: str = "body") -> None:
    """Raise CategoryDocumentError naming every malformed document.

    The lookup is small and of fixed size (one document per country), so the
    list of bad names is bounded.
    """
    bad = sorted(r.file_name for r in malformed_documents(docs, body).collect())
    if bad:
        raise CategoryDocumentError(f"category document is not valid JSON: {', '.join(bad)}")


def check_coverage(records: DataFrame, docs: DataFrame) -> None:
    """Raise CategoryDocumentError when a country with records has no document.

    Only the distinct country codes travel to the driver.
    """
    have = docs.select(country_of("file_name").alias("country")).distinct()
    missing = (
        records.select("country").distinct().join(have, "country", "left_anti").collect()
    )
    if missing:
        codes = sorted(str(r.country) for r in missing)
        names = ", ".join(f"{c}_category_id.json" for c in codes)
        raise CategoryDocumentError(f"no category document for country: {names}")


def category_json_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read `<CC>_category_id.json` files (a folder or glob) as documents.

    Returns (file_name, body) like the stored table, one row per file, so
    `flatten_categories` and `check_documents` apply unchanged.
    """
    files = spark.read.format("text").option("wholetext", "true").load(path)
    return files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("body"),
    )

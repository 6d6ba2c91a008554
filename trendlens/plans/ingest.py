"""The typed snapshot table, partitioned by country, and the quarantine of unreadable records.

A load appends only records that the table doesn't hold yet. So the table itself says what is loaded: a rerun
adds nothing, a file whose rows come in several loads is taken in full, and a load that stopped half-way is
completed by the next one. All rows of a record are written to one file, so a record is there in full or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.prepare import TYPED_SNAPSHOT_COLUMNS, TYPED_SNAPSHOT_SCHEMA, joined_rows
from trendlens.operators.quality import split_records
from trendlens.sources.categories import check_coverage, check_documents, flatten_categories
from trendlens.sources.snapshots import RECORD_KEY, country_of, snapshot_records

TYPED_INPUT = ["video_id", "title", "category_id", "tags", "trending_date", "publish_time",
               "views", "likes", "comment_count", "arrived_at"]


def typed_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows of all loaded records."""
    return spark.read.schema(TYPED_SNAPSHOT_SCHEMA).parquet(path).select(*TYPED_SNAPSHOT_COLUMNS)


def load_snapshots(raw: DataFrame, docs: DataFrame, path: str) -> None:
    """Append the typed, category-joined rows of the records in `raw` that the table at `path` lacks.

    Fails, naming the file, when a category document is malformed or missing. Of the table, only the keys in
    the partitions of the countries in `raw` are read.
    """
    check_documents(docs)
    spark = raw.sparkSession
    # An empty append creates the table where there is none.
    spark.createDataFrame([], TYPED_SNAPSHOT_SCHEMA).write.mode("append").partitionBy("country").parquet(path)
    countries = raw.select(country_of("file_name").alias("country")).distinct()
    check_coverage(countries, docs)
    loaded = typed_snapshots(spark, path).where(F.col("country").isin([r.country for r in countries.collect()]))
    new = raw.join(loaded.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    joined_rows(new, docs, TYPED_INPUT).select(*TYPED_SNAPSHOT_COLUMNS).write.mode("append").partitionBy("country").parquet(path)


def quarantine(raw: DataFrame, docs: DataFrame, clean_path: str, quarantine_path: str) -> dict[str, int]:
    """Split distinct records into clean ones (written unchanged) and flagged
    ones (written with their `problems`), both partitioned by country.

    Returns the number of rows written to each, counted during the writes.
    """
    clean, flagged = split_records(snapshot_records(raw), flatten_categories(docs))
    counts = {}
    for name, df, path in (("clean", clean, clean_path), ("quarantined", flagged, quarantine_path)):
        seen = Observation(f"rows_{name}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
            .partitionBy("country").parquet(path)
        counts[name] = int(seen.get["rows"])
    return counts

"""Load job: snapshot records and category documents in, five stored tables out.

The five tables are the engagement table (with rate), the engagement
averages, the category counts and both tag tables. They are computed from one
pass over the raw records:

* records are de-duplicated, typed and joined to categories once and kept
  (memory and local disk) for the two aggregations that follow;
* one aggregation per engagement group yields both engagement tables;
* one aggregation per raw tag piece yields both tag tables, since the
  normalized counts are sums of raw-piece counts.

Writes go to a `TableStore`: each run writes its tables into a folder of its
own and becomes visible only when its commit record is written, so readers
see all five new tables or none, and a stopped run leaves the previous tables
in place.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendlens.functions import engagement_ratio, normalize_tag, round_to_int
from trendlens.functions.text import NO_TAGS
from trendlens.operators import metrics, tags
from trendlens.operators.prepare import joined_rows, typed_and_joined
from trendlens.operators.setops import union_by_name
from trendlens.plans.commits import CommitLog, utc_now
from trendlens.plans.session import work_dir
from trendlens.sources.categories import category_json_scan, check_coverage, check_documents
from trendlens.sources.csv_files import country_file_scan
from trendlens.sources.snapshots import country_of

TABLE_NAMES = [
    "engagement_metrics",
    "engagement_averages",
    "category_count",
    "tag_count",
    "tag_count_normalized",
]
# The number column whose sum describes each table.
MEASURES = {
    "engagement_metrics": "video_count",
    "engagement_averages": "video_count",
    "category_count": "num_categories",
    "tag_count": "num_tags",
    "tag_count_normalized": "num_tags",
}
_GROUP_TYPES = "country string, trending_year int, upload_year int, category string, title string, video_count bigint"
# Columns and types that each table must have.
TABLE_SCHEMAS = {
    "engagement_metrics": f"{_GROUP_TYPES}, avg_views bigint, avg_likes bigint, avg_comments bigint, engagement_rate double",
    "engagement_averages": f"{_GROUP_TYPES}, avg_views double, avg_likes double, avg_comments double, "
                           "avg_likes_plus_comments double",
    "category_count": "country string, category string, num_categories bigint",
    "tag_count": "country string, upload_year int, tag string, num_tags bigint",
    "tag_count_normalized": "country string, upload_year int, tag string, num_tags bigint",
}
LOAD_INPUT = sorted(set(metrics.ENGAGEMENT_INPUT) | set(tags.TAG_INPUT))


class TableStore:
    """A folder of named tables with all-or-nothing publication of each run.

    Layout: `<root>/runs/<run_id>/<table>` holds a run's tables;
    `<root>/commits` is an append-only table of (run_id, committed_at) rows.
    The newest committed run is the current one. Spark's commit protocol makes
    each append appear whole or not at all.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: CommitLog | None = None

    def _run_path(self, run_id: str, name: str) -> str:
        return f"{self.root}/runs/{run_id}/{name}"

    @property
    def log(self) -> CommitLog:
        if self._log is None:
            self._log = CommitLog(self.spark, f"{self.root}/commits",
                                  "run_id string, committed_at string, tables array<string>")
        return self._log

    def current_run(self) -> str | None:
        last = self.log.read().orderBy(F.col("committed_at").desc(), F.col("run_id").desc()) \
            .limit(1).collect()
        return last[0].run_id if last else None

    def write_all(self, tables: dict[str, DataFrame]) -> tuple[str, dict[str, int]]:
        """Write every table of a new run, then commit the run.

        Returns the run id and the row count of each table, counted while
        writing (an observed metric), so no table is read again to count it.
        """
        now = utc_now()
        run_id = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        counts = {}
        for name, df in tables.items():
            seen = Observation(f"rows_{name}")
            df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
                .parquet(self._run_path(run_id, name))
            counts[name] = int(seen.get["rows"])
        self.log.append(run_id, now.isoformat(), sorted(tables))
        return run_id, counts

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        run = run_id or self.current_run()
        if run is None:
            raise FileNotFoundError(f"no committed tables in {self.root}")
        return self.spark.read.parquet(self._run_path(run, name))


def build_tables(raw: DataFrame, docs: DataFrame, distinct: bool = False) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """The five stored tables from raw records and category documents.

    `distinct` says that no record is there twice, which saves the shuffle that looks for copies.
    Returns the tables and the intermediate frames it persisted, which the
    caller releases once the tables are written.
    """
    if distinct:
        rows = typed_and_joined(raw.select(country_of("file_name").alias("country"), *LOAD_INPUT), docs)
    else:
        rows = joined_rows(raw, docs, LOAD_INPUT)
    rows.persist(StorageLevel.MEMORY_AND_DISK)

    rate = engagement_ratio("likes", "comment_count", "views")
    groups = rows.groupBy(*metrics.ENGAGEMENT_KEY).agg(
        F.count(F.lit(1)).alias("video_count"),
        F.avg("views").alias("mean_views"),
        F.avg("likes").alias("mean_likes"),
        F.avg("comment_count").alias("mean_comments"),
        F.avg(rate).alias("engagement_rate"),
        F.avg(F.col("likes") + F.col("comment_count")).alias("avg_likes_plus_comments"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    engagement = groups.select(
        *metrics.ENGAGEMENT_KEY, "video_count",
        round_to_int("mean_views").alias("avg_views"),
        round_to_int("mean_likes").alias("avg_likes"),
        round_to_int("mean_comments").alias("avg_comments"),
        "engagement_rate",
    )
    averages = groups.select(
        *metrics.ENGAGEMENT_KEY, "video_count",
        F.col("mean_views").alias("avg_views"), F.col("mean_likes").alias("avg_likes"),
        F.col("mean_comments").alias("avg_comments"), "avg_likes_plus_comments",
    )

    pieces = (
        tags.explode_tags(rows.select("country", "upload_year", "tags"))
        .where(F.col("tag") != "")
        .groupBy("country", "upload_year", "tag")
        .agg(F.count(F.lit(1)).alias("num_tags"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    raw_tags = pieces.where(F.col("tag") != NO_TAGS)
    normalized = (
        pieces.withColumn("tag", normalize_tag("tag"))
        .where(F.col("tag") != "")
        .groupBy("country", "upload_year", "tag")
        .agg(F.sum("num_tags").cast("long").alias("num_tags"))
    )
    built = {
        "engagement_metrics": engagement,
        "engagement_averages": averages,
        "category_count": metrics.category_count(engagement),
        "tag_count": raw_tags,
        "tag_count_normalized": normalized,
    }
    return built, [rows, groups, pieces]


def check_schemas(built: dict[str, DataFrame]) -> None:
    """Raise ValueError naming every table whose columns or types are not those of TABLE_SCHEMAS."""
    wrong = []
    for name, df in built.items():
        found = ", ".join(f"{column} {kind}" for column, kind in df.dtypes)
        if found != TABLE_SCHEMAS[name]:
            wrong.append(f"{name} must have ({TABLE_SCHEMAS[name]}), not ({found})")
    if wrong:
        raise ValueError("; ".join(wrong))


def load_trending_tables(spark: SparkSession, raw: DataFrame, docs: DataFrame,
                         store: TableStore, distinct: bool = False) -> DataFrame:
    """Check the inputs, build the five tables and publish them as one run.

    Fails, naming the file, when a category document is malformed or a
    country with records has none, and when a table would get a wrong schema;
    nothing is written then. `distinct` is as for `build_tables`. Returns
    (table_name, row_count) for the tables written.
    """
    check_documents(docs)
    check_coverage(raw.select(country_of("file_name").alias("country")), docs)
    built, kept = build_tables(raw, docs, distinct)
    try:
        check_schemas(built)
        _, counts = store.write_all(built)
    finally:
        for df in kept:
            df.unpersist()
    return spark.createDataFrame([(name, counts[name]) for name in TABLE_NAMES],
                                 "table_name string, row_count bigint")


def load_raw_folder(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Load a folder of snapshot CSV and category JSON files into the five tables.

    CSV files can't be split and are slow to parse, so their records first go to Parquet under the
    session's checkpoint folder. Each record of a file counts, so no copies are looked for. Returns (table_name, country, row_count, total): the rows written
    per table and country, and the sum of the table's measure over them.
    """
    landed = work_dir(spark, f"raw_records_{uuid.uuid4().hex}")
    country_file_scan(spark, f"{folder}/*.csv", LOAD_INPUT).write.parquet(landed)
    load_trending_tables(spark, spark.read.parquet(landed), category_json_scan(spark, f"{folder}/*.json"), store, distinct=True)
    run = store.current_run()
    return union_by_name([
        store.read(name, run).groupBy("country").agg(F.count("*").alias("row_count"), F.sum(measure).alias("total"))
        .select(F.lit(name).alias("table_name"), "country", "row_count", "total")
        for name, measure in MEASURES.items()])

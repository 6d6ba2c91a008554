"""Structured Streaming over landed snapshot files.

Raw snapshot rows land as Parquet files (one source CSV per file, or several whole files per landed file); the
stream reads new files as they appear.

* `ingest_stream` appends typed, category-joined rows to a table partitioned by country.
* `maintain_table` keeps an aggregate of all records current, for example the engagement table, written with
  the same operators as for stored records.

Spark's checkpoint holds what is read, which records were seen and the groups' aggregates. So a stopped stream
goes on from its last committed batch, and a record counts once however often it is logged. No file is too late.
With a new checkpoint, a stream reads all landed files again and comes to the same tables. For many records, keep
the state on disk: set `spark.sql.streaming.stateStore.providerClass` to Spark's RocksDB provider.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendlens.operators.prepare import with_trending_day
from trendlens.plans.ingest import load_snapshots
from trendlens.plans.load import TableStore
from trendlens.sources.snapshots import RECORD_KEY, country_of


def snapshot_stream(spark: SparkSession, path: str, schema: StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw snapshot rows from Parquet files landing under `path`."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_records(stream: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The distinct records of a stream of raw rows, with `country` and the wanted columns."""
    wanted = dict.fromkeys([*RECORD_KEY, *columns])
    return stream.select(*wanted).dropDuplicates(RECORD_KEY).withColumn("country", country_of("file_name"))


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def ingest_stream(stream: DataFrame, docs: DataFrame, path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Load the new records of every micro-batch of raw rows into the typed table at `path`."""
    return _start(stream.writeStream.foreachBatch(lambda batch, _: load_snapshots(batch, docs, path)), checkpoint, available_now)


def maintain_table(table: DataFrame, name: str, store: TableStore, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Publish an aggregate of a stream under `name` in `store` after every micro-batch.

    `table` is one grouped aggregation of `stream_records`. Each batch updates the groups of its records in the
    stream's state and publishes the whole table, so readers see the state after one batch or another.
    """
    writer = table.writeStream.outputMode("complete").foreachBatch(lambda batch, _: store.write_all({name: batch}))
    return _start(writer, checkpoint, available_now)


# Daily counts with a lateness limit ---------------------------------------------------------

LATE_AFTER_DAYS = 8


def on_time(day: Column, arrived: Column, days: int = LATE_AFTER_DAYS) -> Column:
    """A record is on time when it arrives before midnight UTC starting day + `days`."""
    return arrived < F.date_add(day, days).cast("timestamp_ntz")


def daily_videos(records: DataFrame) -> DataFrame:
    """Records per (country, trending_day, video_id) and whether they came late, the table behind the daily counts."""
    dated = with_trending_day(records).where(F.col("trending_day").isNotNull())
    arrived = F.col("arrived_at").cast("timestamp_ntz")
    return dated.groupBy(
        "country", "trending_day", "video_id",
        (~on_time(F.col("trending_day"), arrived)).alias("late"),
    ).agg(F.count(F.lit(1)).alias("records"), F.max(arrived).alias("last_arrival"))


def daily_view(state: DataFrame) -> DataFrame:
    """Per (country, trending_day) with on-time records: records and distinct videos."""
    return (
        state.where(~F.col("late"))
        .groupBy("country", "trending_day")
        .agg(F.sum("records").cast("long").alias("records"), F.count("video_id").alias("videos"))
    )


def dropped_late(state: DataFrame) -> DataFrame:
    """Number of late records dropped, per (country, trending_day)."""
    return (
        state.where(F.col("late")).groupBy("country", "trending_day")
        .agg(F.sum("records").cast("long").alias("dropped"))
    )


def finalized_days(state: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Days no on-time record can still reach: the stream has seen an arrival at
    or after midnight starting day + `days`."""
    clock = state.agg(F.max("last_arrival").cast("string").alias("clock")).first().clock
    view = daily_view(state)
    if clock is None:
        return view.where(F.lit(False))
    return view.where(F.date_add("trending_day", days).cast("timestamp_ntz") <= F.lit(clock).cast("timestamp_ntz"))

"""The latest of a group's marks at each event: an as-of join in one sorted pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.plans.session import ensure_checkpoint_dir


def latest_before(events: DataFrame, marks: DataFrame, group: str, time: str, order: list[str]) -> DataFrame:
    """Add `latest` to each event: the last mark of its group at or before its time, or null.

    events and marks both have `group` and `time`; of marks with one time, the last by `order` counts. `latest`
    is a struct of the marks' columns. Events and marks are sorted together over all tasks, so a group may span
    many of them. Within a task the last mark is carried along; the one that a task starts with comes from a
    table with a row for each task and group. No event meets more than one mark.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    mark = F.struct(*marks.columns)
    rows = marks.select(F.col(group).alias("_group"), F.col(time).alias("_time"), mark.alias("_mark"), F.lit(None).cast(
        events.select(F.struct(*events.columns)).schema[0].dataType).alias("_event")).unionByName(events.select(
            F.col(group).alias("_group"), F.col(time).alias("_time"), F.struct(*events.columns).alias("_event")), allowMissingColumns=True)
    keys = ["_group", "_time", F.col("_event").isNotNull(), *(F.col(f"_mark.{c}") for c in order)]
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(width, *keys).sortWithinPartitions(*keys).withColumns(
        {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}).checkpoint()

    inside = Window.partitionBy("_part", "_group").orderBy("_place")
    carried = placed.withColumn("_latest", F.last("_mark", ignorenulls=True).over(inside))
    ends = placed.where("_mark is not null").groupBy("_part", "_group").agg(F.max_by("_mark", "_place").alias("_end"))
    parts = placed.select("_part", "_group").distinct().join(ends, ["_part", "_group"], "left")
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", "_group", F.last("_end", ignorenulls=True).over(before).alias("_start"))
    return carried.where("_event is not null").join(starts, ["_part", "_group"], "left").select(
        "_event.*", F.coalesce("_latest", "_start").alias("latest"))

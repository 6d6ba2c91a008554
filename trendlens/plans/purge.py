"""Takedown of removed videos from the stored records and the tables made of them.

The records are a table of the store like the five result tables, and each run publishes all six or none. So a
purge that stops leaves the earlier run in place, and running it again gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.setops import union_by_name
from trendlens.plans.load import LOAD_INPUT, MEASURES, TableStore, build_tables, check_schemas
from trendlens.sources.snapshots import snapshot_records

RECORDS = "snapshot_records"
REMOVED_FLAG = "video_error_or_removed"


def store_with_records(records: DataFrame, docs: DataFrame, store: TableStore) -> str:
    """Publish the records and the five tables made of them as one run, and return it."""
    records = snapshot_records(records, [*LOAD_INPUT, "video_id", REMOVED_FLAG]).drop("country")
    built, kept = build_tables(records, docs)
    try:
        check_schemas(built)
        return store.write_all({RECORDS: records, **built})[0]
    finally:
        for df in kept:
            df.unpersist()


def purge_removed(docs: DataFrame, store: TableStore) -> DataFrame:
    """Delete every record of each video that some record marks as removed, and bring the tables up to date.

    Records without a video id stay. Returns, for each table and country with rows before, the rows before and
    after and the totals of the table's measure; 0 where nothing is left.
    """
    before = store.current_run()
    records = store.read(RECORDS, before)
    removed = records.where(F.col(REMOVED_FLAG) == "True").select("video_id").distinct()
    after = store_with_records(records.join(removed, "video_id", "left_anti"), docs, store)

    def sums(name: str, run: str, when: str) -> DataFrame:
        return store.read(name, run).groupBy("country").agg(F.count(F.lit(1)).alias(f"rows_{when}"), F.sum(MEASURES[name]).alias(f"total_{when}"))

    found = [sums(name, before, "before").join(sums(name, after, "after"), "country", "left").fillna(0, ["rows_after", "total_after"]).select(
        F.lit(name).alias("table_name"), "country", "rows_before", "rows_after", "total_before", "total_after") for name in MEASURES]
    return union_by_name(found)

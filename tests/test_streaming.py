"""Structured Streaming over landed snapshot files: exactly-once loads and maintained tables over stops,
failures, late, split and repeated files. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import fixtures
from trendlens.operators import metrics, tags
from trendlens.operators.prepare import joined_rows, typed_and_joined
from trendlens.plans import ingest
from trendlens.plans.load import TableStore
from trendlens.sources.snapshots import snapshot_records
from trendlens.streaming import snapshots


def _land(raw, path):
    raw.coalesce(1).write.parquet(path)


def _tags(stream, docs):
    return tags.tag_count_raw(typed_and_joined(snapshots.stream_records(stream, tags.TAG_INPUT), docs))


def _rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


class Streams:
    """The typed table and the tag table over one landing folder."""

    def __init__(self, spark, root, schema, docs):
        self.spark, self.root, self.schema, self.docs = spark, root, schema, docs
        self.typed, self.store = f"{root}/typed", TableStore(spark, f"{root}/store")

    def run(self, checkpoints: str = "checkpoints", store: TableStore | None = None):
        stream = snapshots.snapshot_stream(self.spark, f"{self.root}/landing/*", self.schema, 1)
        snapshots.ingest_stream(stream, self.docs, self.typed, f"{self.root}/{checkpoints}/typed").awaitTermination()
        snapshots.maintain_table(_tags(stream, self.docs), "tags", store or self.store, f"{self.root}/{checkpoints}/tags").awaitTermination()

    def check(self, raw):
        """Both tables equal those of all records in `raw`."""
        want = joined_rows(raw, self.docs, metrics.ENGAGEMENT_INPUT + ["tags"])
        assert ingest.typed_snapshots(self.spark, self.typed).count() == want.count()
        assert _rows(self.store.read("tags")) == _rows(tags.tag_count_raw(want))


@pytest.fixture()
def raw(spark):
    return fixtures.raw_records(spark)


@pytest.fixture()
def streams(spark, scratch, raw):
    return Streams(spark, scratch, raw.schema, fixtures.category_docs(spark))


def test_tables_survive_a_restart(scratch, raw, streams):
    us, jp = raw.where("file_name = 'USvideos.csv'"), raw.where("file_name = 'JPvideos.csv'")
    # The JP file comes again under another name, a day later.
    copy = jp.selectExpr("'JPvideos (1).csv' AS file_name", *[c for c in raw.columns if c != "file_name"]) \
        .withColumn("arrived_at", jp["arrived_at"] + dt.timedelta(days=1)).select(*raw.columns)
    _land(us, f"{scratch}/landing/a")
    _land(us, f"{scratch}/landing/b")  # the same file logged twice
    streams.run()
    streams.check(us)
    _land(jp, f"{scratch}/landing/c")
    _land(copy, f"{scratch}/landing/d")
    streams.run()
    streams.check(raw.unionByName(copy))


def test_late_and_split_files_and_a_new_checkpoint_lose_nothing(scratch, raw, streams):
    late = raw.where("file_name = 'JPvideos.csv'").withColumn("arrived_at", raw["arrived_at"] - dt.timedelta(days=40))
    parts = [raw.where("file_name = 'USvideos.csv' AND line_no % 2 = 0"), raw.where("file_name = 'USvideos.csv'"), late]
    for k, part in enumerate(parts):
        _land(part, f"{scratch}/landing/{k}")
        streams.run(f"checkpoints{k // 2}")
    streams.check(raw)


def test_a_failed_batch_is_applied_again(spark, scratch, raw, streams):
    class Failing(TableStore):
        def write_all(self, found):
            super().write_all(found)
            raise OSError("stopped after writing")

    _land(raw.where("line_no <= 2"), f"{scratch}/landing/a")
    streams.run()
    _land(raw, f"{scratch}/landing/b")
    with pytest.raises(Exception, match="stopped after writing"):
        streams.run(store=Failing(spark, f"{scratch}/store"))
    streams.run()
    streams.check(raw)


def test_loads_take_each_record_once(spark, scratch, raw):
    docs, path = fixtures.category_docs(spark), f"{scratch}/typed"
    want = joined_rows(raw, docs, ingest.TYPED_INPUT)
    # As after a stopped load: some records are in the table, others of the same file are not.
    ingest.load_snapshots(raw.where("line_no % 2 = 0"), docs, path)
    for _ in range(2):
        ingest.load_snapshots(raw.unionByName(raw), docs, path)
        found = ingest.typed_snapshots(spark, path)
        assert _rows(found) == _rows(want.select(found.columns))


def test_daily_counts_drop_late_records_and_finalize_days(spark):
    # Day 20.1.1 is seen on time three times with two videos, and once late.
    rows = [
        ("USvideos_a.csv", 1, dt.datetime(2020, 1, 1, 8), "20.1.1", "v1"),
        ("USvideos_a.csv", 2, dt.datetime(2020, 1, 1, 8), "20.1.1", "v2"),
        ("USvideos_b.csv", 1, dt.datetime(2020, 1, 8, 23, 59), "20.1.1", "v1"),
        ("USvideos_c.csv", 1, dt.datetime(2020, 1, 9, 0, 0), "20.1.1", "v3"),
        ("USvideos_d.csv", 1, dt.datetime(2020, 1, 9, 0, 0), "20.5.1", "v4"),
    ]
    raw = spark.createDataFrame(
        rows + rows[:2], "file_name string, line_no long, arrived_at timestamp_ntz, trending_date string, video_id string")
    state = snapshots.daily_videos(snapshot_records(raw))
    assert {(r.country, r.trending_day.isoformat(), r.records, r.videos) for r in snapshots.daily_view(state).collect()} == {
        ("US", "2020-01-01", 3, 2), ("US", "2020-01-05", 1, 1)}
    assert {(r.trending_day.isoformat(), r.dropped) for r in snapshots.dropped_late(state).collect()} == {("2020-01-01", 1)}
    assert {r.trending_day.isoformat() for r in snapshots.finalized_days(state).collect()} == {"2020-01-01"}

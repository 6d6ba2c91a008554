"""Sources and sinks: CSV files with differing headers, category JSON files,
JDBC round trips and the all-or-nothing load job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from trendlens.plans import jobs, load
from trendlens.sources import categories, csv_files
from trendlens.sources.categories import CategoryDocumentError


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_country_files_bind_columns_by_each_header(spark, scratch):
    # Made-up snapshot files: the second has another column order and no publish_time.
    _write(os.path.join(scratch, "USvideos.csv"),
           'trending_date,title,category_id,publish_time,tags,views,likes,comment_count\n'
           '17.14.11,Alpha,10,2017-11-13T17:13:01.000Z,"Funny|""cats""",100,10,10\n'
           '18.03.01,"B, ""two""\nlines",99,2018-01-02T08:00:00Z,cats|cats,200,n/a,4\n')
    _write(os.path.join(scratch, "JPvideos.csv"),
           "title,trending_date,category_id,tags,views,likes,comment_count\n"
           "日本語,18.05.02,24,猫,3000000000,30000000,0\n")
    df = csv_files.country_file_scan(spark, scratch)
    rows = {(r.country, r.line_no): r for r in df.collect()}
    assert rows[("US", 2)].title == 'B, "two"\nlines'
    assert rows[("US", 1)].tags == 'Funny|"cats"'
    assert rows[("JP", 1)].trending_date == "18.05.02"
    assert rows[("JP", 1)].publish_time is None
    assert rows[("JP", 1)].views == "3000000000"
    assert len(rows) == 3


def test_category_json_files(spark, scratch):
    for name, body in fixtures.DOCS:
        _write(os.path.join(scratch, name), body)
    docs = categories.category_json_scan(spark, scratch)
    lookup = {(r.country, r.category_id): r.category
              for r in categories.flatten_categories(docs).collect()}
    assert lookup == {("US", "10"): "Music", ("US", "24"): "Entertainment", ("JP", "10"): "Music"}


def test_malformed_document_is_named(spark):
    # A deliberately broken JSON document, made up for the test.
    docs = fixtures.category_docs(spark, fixtures.DOCS + [("GB_category_id.json", '{"items": [')])
    with pytest.raises(CategoryDocumentError, match="GB_category_id.json"):
        categories.check_documents(docs)


def test_load_fails_without_document_and_writes_nothing(spark, scratch):
    raw = fixtures.raw_records(spark)
    docs = fixtures.category_docs(spark, fixtures.DOCS[:1])
    store = load.TableStore(spark, scratch)
    with pytest.raises(CategoryDocumentError, match="JP_category_id.json"):
        load.load_trending_tables(spark, raw, docs, store)
    assert store.current_run() is None


def test_load_rerun_gives_identical_tables(spark, scratch):
    raw = fixtures.raw_records(spark)
    docs = fixtures.category_docs(spark)
    store = load.TableStore(spark, scratch)
    first = {r.table_name: r.row_count for r in load.load_trending_tables(spark, raw, docs, store).collect()}
    run1 = store.current_run()
    snap = {n: sorted(map(repr, store.read(n).collect())) for n in load.TABLE_NAMES}
    load.load_trending_tables(spark, raw, docs, store)
    assert store.current_run() != run1
    assert {n: sorted(map(repr, store.read(n).collect())) for n in load.TABLE_NAMES} == snap
    assert first == {"engagement_metrics": 5, "engagement_averages": 5, "category_count": 4,
                     "tag_count": 6, "tag_count_normalized": 5}


def test_csv_round_trip_keeps_text(spark, small):
    back = jobs.snapshot_csv_roundtrip(spark, small)
    raw = spark.read.parquet(f"{small}/trending_rows.parquet").dropDuplicates(["file_name", "line_no"])
    tricky = raw.where(F.col("description").contains("\n") | F.col("title").contains('"')).first()
    got = back.where((F.col("file_name") == tricky.file_name)
                     & (F.col("line_no") == str(tricky.line_no))).first()
    assert got.description == (tricky.description or None)
    assert got.title == (tricky.title or None)


def test_inferred_csv_scan_and_whole_number_match(spark, scratch):
    # Made-up people list with messy postal codes.
    _write(os.path.join(scratch, "people.csv"),
           'name,zipcode\n"Ko, Jr.",78727\nA,078727\nB, 78727 \nC,78727-0042\nD,TX 78727\nE,\n')
    df = csv_files.csv_inferred_scan(spark, os.path.join(scratch, "people.csv"))
    assert dict(csv_files.schema_rows(df))["zipcode"] == "string"
    assert df.where(csv_files.whole_number_equals("zipcode", 78727)).count() == 3


def test_header_binding_across_arrow_batches(spark, scratch):
    # Made-up files larger than one Arrow batch, with different column orders.
    for name, header, row in (
        ("USvideos.csv", "title,views,trending_date", "t{i},{i},20.1.1"),
        ("GBvideos.csv", "views,trending_date,title", "{i},20.2.2,g{i}"),
    ):
        lines = [header] + [row.format(i=i) for i in range(1, 251)]
        _write(os.path.join(scratch, name), "\n".join(lines) + "\n")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        df = csv_files.country_file_scan(spark, scratch, ["title", "views", "trending_date"])
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) == 500
    for r in rows:
        assert r.views == str(r.line_no)
        assert r.title == ("t" if r.country == "US" else "g") + r.views
        assert r.trending_date == ("20.1.1" if r.country == "US" else "20.2.2")


def test_quarantine_splits_records_whole(spark, odd, scratch):
    from trendlens.plans import ingest

    raw = spark.read.parquet(f"{odd}/trending_rows.parquet")
    docs = spark.read.parquet(f"{odd}/category_docs.parquet")
    counts = ingest.quarantine(raw, docs, f"{scratch}/clean", f"{scratch}/quarantine")
    flagged = jobs.validate_snapshot_rows(spark, odd).count()
    records = raw.select("file_name", "line_no").distinct().count()
    assert counts == {"clean": records - flagged, "quarantined": flagged}
    back = spark.read.parquet(f"{scratch}/quarantine")
    assert back.where(F.size("problems") == 0).count() == 0


def test_raw_files_end_to_end(spark, scratch):
    from trendlens.operators import metrics, tags
    from trendlens.operators.prepare import joined_rows

    # Made-up snapshot files and category documents, as they would land.
    csv_dir = os.path.join(scratch, "csv")
    os.makedirs(csv_dir)
    _write(os.path.join(csv_dir, "USvideos.csv"),
           "trending_date,title,category_id,publish_time,tags,views,likes,comment_count\n"
           '17.14.11,Alpha,10,2017-11-13T17:13:01.000Z,"Funny|""cats""",100,10,10\n'
           "17.15.11,Alpha,10,2017-11-13T17:13:01.000Z,funny| cats |,1000,15,5\n"
           "18.02.01,Alpha,10,2017-11-13T17:13:01.000Z,[none],0,1,1\n"
           '18.03.01,"B, ""two""\nlines",99,2018-01-02T08:00:00Z,cats|cats,200,n/a,4\n'
           "junk,J-Hope!,24,junk,,50,20,5\n")
    _write(os.path.join(csv_dir, "JPvideos.csv"),
           "title,trending_date,category_id,tags,views,likes,comment_count\n"
           "日本語,18.05.02,24,猫,3000000000,30000000,0\n")
    json_dir = os.path.join(scratch, "json")
    os.makedirs(json_dir)
    for name, body in fixtures.DOCS:
        _write(os.path.join(json_dir, name), body)

    raw = csv_files.country_file_scan(spark, csv_dir)
    docs = categories.category_json_scan(spark, json_dir)
    rows = joined_rows(raw, docs, metrics.ENGAGEMENT_INPUT + ["tags"])
    eng = {(r.country, r.trending_year, r.upload_year, r.category, r.title): r.video_count
           for r in metrics.engagement_metrics(rows).collect()}
    assert eng == {("US", 2017, 2017, "Music", "Alpha"): 2, ("US", 2018, 2017, "Music", "Alpha"): 1,
                   ("US", 2018, 2018, None, 'B, "two"\nlines'): 1,
                   ("US", None, None, "Entertainment", "J-Hope!"): 1,
                   ("JP", 2018, None, None, "日本語"): 1}
    normalized = {(r.country, r.upload_year, r.tag): r.num_tags
                  for r in tags.tag_count_normalized(rows).collect()}
    assert normalized[("US", 2017, "none")] == 1
    assert normalized[("US", 2017, "cats")] == 2


def test_malformed_json_file_is_named(spark, scratch):
    for name, body in fixtures.DOCS:
        _write(os.path.join(scratch, name), body)
    # A truncated document, made up for the test.
    _write(os.path.join(scratch, "KR_category_id.json"), '{"kind": "x", "items": [{"id": "1"')
    docs = categories.category_json_scan(spark, scratch)
    with pytest.raises(CategoryDocumentError, match="KR_category_id.json"):
        categories.check_documents(docs)


def test_run_without_commit_stays_invisible(spark, scratch):
    raw = fixtures.raw_records(spark)
    docs = fixtures.category_docs(spark)
    store = load.TableStore(spark, scratch)
    load.load_trending_tables(spark, raw, docs, store)
    committed = store.current_run()
    # Tables of a run that stopped before its commit record.
    spark.range(3).write.parquet(f"{scratch}/runs/99999999T000000000000-stopped/engagement_metrics")
    assert store.current_run() == committed
    assert store.read("engagement_metrics").count() == 5


def test_csv_times_do_not_depend_on_the_session_zone(spark, scratch):
    from trendlens.sources import csv_files

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2020-03-08 02:30:00' as arrived_at")
        csv_files.write_snapshot_csv(df, f"{scratch}/csv")
        assert spark.read.csv(f"{scratch}/csv", header=True).first().arrived_at == "2020-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_raw_folder_load_sums_up_each_table(spark, scratch):
    # Made-up files as they would land; the second lacks publish_time and orders its columns differently.
    _write(os.path.join(scratch, "USvideos.csv"),
           "trending_date,title,category_id,publish_time,tags,views,likes,comment_count\n"
           '17.14.11,Alpha,10,2017-11-13T17:13:01.000Z,"Funny|""cats""",100,10,10\n'
           '17.14.11,Alpha,10,2017-11-13T17:13:01.000Z,"Funny|""cats""",100,10,10\n'
           '18.03.01,"",99,2018-01-02T08:00:00Z,[none],200,n/a,4\n')
    _write(os.path.join(scratch, "JPvideos.csv"),
           "title,trending_date,category_id,tags,views,likes,comment_count\n日本語,18.05.02,24,猫,3000000000,30000000,0\n")
    for name, body in fixtures.DOCS:
        _write(os.path.join(scratch, name), body)
    store = load.TableStore(spark, os.path.join(scratch, "tables"))
    found = {(r.table_name, r.country): (r.row_count, r.total) for r in load.load_raw_folder(spark, scratch, store).collect()}
    assert found == {
        ("engagement_metrics", "US"): (2, 3), ("engagement_metrics", "JP"): (1, 1),
        ("engagement_averages", "US"): (2, 3), ("engagement_averages", "JP"): (1, 1),
        ("category_count", "US"): (2, 2), ("category_count", "JP"): (1, 1),
        ("tag_count", "US"): (2, 4), ("tag_count", "JP"): (1, 1),
        ("tag_count_normalized", "US"): (3, 5), ("tag_count_normalized", "JP"): (1, 1)}
    assert store.read("engagement_metrics").where("title = ''").isEmpty()


def test_load_refuses_a_wrong_schema(spark):
    built, kept = load.build_tables(fixtures.raw_records(spark), fixtures.category_docs(spark))
    load.check_schemas(built)
    built["tag_count"] = built["tag_count"].withColumn("num_tags", F.col("num_tags").cast("string"))
    with pytest.raises(ValueError, match="tag_count must have"):
        load.check_schemas(built)
    for df in kept:
        df.unpersist()


def test_distinct_records_are_not_searched_for_copies(spark):
    for distinct in (False, True):
        _, kept = load.build_tables(fixtures.raw_records(spark).distinct().localCheckpoint(), fixtures.category_docs(spark), distinct)
        plan = kept[0]._jdf.queryExecution().executedPlan().toString()
        assert ("HashAggregate" in plan) != distinct
        for df in kept:
            df.unpersist()

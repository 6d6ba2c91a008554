"""Write web pages as WARC archives, and merge the archives' indexes into capture histories.

Spark's text writer produces the archives: a record is a row and the record separator is the line
separator. The files are compressed with gzip. Each is sorted by URL key and capture time, so its
index entries form a sorted run. The runs are range-partitioned and a loser tree merges them, which
yields one globally ordered index.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.plans.session import ensure_checkpoint_dir

#: Equal payloads of at least this many bytes are stored once.
MIN_SHARED_BYTES = 1000
#: Records per file; a reader holds one file at a time.
FILE_RECORDS = 500
END = "\r\n\r\n"
RESPONSE, REVISIT = "response", "revisit"
_ID = "urn:page:"
#: About 3,000 years, so that the times of captures without one keep four-digit years for any page_id.
CAPTURE_SECONDS = 100_000_000_000
_INDEX_SCHEMA = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
                 "payload_bytes long, payload_digest string, file string, position long")


def _header(*fields: tuple[str, Column | str]) -> Column:
    """Header lines `name: value`; fields with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n")) for name, value in fields]
    return F.concat_ws("", *lines)


def url_key(url: Column) -> Column:
    """Sort key of a URL: the host's labels in reverse order, then the rest; empty for null."""
    text = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(text, r"(?s)://([^/?#]*)", 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(text, r"(?s)://[^/?#]*(.*)", 1))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a WARC record for every row of `pages` (page_id, url, html) to new files in `folder`.

    The payload is the html in UTF-8; null counts as empty. Of rows with equal payloads of at least
    MIN_SHARED_BYTES the one with the largest page_id is a response, and the others are revisits that
    refer to it. Rows that repeat that page_id are responses too, and so are all smaller payloads. A
    row without page_id is a revisit when a named row has its payload. Where `pages` has no
    captured_at (text, ISO 8601), captures count as one second apart in order of page_id, starting anew after
    CAPTURE_SECONDS ids. Line
    breaks in a URL become spaces, as a header can't hold them.
    """
    seconds = F.expr(f"timestamp_ntz'2000-01-01 00:00:00' + make_dt_interval(0, 0, 0, pmod(coalesce(page_id, 0), {CAPTURE_SECONDS}))")
    time = F.col("captured_at") if "captured_at" in pages.columns else F.concat(F.replace(seconds.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.regexp_replace("url", r"[\r\n]", " ").alias("url"), payload.alias("payload"),
        time.alias("captured_at"), F.octet_length(payload).cast("long").alias("bytes"), F.sha1(payload).alias("digest"))
    shared = rows.where(F.col("bytes") >= MIN_SHARED_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _header(
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("bytes").cast("string"))), F.lit("\r\n"))
    block = F.concat("http", F.when(F.col("revisit"), F.lit("")).otherwise(F.col("payload")))
    head = F.concat(F.lit("WARC/1.1\r\n"), _header(
        ("WARC-Type", F.when(F.col("revisit"), REVISIT).otherwise(RESPONSE)),
        ("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Date", F.col("captured_at")), ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(F.col("revisit"), F.concat(F.lit(f"<{_ID}"), F.col("first").cast("string"), F.lit(">")))),
        ("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length("block").cast("string"))), F.lit("\r\n"))
    (rows.join(shared, "digest", "left").withColumn("revisit", revisit).withColumn("http", http).withColumn("block", block)
     .sortWithinPartitions(url_key(F.col("url")), "captured_at", "page_id")
     .select(F.concat(head, "block").alias("value"))
     .write.option("lineSep", END).option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(folder))


def _fields(header: str) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.split("\r\n")[1:] if ": " in line)


def _number(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix(f"<{_ID}").removesuffix(">")
    return int(digits) if digits else None


def records(content: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """Position, WARC fields, HTTP fields and payload of every record of an uncompressed archive."""
    at = 0
    while at < len(content):
        start = content.index(END.encode(), at) + len(END)
        fields = _fields(content[at:start].decode())
        end = start + int(fields["Content-Length"])
        body = content.index(END.encode(), start) + len(END)
        if content[end : end + len(END)] != END.encode():
            raise ValueError(f"the record at byte {at} does not end where its length says")
        yield at, fields, _fields(content[start:body].decode()), content[body:end]
        at = end + len(END)


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            rows = []
            for at, fields, http, payload in records(gzip.decompress(content.as_py())):
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == RESPONSE and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"the payload at byte {at} of {path} does not match its digest")
                rows.append((fields["WARC-Date"], _number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                             _number(fields.get("WARC-Refers-To")), int(http["Content-Length"]), digest, path.as_py(), at))
            kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            names = ["captured_at", "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "file", "position"]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=names)


def merge_runs(runs: list[list], key) -> Iterator:
    """Merge sorted lists with a loser tree: each item costs one comparison per level.

    Inner nodes hold the run that lost there, and the overall winner is above the root. When its next
    item comes up, only the path from its leaf is played again.
    """
    count = len(runs)
    places = [0] * count
    head = [(0, key(run[0]), k) if run else (1, None, k) for k, run in enumerate(runs)]

    def beats(a: int, b: int) -> bool:
        (over_a, *own), (over_b, *other) = head[a], head[b]
        return over_a < over_b or (over_a == over_b == 0 and own < other)

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while count and not head[best][0]:
        run = runs[best]
        yield run[places[best]]
        places[best] += 1
        head[best] = (0, key(run[places[best]]), best) if places[best] < len(run) else (1, None, best)
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _order(row: dict) -> tuple:
    return row["url_key"], row["captured_at"], row["page_id"] is None, row["page_id"] or 0, row["file"], row["position"]


def _merged_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = [pa.Table.from_batches([batch]) for batch in batches]
    if not tables:
        return
    table = pa.concat_tables(tables)
    runs = [list(own) for _, own in groupby(table.to_pylist(), itemgetter("file"))]
    merged = list(merge_runs(runs, _order))
    for at in range(0, len(merged), 10_000):
        yield pa.RecordBatch.from_pylist(merged[at : at + 10_000], schema=table.schema)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in the archives of `folder`, ordered by URL key, capture time and page.

    `position` is a record's first byte in the uncompressed file. Payloads are checked against their
    digests. The size of a revisit's payload comes from its HTTP header. A range of keys is merged in
    one task, and captures of one URL can be in several ranges.
    """
    ensure_checkpoint_dir(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    entries = files.mapInArrow(_index_batches, _INDEX_SCHEMA.removeprefix("url_key string, "))
    entries = entries.select(url_key(F.col("url")).alias("url_key"), "*").checkpoint()
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        entries.repartitionByRange(width, "url_key", "captured_at", F.col("page_id").isNull(), "page_id")
        .sortWithinPartitions("file", "position").mapInArrow(_merged_batches, _INDEX_SCHEMA)
    )

"""Allow or block URLs by host and path rules, in one sorted sweep over both.

A host's labels in reverse order, each followed by a separator, form its key. A host and all of its
subdomains then are one interval of keys, and such intervals nest. URLs and rules are sorted by key.
The sweep keeps the rules whose interval is open on a stack and tests the URL's path against them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.plans.session import ensure_checkpoint_dir

DEFAULT_VERDICT = "allow"
ALLOW, BLOCK = "allow", "block"
SEPARATOR = "\x01"
_LAST = "\x02"
_URL = r"(?s)://([^/?#]*)([^?#]*)"


def _folded(host: Column) -> Column:
    """The host with A-Z in lower case."""
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), SEPARATOR), F.lit(SEPARATOR))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verdicts of URLs; rows come in order of part and key, with a key's rules before its URLs.

    An open rule host keeps its rules by path, so a URL costs one look-up per open host and length
    of path, however many rules a host has.
    """
    part, stack = None, []
    for batch in batches:
        out: dict[str, list] = {c: [] for c in ("page_id", "host", "path", "rule", "verdict")}
        for row in batch.to_pylist():
            if row["part"] != part:
                part, stack = row["part"], []
            while stack and not row["key"].startswith(stack[-1][0]):
                stack.pop()
            if row["rule_verdict"] is not None:
                if not stack or stack[-1][0] != row["key"]:
                    stack.append((row["key"], row["host"], {}, set()))
                paths, lengths = stack[-1][2:]
                if paths.get(row["path"]) != BLOCK:
                    paths[row["path"]] = row["rule_verdict"]
                lengths.add(len(row["path"]))
                continue
            best = None
            for _, host, paths, lengths in stack:
                for length in lengths:
                    path = row["path"][:length]
                    if len(path) == length and path in paths and (best is None or len(host) + length > best[0]):
                        best = (len(host) + length, host + path, paths[path])
            for name in ("page_id", "host", "path"):
                out[name].append(row[name])
            out["rule"].append(best and best[1])
            out["verdict"].append(best[2] if best else DEFAULT_VERDICT)
        kinds = {"page_id": pa.int64()}
        yield pa.RecordBatch.from_arrays([pa.array(v, kinds.get(k, pa.string())) for k, v in out.items()], names=list(out))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of `pages` (page_id, url).

    `rules` has host, path and verdict (allow or block). A rule fits its host and all subdomains when
    the URL's path starts with the rule's. The longest rule wins. Of equal rules a block wins. Without
    a rule the URL is allowed. The host is what follows the first `://`, with A-Z in lower case, and
    the path ends before a query or fragment. A URL that is null or has no `://` has neither.
    Incomplete rules are ignored.

    URLs are range-partitioned, so a popular host spreads over many tasks. A rule goes only to the
    partitions that its interval meets.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    url = F.coalesce("url", F.lit(""))
    urls = pages.select(
        F.col("page_id").cast("long"), _folded(F.regexp_extract(url, _URL, 1)).alias("host"), F.regexp_extract(url, _URL, 2).alias("path"))
    width = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = urls.withColumn("key", _key(F.col("host"))).repartitionByRange(width, "key", "path", "page_id").withColumn(
        "part", F.spark_partition_id()).checkpoint()
    # One row per partition reaches the driver.
    spans = sorted(tuple(r) for r in urls.groupBy("part").agg(F.min("key"), F.max("key")).select("min(key)", "max(key)", "part").collect())
    lows, highs, parts = [s[0] for s in spans], [s[1] for s in spans], [s[2] for s in spans]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row | {"part": part} for row in batch.to_pylist()
                    for part in parts[bisect_left(highs, row["key"]) : bisect_right(lows, row["key"][:-1] + _LAST)]]
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema.append(pa.field("part", pa.int32())))

    named = rules.where("host is not null and path is not null and verdict is not null").select(
        _folded(F.col("host")).alias("host"), "path", F.col("verdict").alias("rule_verdict"))
    named = named.withColumn("key", _key(F.col("host"))).mapInArrow(
        spread, "host string, path string, rule_verdict string, key string, part int")
    return (
        urls.unionByName(named, allowMissingColumns=True).repartition(width, "part")
        .sortWithinPartitions("part", "key", F.col("rule_verdict").isNull())
        .mapInArrow(_sweep, "page_id long, host string, path string, rule string, verdict string")
    )

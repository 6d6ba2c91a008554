"""Exact duplicates: cuckoo-filter indexes of text digests, merged per digest range.

Each task runs its rows through an index of bounded size, so a text copied millions of times leaves
it as a few entries. The entries are shuffled by digest, and an index per partition merges them.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.plans.session import ensure_checkpoint_dir

#: Live digests a task holds before it passes some on; bounds memory before the shuffle.
LIVE_DIGESTS = 100_000
#: Digests passed on and deleted at a time when the index is full.
RELEASED = 10_000
#: Moves tried to make room for a digest before the index grows.
MAX_MOVES = 200
SLOTS = 4

_ENTRY_SCHEMA = "digest binary, unnamed boolean, doc_id long, row long, copies long"


class CuckooIndex:
    """A cuckoo filter of live digests whose slots also hold the whole digest and a value.

    A 16-bit fingerprint finds candidate slots in a digest's two buckets; the stored digest then
    confirms or refutes the hit. Digests can be deleted. When no room is found after MAX_MOVES
    moves, the index doubles and takes its stored digests in again.
    """

    def __init__(self, buckets: int = 1024) -> None:
        self._clear(buckets)
        self._hand = 0

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints = array("H", bytes(2 * SLOTS * buckets))
        self.entries: list = [None] * (SLOTS * buckets)
        self.live = 0

    def _place(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[:2], "little") or 1, int.from_bytes(digest[2:8], "little") & self.mask

    def _other(self, print_: int, bucket: int) -> int:
        return bucket ^ (print_ * 0x5BD1E995 & self.mask)

    def _find(self, digest: bytes) -> int:
        print_, bucket = self._place(digest)
        for at in (bucket, self._other(print_, bucket)):
            for slot in range(SLOTS * at, SLOTS * at + SLOTS):
                if self.prints[slot] == print_ and self.entries[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes):
        """The value stored with a live digest, else None."""
        slot = self._find(digest)
        return self.entries[slot][1] if slot >= 0 else None

    def insert(self, digest: bytes, value) -> None:
        """Add a digest that isn't live."""
        entry = (digest, value)
        print_, bucket = self._place(digest)
        for move in range(MAX_MOVES):
            for at in (bucket, self._other(print_, bucket)):
                for slot in range(SLOTS * at, SLOTS * at + SLOTS):
                    if not self.prints[slot]:
                        self.prints[slot], self.entries[slot] = print_, entry
                        self.live += 1
                        return
            slot = SLOTS * bucket + move % SLOTS
            self.prints[slot], print_ = print_, self.prints[slot]
            self.entries[slot], entry = entry, self.entries[slot]
            bucket = self._other(print_, bucket)
        stored = [e for e in self.entries if e is not None]
        self._clear(2 * (self.mask + 1))
        for key, kept in [*stored, entry]:
            self.insert(key, kept)

    def delete(self, digest: bytes) -> bool:
        """Remove a live digest; False if it isn't there."""
        slot = self._find(digest)
        if slot < 0:
            return False
        self.prints[slot], self.entries[slot] = 0, None
        self.live -= 1
        return True

    def release(self, count: int) -> Iterator[tuple]:
        """Delete and yield up to `count` entries, going round the table."""
        for _ in range(len(self.entries)):
            if count == 0:
                return
            self._hand = (self._hand + 1) % len(self.entries)
            if (entry := self.entries[self._hand]) is not None:
                self.delete(entry[0])
                count -= 1
                yield entry


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    digests, values = [e[0] for e in entries], [e[1] for e in entries]
    kinds = (pa.bool_(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(digests, pa.binary()), *(pa.array([v[k] for v in values], t) for k, t in enumerate(kinds))],
        names=["digest", "unnamed", "doc_id", "row", "copies"])


def _merged(batches: Iterator[pa.RecordBatch], most: float) -> Iterator[pa.RecordBatch]:
    """One entry per live digest: its first row and the number of copies."""
    index = CuckooIndex()
    for batch in batches:
        for digest, *value in zip(*(batch[c].to_pylist() for c in batch.schema.names), strict=True):
            known = index.get(digest)
            if known is None:
                if index.live >= most:
                    yield _batch(list(index.release(RELEASED)))
                index.insert(digest, value)
            else:
                copies = known[3] + value[3]
                if (value[0], value[1] or 0, value[2]) < (known[0], known[1] or 0, known[2]):
                    known[:3] = value[:3]
                known[3] = copies
    while index.live:
        yield _batch(list(index.release(RELEASED)))


def _within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merged(batches, LIVE_DIGESTS)


def _across_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merged(batches, float("inf"))


def text_digest(text: Column) -> Column:
    """SHA-256 of a text after each run of white space became one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) of every row of `docs` (doc_id, text).

    Rows are copies when their texts are equal up to the kind and length of white space; null counts
    as empty. The smallest doc_id stays. Of rows that repeat it one stays, and a row without doc_id
    stays only when no copy has one. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        text_digest(F.col("text")).alias("digest"), F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    entries = rows.withColumn("copies", F.lit(1).cast("long")).mapInArrow(_within_task, _ENTRY_SCHEMA)
    groups = entries.repartition("digest").mapInArrow(_across_tasks, _ENTRY_SCHEMA).select(
        "digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("copies").alias("group_size"))
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")

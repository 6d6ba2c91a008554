"""Hashed n-gram counts of labelled texts, summed over a whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.text_bytes import text_slices


def label_counts(docs: DataFrame, size: int, buckets: int) -> tuple[list[str], np.ndarray]:
    """Labels in order, and how often each label's texts have an n-gram of each hash bucket.

    `docs` has text and label; rows without label are left out. N-grams are `size` bytes long, with
    A-Z lower-cased. Tasks count all of their rows first, so the shuffle holds at most one row per
    task, label and bucket. The driver gets labels x buckets sums, whatever the corpus size.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch["label"].to_pylist()
            for texts in text_slices(batch["text"], fold_case=True):
                grams, firsts = texts.byte_ngrams(size, buckets)
                own = labels[texts.first : texts.first + len(texts)]
                names = sorted(set(own))
                codes = np.repeat(np.searchsorted(names, own), np.diff(firsts))
                found = np.bincount(codes * buckets + grams, minlength=len(names) * buckets).reshape(-1, buckets)
                for name, counts in zip(names, found, strict=True):
                    sums[name] = sums.get(name, 0) + counts
        for name, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())],
                names=["label", "bucket", "n"])

    rows = docs.where("label is not null").select("text", "label").mapInArrow(counted, "label string, bucket int, n long")
    table = rows.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(table["label"].to_pylist()))
    out = np.zeros((len(names), buckets), np.int64)
    if names:
        out[np.searchsorted(names, table["label"].to_pylist()), table["bucket"].to_numpy()] = table["n"].to_numpy()
    return names, out

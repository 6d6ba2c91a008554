"""Near-duplicate documents: SetSketch registers find likely pairs, full shingle sets confirm them.

A document is the set of its distinct five-word shingles. Two documents are linked when they share
at least three quarters of all their shingles. Groups are the connected components of the links.

1. One pass computes each set's digest and its SetSketch: `REGISTERS` minima of exponentially
   distributed hashes, each truncated to the exponent of a fixed base. Sketches of parts merge by
   maximum.
2. Equal sets become one class. Runs of `BAND` registers are bucket keys; a pair at the similarity
   limit shares a bucket with a probability above 0.9999.
3. Every class in a bucket is paired with the bucket's first class. The joint likelihood of two
   sketches estimates their similarity; clearly different pairs end there. The others are compared
   on their full sets.
4. Members of one bucket that are still in different groups were not compared with each other yet.
   Their full sets are compared inside the bucket, so a link between two members that both differ
   from the first class isn't lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.components import component_ids
from trendlens.llm.text_bytes import mix, text_slices, window_hashes
from trendlens.plans.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
#: Links need PERCENT * |union| <= 100 * |intersection|.
PERCENT = 75
REGISTERS = 200
BAND = 5
#: The base whose exponents the registers hold, and the rate of the exponential hashes.
BASE = 1.001
RATE = 20.0
#: Pairs whose estimated similarity is this far below the limit are not compared in full:
#: six standard errors of the estimate.
MARGIN = 0.18

_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, registers binary, bands array<long>"


def _sets(texts) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in order; a text of fewer words is one shingle."""
    words, bounds = texts.word_hashes, texts.word_bounds
    shingles = window_hashes(words, SHINGLE_WORDS)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= SHINGLE_WORDS:
            yield np.unique(shingles[start : end - SHINGLE_WORDS + 1])
        elif end > start:
            yield window_hashes(words[start:end], int(end - start))
        else:
            yield np.zeros(0, np.uint64)


def _registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of a non-empty set."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 256):
        np.minimum(least, (shingles[at : at + 256, None] * _FACTORS).min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "digest", "registers", "bands"]
    for batch in batches:
        for texts in text_slices(batch["text"], fold_case=True):
            sizes, digests, registers, bands = [], [], [], []
            for shingles in _sets(texts):
                sizes.append(len(shingles))
                sums = np.array([shingles.sum(), mix(shingles).sum()], np.uint64) if len(shingles) else np.zeros(2, np.uint64)
                digests.append(sums.tobytes())
                if len(shingles):
                    sketch = _registers(shingles)
                    registers.append(sketch.tobytes())
                    keys = window_hashes(sketch.astype(np.uint64), BAND)[::BAND]
                    bands.append(mix(keys + np.arange(len(keys), dtype=np.uint64)).view(np.int64))
                else:
                    registers.append(None)
                    bands.append([])
            ids = batch["doc_id"].slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(registers, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=names)


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, registers, bands) of every document.

    `digest` identifies the whole set; `bands` holds one bucket key per band. A text without words
    has no registers and no bands.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sketch_batches, _SKETCH_SCHEMA)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, from rows of registers and the set sizes.

    With u and v the sets' shares of both sizes, a register is larger in the first sketch with
    probability p(u - v*J), in the second with p(v - u*J), else equal, where
    p(x) = -log_b(1 - x*(b - 1)/b). The log-likelihood is concave in J; ternary search finds its top.
    """
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - more - less
    u = size_a / (size_a + size_b)
    v = 1 - u

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        first, second = chance(np.maximum(u - v * j, 1e-12)), chance(np.maximum(v - u * j, 1e-12))
        return more * np.log(first) + less * np.log(second) + equal * np.log(np.maximum(1 - first - second, 1e-12))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        third = (high - low) / 3
        left_better = likelihood(low + third) > likelihood(high - third)
        low, high = np.where(left_better, low, low + third), np.where(left_better, high - third, high)
    return (low + high) / 2


def _likely_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
        sizes = [batch[c].to_numpy().astype(float) for c in ("na", "nb")]
        likely = estimated_similarity(a, b, *sizes) >= PERCENT / 100 - MARGIN
        yield batch.select(["a", "b"]).filter(pa.array(likely))


def _confirmed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for left, right in zip(text_slices(batch["ta"], True), _aligned(batch), strict=True):
            for one, two in zip(_sets(left), right, strict=True):
                shared = len(np.intersect1d(one, two, assume_unique=True))
                kept.append(100 * shared >= PERCENT * (len(one) + len(two) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _aligned(batch: pa.RecordBatch) -> Iterator[Iterator[np.ndarray]]:
    """The second texts' sets in runs as long as the slices of the first texts."""
    sets = (s for texts in text_slices(batch["tb"], True) for s in _sets(texts))
    for texts in text_slices(batch["ta"], True):
        yield (next(sets) for _ in range(len(texts)))


def _confirm(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Of distinct pairs (a, b) of classes, those that are linked by their full sets."""
    sketch = classes.select("id", "n_shingles", "registers")
    likely = (
        pairs.join(sketch.toDF("a", "na", "ra"), "a").join(sketch.toDF("b", "nb", "rb"), "b")
        .where(100 * F.least("na", "nb") >= PERCENT * F.greatest("na", "nb"))
        .select("a", "b", "na", "nb", "ra", "rb").mapInArrow(_likely_batches, "a long, b long").checkpoint()
    )
    named = likely.select(F.col("a").alias("id")).unionByName(likely.select(F.col("b").alias("id"))).distinct()
    texts = docs.join(named, docs["doc_id"] == named["id"]).select("id", "text")
    return (
        likely.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b")
        .select("a", "b", "ta", "tb").mapInArrow(_confirmed_batches, "a long, b long").checkpoint()
    )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch["text"], fold_case=True):
            sets = pa.array([s.view(np.int64) for s in _sets(texts)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["id"].slice(texts.first, len(texts)), sets], names=["id", "shingles"])


def _links_within(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between classes that share a bucket but not a component.

    `members` has band, id and component. The full sets are compared inside the join, so only true
    links leave it, however many classes a bucket holds.
    """
    ids = members.select("id").distinct()
    sets = docs.join(ids, docs["doc_id"] == ids["id"]).select("id", "text").mapInArrow(
        _set_batches, "id long, shingles array<long>")
    full = members.join(sets, "id").select("band", "id", "component", "shingles")
    a, b = full.toDF("band", "a", "ca", "sa"), full.toDF("band", "b", "cb", "sb")
    sizes, shared = (F.size("sa"), F.size("sb")), F.size(F.array_intersect("sa", "sb"))
    linked = (
        (F.col("a") > F.col("b")) & (F.col("ca") != F.col("cb"))
        & (100 * F.least(*sizes) >= PERCENT * F.greatest(*sizes))
        & (100 * shared >= PERCENT * (sizes[0] + sizes[1] - shared))
    )
    return a.join(b, (a["band"] == b["band"]) & linked).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of `docs` (doc_id, text).

    `component_id` is the smallest doc_id of the row's group and `kept` marks the row that has it.
    Letters A-Z count as lower case. A text of fewer than five words is one shingle. Texts that are
    null or have no word form groups of their own and are kept. Rows that repeat a doc_id get the
    same group when their texts do. A row without doc_id belongs to the group of rows with the same
    shingles and is kept only when there is none; it isn't compared with texts that are merely similar.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = sketches(docs).checkpoint()
    filled = rows.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("n_shingles", "digest").agg(
        F.min(F.struct("doc_id", "registers", "bands")).alias("first")).select(
        F.col("first.doc_id").alias("id"), "n_shingles", "digest", "first.registers", "first.bands").checkpoint()
    members = classes.select("id", F.explode("bands").alias("band"))
    firsts = members.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    buckets = members.join(firsts.drop("n"), "band").checkpoint()
    links = _confirm(buckets.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct(),
                     classes, docs)
    groups = component_ids(links)

    placed = buckets.join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    groups = component_ids(links.unionByName(_links_within(placed.join(split.select("band"), "band").checkpoint(), docs)))

    by_class = classes.join(groups, "id", "left").select(
        "n_shingles", "digest", F.coalesce("component", "id").alias("component"))
    return (
        rows.select("doc_id", "n_shingles", "digest").join(by_class, ["n_shingles", "digest"], "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )

"""Whitening of vectors of whole numbers: uncorrelated components of variance 1.

Equal vectors are grouped first. Every sum, mean and covariance then runs over the distinct vectors with
their numbers of copies as weights. Only distinct vectors are whitened; the results are joined back to the
rows. Sums of whole numbers are exact. Vectors are centred before they are multiplied, with the
mean split into a whole number and a rest below 1, so large common offsets cost no precision.

Rows whose vector is null or has a null entry are left out, also those with fewer entries than the longest
vector. Directions in which the vectors don't vary can't be whitened and give no component; so a single
distinct vector gives no rows, like an empty table. Rows that share a vec_id each get their own components.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.frequent_keys import join_facts
from trendlens.plans.session import work_dir

COMPONENTS = 32
#: A component needs this part of the largest variance; less is rounding.
LEAST_VARIANCE = 1e-12
LARGEST = 2**63 - 1


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centre(column: str, vectors: DataFrame, total: int) -> tuple[Callable[[np.ndarray], np.ndarray], list]:
    """A function that subtracts the weighted mean of a column of vectors, and the column's exact sums."""
    entries = vectors.select("n_rows", F.posexplode(column).alias("at", "entry"))
    sums = [row.total for row in entries.groupBy("at").agg(F.sum(F.col("entry") * F.col("n_rows")).alias("total")).orderBy("at").collect()]
    whole = [s // total for s in sums]
    rest = np.array([(s - w * total) / total for s, w in zip(sums, whole)])
    return lambda values: (values - np.array(whole)) - rest, sums


def _covariance(column: str, vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], width: int, total: int) -> np.ndarray:
    """Weighted covariance of a column of vectors. Each task multiplies its own vectors and returns one matrix."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((width, width))
        for batch in batches:
            values = centred(_matrix(batch.column(0)))
            product += (values * batch.column(1).to_numpy()[:, None]).T @ values
        yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array(list(product))], ["at", "line"])

    lines = vectors.select(column, "n_rows").mapInArrow(products, "at long, line array<double>")
    sums = [F.sum(F.col("line")[k]).alias(f"c{k}") for k in range(width)]
    return np.array([tuple(row)[1:] for row in lines.groupBy("at").agg(*sums).orderBy("at").collect()]) / total


def _deviations(values: np.ndarray, sums: list[int], total: int) -> list[int | None]:
    """Sum of (total * x - sum) ** 2 over each vector x, exactly; null beyond a long."""
    whole = [s // total for s in sums]
    near, rest = values - np.array(whole), np.array([s - w * total for s, w in zip(sums, whole)])
    furthest = total * (float(np.abs(near).max(initial=0)) + 1)
    exact = np.int64 if furthest**2 * len(sums) < LARGEST else object
    found = ((near.astype(exact) * total - rest.astype(exact)) ** 2).sum(axis=1)
    return [int(d) if d <= LARGEST else None for d in found]


def _distinct_vectors(rows: DataFrame) -> DataFrame:
    """The distinct vectors with their numbers of rows, written to the shared folder."""
    path = work_dir(rows.sparkSession, f"vectors-{uuid4().hex}")
    rows.groupBy("vector").agg(F.count(F.lit(1)).alias("n_rows")).write.parquet(path)
    vectors = rows.sparkSession.read.parquet(path)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    return vectors.where(F.size("vector") == width)


def _key(vector: Column) -> Column:
    """128 bits that stand for a vector in joins."""
    return F.unhex(F.md5(vector.cast("string").cast("binary")))


def whiten(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten the vectors in `embedding`, an array of longs, over all rows of `table`.

    Returns a row for each remaining row and component, numbered from 1 by falling variance: vec_id; n, the
    number of remaining rows; deviation, the sum over dimensions of (n * x - S) ** 2 with the sums S of all
    rows; whitened, the centred vector's projection over its standard deviation; explained, the component's
    share of all variance; identity_error, the largest entry of the whitened vectors' covariance less the identity.
    """
    full = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull())
    rows = table.where(full).select("vec_id", F.col("embedding").alias("vector"))
    vectors = _distinct_vectors(rows)
    total = vectors.agg(F.sum("n_rows")).first()[0]
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not total:
        return table.sparkSession.createDataFrame([], schema)

    centred, sums = _centre("vector", vectors, total)
    variances, directions = np.linalg.eigh(_covariance("vector", vectors, centred, len(sums), total))
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > LEAST_VARIANCE * variances.max()]
    if not len(order):
        return table.sparkSession.createDataFrame([], schema)
    scaled = directions[:, order] / np.sqrt(variances[order])

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(0))
            columns = [batch.column(1), batch.column(2), pa.array(_deviations(values, sums, total), pa.int64()), pa.array(list(centred(values) @ scaled))]
            yield pa.RecordBatch.from_arrays(columns, ["n_rows", "key", "deviation", "whitened"])

    facts = vectors.select("vector", "n_rows", _key(F.col("vector")).alias("key")).mapInArrow(
        whitened, "n_rows long, key binary, deviation long, whitened array<double>")
    again, _ = _centre("whitened", facts, total)
    error = np.abs(_covariance("whitened", facts, again, len(order), total) - np.eye(len(order))).max()
    shares = F.array(*(F.lit(float(v / variances.sum())) for v in variances[order]))
    keyed = rows.select("vec_id", _key(F.col("vector")).alias("key"))
    return join_facts(keyed, facts, "key", total).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(total).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))

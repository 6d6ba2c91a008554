"""Physical layout helpers and SQL access to built tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame, partitions: int, shuffle: bool = True,
                level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Set the partition count, persist and force the cache; rows are unchanged.

    With `shuffle`, rows are hash-redistributed into `partitions`; without,
    neighbouring partitions are merged (only ever fewer). The caller
    unpersists the result when done.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    laid = df.repartition(partitions) if shuffle else df.coalesce(partitions)
    laid = laid.persist(level)
    laid.count()
    return laid


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Expose built tables to Spark SQL under their names (session-scoped views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)

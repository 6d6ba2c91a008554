"""Access to the stored input tables (one Parquet dataset per table in a folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRENDING_ROWS = "trending_rows"
CATEGORY_DOCS = "category_docs"
COUNTRIES = "countries"
SEARCH_REQUESTS = "search_requests"
RESIDENTS = "residents"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))

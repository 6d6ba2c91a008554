"""From raw documents to packed training sequences.

Every stage takes (spark, docs, folder) and returns a DataFrame. All stages but the last return the
columns of documents. `run` writes each stage's result as Parquet to the shared folder that
spark.checkpoint.dir names, and the next stage reads it back, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import jobs, packing
from trendlens.llm.exact_duplicates import exact_duplicates, text_digest
from trendlens.llm.near_duplicates import near_duplicate_groups
from trendlens.llm.quality_rules import good_documents
from trendlens.llm.source_mix import mixed_documents
from trendlens.plans.session import work_dir
from trendlens.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return good_documents(docs, jobs.quality_ratios(spark, docs, folder))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts up to white space."""
    stays = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_stays"))
    keyed = docs.withColumn("_digest", text_digest(F.col("text")))
    same = keyed["doc_id"].eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_stays"))
    return keyed.join(stays, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    goes = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(goes, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The weighted mix of all sources, as documents."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the tokenized documents with their token ids, and their places in training sequences."""
    return packing.pack(packing.token_pieces(docs, jobs.ranks_file()))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder` and return the last one's result."""
    home = work_dir(spark, f"corpus-{uuid4().hex}")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{home}/{name}")
        docs = spark.read.parquet(f"{home}/{name}")
    return docs

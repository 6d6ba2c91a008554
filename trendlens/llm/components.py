"""Connected components of a link table, with every round written to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.plans.session import ensure_checkpoint_dir


def component_ids(links: DataFrame) -> DataFrame:
    """(id, component): for every id in `links` (columns a, b) the smallest id it is connected to.

    Each round gives an id the smallest label among its neighbours and then its label's own label,
    so long chains shorten fast. A hub's links are reduced before they are shuffled. Only the
    number of changed labels reaches the driver. Without links the result is empty.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select("a", "b")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("id"), F.least("a", "near").alias("label")).checkpoint()
    changed = 1
    while changed:
        offers = both.join(labels.toDF("b", "offer"), "b").groupBy(F.col("a").alias("id")).agg(F.min("offer").alias("offer"))
        stepped = labels.withColumnRenamed("label", "old").join(offers, "id").withColumn("label", F.least("old", "offer"))
        labels = stepped.join(labels.toDF("label", "jump"), "label").select(
            "id", F.least("label", "jump").alias("label"), (F.least("label", "jump") < F.col("old")).alias("moved")).checkpoint()
        changed = labels.where("moved").count()
        labels = labels.drop("moved")
    return labels.withColumnRenamed("label", "component")

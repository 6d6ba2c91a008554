"""Connected components of the video-title graph.

Title-keyed tables merge every video that shares a title, directly or through
a chain of titles. The graph has a node per video id and per usable title and
an edge for each (video, title) pair seen in a record; its connected
components show which videos end up merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import BLANK
from trendlens.plans.session import ensure_checkpoint_dir


def video_title_edges(records: DataFrame) -> DataFrame:
    """Distinct (video_id, title) pairs with a non-null video and a usable title."""
    return (
        records.where(F.col("video_id").isNotNull() & F.col("title").isNotNull()
                      & ~F.col("title").rlike(BLANK))
        .select("video_id", "title").distinct()
    )


def component_labels(videos: DataFrame, edges: DataFrame) -> DataFrame:
    """(video_id, component): the smallest video id connected to each video.

    Labels spread through the bipartite graph by repeated min-aggregation
    (video -> title -> video), each round followed by one pointer jump
    (a video takes its label's label), which shortens long chains. Every
    round is checkpointed to cut the lineage, and the loop ends when no label
    changes; only that count reaches the driver.
    """
    ensure_checkpoint_dir(videos.sparkSession)
    labels = videos.select("video_id", F.col("video_id").alias("label")).checkpoint()
    while True:
        by_title = edges.join(labels, "video_id").groupBy("title").agg(F.min("label").alias("tl"))
        offered = edges.join(by_title, "title").groupBy("video_id").agg(F.min("tl").alias("offer"))
        stepped = labels.join(offered, "video_id", "left").select(
            "video_id", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        hop = stepped.select(F.col("video_id").alias("_via"), F.col("label").alias("_hop"))
        jumped = stepped.join(hop, stepped["label"] == hop["_via"], "left").select(
            "video_id", F.least("label", F.coalesce("_hop", "label")).alias("label")
        ).checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old"), "video_id")
            .where(F.col("label") < F.col("_old")).count()
        )
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def video_components(records: DataFrame) -> DataFrame:
    """Per non-null video id: its component (smallest video id in it) and the
    numbers of video ids and of titles in that component."""
    videos = records.where(F.col("video_id").isNotNull()).select("video_id").distinct()
    edges = video_title_edges(records)
    comp = component_labels(videos, edges)
    titles = edges.join(comp, "video_id").select("component", "title").distinct()
    members = comp.select("component", F.lit(1).alias("videos"), F.lit(0).alias("titles")).unionByName(
        titles.select("component", F.lit(0).alias("videos"), F.lit(1).alias("titles")))
    sizes = members.groupBy("component").agg(F.sum("videos").alias("videos"), F.sum("titles").alias("titles"))
    return comp.join(sizes, "component").select("video_id", "component", "videos", "titles")

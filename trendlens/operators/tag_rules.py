"""Rules that predict a tag of a video from its other tags."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A set of tags is frequent from this share and this number of videos on.
LEAST_SHARE = 0.01
LEAST_VIDEOS = 10
LEAST_CONFIDENCE = 0.5


def tag_rules(tags: DataFrame) -> DataFrame:
    """Rules from one or more tags to another one, mined from distinct (video_id, tag) rows.

    Returns antecedent (its tags joined by '|', in code point order), consequent, the number of videos with all
    of them, support, confidence and lift. Only tags that are frequent themselves can be in a rule, and there
    are at most 100 times as many as a video has on average; so the others are dropped before baskets are built.
    """
    total = tags.select("video_id").distinct().count()
    least = max(LEAST_VIDEOS, -(-total // round(1 / LEAST_SHARE)))
    frequent = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("videos")).where(F.col("videos") >= least).select("tag")
    baskets = tags.join(F.broadcast(frequent), "tag").groupBy("video_id").agg(F.collect_list("tag").alias("items"))
    size = baskets.count()
    schema = "antecedent string, consequent string, videos long, support double, confidence double, lift double"
    if not size:
        return tags.sparkSession.createDataFrame([], schema)
    # The least support is a share of the baskets; half a video less keeps rounding from raising it by one.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / size, minConfidence=LEAST_CONFIDENCE).fit(baskets)
    videos = F.round(F.col("support") * size).cast("long")
    return model.associationRules.select(
        F.array_join(F.array_sort("antecedent"), "|").alias("antecedent"), F.col("consequent")[0].alias("consequent"), videos.alias("videos"),
        (videos / total).alias("support"), "confidence", (F.col("lift") * total / size).alias("lift"))

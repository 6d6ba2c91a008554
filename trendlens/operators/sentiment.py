"""Sentiment of video texts, learned from how viewers voted on the videos.

A text's sentiment is the chance, between 0 and 1, that a vote on a video with such a title and description
is a like. The model is a logistic regression over hashed words. A video counts with its share of likes, not
with its number of votes, so that a few viral videos don't decide what the words mean.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import to_number
from trendlens.operators.models import split_of
from trendlens.plans.session import ensure_checkpoint_dir, work_dir

SENTIMENT_INPUT = ["video_id", "title", "description", "category_id", "likes", "dislikes"]
#: Videos with fewer votes are scored but teach nothing.
LEAST_VOTES = 20
WORD_FEATURES = 1 << 16
#: Scripts written without spaces, of which every character counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"


def video_votes(joined: DataFrame) -> DataFrame:
    """(country, video_id, category, title, text, likes, votes) of each video, from the record with the most votes.

    Votes that can't be read leave the video without any. Records without a video_id are left out.
    """
    likes, dislikes = to_number("likes"), to_number("dislikes")
    rated = (likes >= 0) & (dislikes >= 0)
    record = F.struct(F.when(rated, likes + dislikes).alias("votes"), F.when(rated, likes).alias("likes"), "title", "description", "category")
    text = F.concat_ws(" ", "most.title", F.replace("most.description", F.lit("\\n"), F.lit(" ")))
    return joined.where("video_id is not null").groupBy("country", "video_id").agg(F.max(record).alias("most")).select(
        "country", "video_id", "most.category", "most.title", F.regexp_replace(F.lower(text), UNSPACED, " $1 ").alias("text"),
        "most.likes", "most.votes")


def fit_sentiment(videos: DataFrame) -> PipelineModel | None:
    """The model of `videos` (text, likes, votes); None when likes and dislikes don't both occur.

    The model is saved under the session's checkpoint folder and read back. A freshly trained one carries its
    training summary and with it the session, which can't be sent to tasks once a query was observed.
    """
    share = F.col("likes") / F.col("votes")
    outcomes = F.array(F.struct(F.lit(1.0).alias("liked"), share.alias("weight")), F.struct(F.lit(0.0).alias("liked"), (1 - share).alias("weight")))
    votes = videos.where(F.col("votes") >= LEAST_VOTES).select("text", F.inline(outcomes)).where("weight > 0")
    if votes.select("liked").distinct().count() < 2:
        return None
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{M}\p{N}]+", toLowercase=False),
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_FEATURES, binary=True),
        LogisticRegression(labelCol="liked", weightCol="weight", regParam=0.05, maxIter=50),
    ]).fit(votes)
    path = work_dir(videos.sparkSession, f"sentiment_model_{uuid.uuid4().hex}")
    model.save(path)
    return PipelineModel.load(path)


def text_sentiment(joined: DataFrame) -> DataFrame:
    """Each video's sentiment beside the means of its country and of its category.

    Returns country, video_id, category, title, liked_share (null without votes), sentiment,
    country_sentiment, category_sentiment and split. Videos whose split is 'test' taught the model nothing,
    so they show how well it judges new texts. Without both likes and dislikes to learn from, every
    sentiment is null.
    """
    ensure_checkpoint_dir(joined.sparkSession)
    videos = video_votes(joined).withColumn("split", split_of()).checkpoint()
    model = fit_sentiment(videos.where("split = 'train'"))
    if model:
        scored = model.transform(videos).withColumn("sentiment", vector_to_array("probability")[1])
    else:
        scored = videos.withColumn("sentiment", F.lit(None).cast("double"))
    scored = scored.select("country", "video_id", "category", "title", F.try_divide("likes", "votes").alias("liked_share"), "sentiment", "split").checkpoint()
    for name in ("country", "category"):
        means = scored.groupBy(F.col(name).alias("_of")).agg(F.avg("sentiment").alias(f"{name}_sentiment"))
        scored = scored.join(means, F.col(name).eqNullSafe(F.col("_of")), "left").drop("_of")
    return scored.select("country", "video_id", "category", "title", "liked_share", "sentiment", "country_sentiment", "category_sentiment", "split")

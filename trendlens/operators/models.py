"""Learned models over snapshot records, built with Spark ML.

Text features are hashed token counts (no vocabulary has to be collected),
so feature extraction is a per-row, distributed step; training uses Spark
ML's distributed optimizers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import clean_tags, engagement_ratio
from trendlens.plans.session import ensure_checkpoint_dir

TEXT_FEATURES = 1 << 18
# The rate model has one dense coefficient per feature, so it hashes into fewer.
RATE_TEXT_FEATURES = 1 << 14


def _text(df: DataFrame) -> DataFrame:
    """A `text` column: title and cleaned tags, lower-cased."""
    return df.withColumn(
        "text",
        F.lower(F.concat_ws(" ", F.coalesce("title", F.lit("")),
                            F.regexp_replace(F.coalesce(clean_tags("tags"), F.lit("")), r"\|", " "))),
    )


def _token_stages(prefix: str, features: int = TEXT_FEATURES) -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol=f"{prefix}_tokens", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=False),
        HashingTF(inputCol=f"{prefix}_tokens", outputCol=f"{prefix}_tf", numFeatures=features),
    ]


def category_classifier(labelled: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Fit a multinomial naive Bayes model: country and title/tag tokens -> category.

    Returns the fitted pipeline (features and model, no label step, so it
    scores rows without a category) and the category names by label index.
    """
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip")
    index = indexer.fit(labelled)
    stages = [
        StringIndexer(inputCol="country", outputCol="country_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="country_ix", outputCol="country_vec", handleInvalid="keep"),
        *_token_stages("c"),
        VectorAssembler(inputCols=["c_tf", "country_vec"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(index.transform(_text(labelled)))
    return model, list(index.labels)


def predict_categories(model: PipelineModel, labels: list[str], records: DataFrame) -> DataFrame:
    """Add `predicted_category` and its probability `confidence`."""
    scored = model.transform(_text(records))
    back = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return back.transform(scored).withColumn(
        "confidence", F.array_max(vector_to_array("probability"))
    )


def fill_missing_categories(joined: DataFrame) -> DataFrame:
    """Predict a category for records whose category id has no lookup entry,
    learning from the records whose category is known."""
    ensure_checkpoint_dir(joined.sparkSession)
    # Fitting reads the records several times.
    joined = joined.select("file_name", "line_no", "country", "category_id", "title", "tags", "category").checkpoint()
    known = joined.where(F.col("category").isNotNull())
    unknown = joined.where(F.col("category").isNull())
    model, labels = category_classifier(known)
    return predict_categories(model, labels, unknown).select(
        "file_name", "line_no", "country", "category_id", "title",
        "predicted_category", "confidence",
    )


def video_rates(joined: DataFrame) -> DataFrame:
    """Per (country, video_id): mean per-record engagement rate and the video's
    category, title and tags (the most frequent non-null values)."""
    rate = engagement_ratio("likes", "comment_count", "views")
    return (
        joined.where(F.col("video_id").isNotNull())
        .groupBy("country", "video_id")
        .agg(F.avg(rate).alias("engagement_rate"),
             F.mode("category").alias("category"),
             F.mode("title").alias("title"),
             F.mode("tags").alias("tags"))
        .where(F.col("engagement_rate").isNotNull())
    )


def rate_regressor(videos: DataFrame) -> PipelineModel:
    """Fit an elastic-net linear model: country, category and tokens -> rate."""
    stages = [
        StringIndexer(inputCol="country", outputCol="country_ix", handleInvalid="keep"),
        StringIndexer(inputCol="category_key", outputCol="category_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["country_ix", "category_ix"],
                      outputCols=["country_vec", "category_vec"], handleInvalid="keep"),
        *_token_stages("r", RATE_TEXT_FEATURES),
        VectorAssembler(inputCols=["r_tf", "country_vec", "category_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="engagement_rate", regParam=1e-2,
                         elasticNetParam=0.5, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(_prepare_videos(videos))


def _prepare_videos(videos: DataFrame) -> DataFrame:
    return _text(videos).withColumn("category_key", F.coalesce("category", F.lit("(unknown)")))


def split_of(video_id: str = "video_id", test_share: float = 0.2):
    """'test' for a stable share of videos (by hash of the id), else 'train'."""
    bucket = F.abs(F.xxhash64(F.col(video_id))) % 1000
    return F.when(bucket < int(test_share * 1000), F.lit("test")).otherwise(F.lit("train"))


def engagement_rate_model(joined: DataFrame) -> DataFrame:
    """Train on 80% of videos and predict every video's rate; the held-out
    videos (split = 'test') measure how well the model ranks new uploads."""
    ensure_checkpoint_dir(joined.sparkSession)
    videos = video_rates(joined).withColumn("split", split_of()).checkpoint()
    model = rate_regressor(videos.where(F.col("split") == "train"))
    return model.transform(_prepare_videos(videos)).select(
        "country", "video_id", "category", "title", "engagement_rate",
        F.col("prediction").alias("predicted_rate"), "split",
    )

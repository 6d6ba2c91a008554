"""Sentiment follows the votes on texts that the model has not seen."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from trendlens.operators.sentiment import text_sentiment

SCHEMA = "country string, video_id string, category string, title string, description string, likes string, dislikes string"


def test_sentiment_of_unseen_texts(spark):
    # Titles and votes are made up: viewers like some words and dislike others.
    order, rows, kinds = random.Random(8), [], {}
    plain = [f"word{k}" for k in range(40)]
    for k in range(600):
        good = k % 2 == 0
        words = order.sample(plain, 6) + order.sample(["lovely", "superb", "素敵"] if good else ["awful", "boring", "退屈"], 2)
        order.shuffle(words)
        likes = order.randint(85, 99) if good else order.randint(40, 60)
        kinds[f"v{k}"] = good
        rows.append(("US" if k % 3 else "JP", f"v{k}", "Music" if good else None, " ".join(words[:4]), "\\n".join(words[4:]), str(likes), str(100 - likes)))
        rows.append((*rows[-1][:3], "earlier title", None, "3", "1"))
    rows += [("US", "unrated", "Music", None, None, "n/a", None), ("US", "silent", "Music", "", "", "0", "0"), ("US", None, "Music", "x", "y", "9", "1")]
    got = text_sentiment(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 602
    unseen = [r for r in got if r.split == "test" and r.video_id in kinds]
    low = max(r.sentiment for r in unseen if not kinds[r.video_id])
    assert len(unseen) > 60 and low < min(r.sentiment for r in unseen if kinds[r.video_id])
    assert all(r.liked_share is None and 0 <= r.sentiment <= 1 for r in got if r.video_id in ("unrated", "silent"))
    for name in ("country", "category"):
        for value in {r[name] for r in got}:
            own = [r for r in got if r[name] == value]
            mean = sum(r.sentiment for r in own) / len(own)
            assert all(r[f"{name}_sentiment"] == pytest.approx(mean) for r in own)


def test_sentiment_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    # Made-up titles and votes.
    rows = [("US", f"v{k}", "Music", "lovely" if k % 2 else "awful", None, "90" if k % 2 else "30", "30") for k in range(40)]
    scores = {r.title: r.sentiment for r in text_sentiment(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert seen.get == {"rows": 3} and 0 < scores["awful"] < scores["lovely"] < 1


def test_nothing_to_learn_from(spark):
    got = text_sentiment(spark.createDataFrame([("US", "a", None, "fine", None, "50", "0")], SCHEMA)).collect()
    assert [(r.liked_share, r.sentiment, r.country_sentiment) for r in got] == [(1.0, None, None)]
    assert text_sentiment(spark.createDataFrame([], SCHEMA)).collect() == []

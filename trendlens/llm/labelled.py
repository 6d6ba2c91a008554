"""Bounded, repeatable samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents a model is fitted on. Their ids are small enough to broadcast.
MAX_LABELLED = 20_000


def labelled_sample(labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """At most `most` rows of `labels`, the same ones in every run: those with the smallest hashed doc_id."""
    return labels.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

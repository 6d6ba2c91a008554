"""Quality classifier: a support vector machine on n-gram indicators scaled by naive Bayes.

Every hashed n-gram that a text has is an indicator, scaled by the log ratio of the n-gram's
frequency in good and in bad texts. A linear hinge-loss model over the scaled indicators is fitted
by dual coordinate descent, and a logistic curve turns its margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.text_bytes import Texts, mix, text_slices

NGRAM_BYTES = 4
BUCKETS = 1 << 17
SMOOTHING = 1.0
PENALTY = 1.0
PASSES = 20
#: One labelled text in this many is kept from the fit and calibrates the probabilities.
CALIBRATION_FOLD = 5


def _features(texts: Texts) -> Iterator[np.ndarray]:
    """Each text's distinct features: byte n-grams, and how its words repeat.

    A run of two words counts as a repeat when it occurred before in the text. The share of repeats,
    and that of words equal to the one before, are one more indicator each, in eighths.
    """
    grams, firsts = texts.byte_ngrams(NGRAM_BYTES, BUCKETS)
    words, bounds = texts.word_hashes, texts.word_bounds
    pairs = words[:-1] * np.uint64(3) + words[1:]
    same = words[:-1] == words[1:]
    shares = mix(np.arange(18, dtype=np.uint64) + np.uint64(1 << 40)) % np.uint64(BUCKETS)
    for k in range(len(texts)):
        start, end = bounds[k], max(bounds[k], bounds[k + 1] - 1)
        repeated = 1 - len(np.unique(pairs[start:end])) / (end - start) if end > start else 0.0
        stuttered = same[start:end].mean() if end > start else 0.0
        extra = shares[[int(8 * repeated), 9 + int(8 * stuttered)]]
        yield np.unique(np.concatenate((grams[firsts[k] : firsts[k + 1]].astype(np.int64), extra.astype(np.int64))))


@dataclass
class QualityModel:
    """A weight per feature, the margin's offset, and the slope and offset of the logistic curve."""

    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        """Probability that each text is good."""
        margins = np.array([self.margin(f) for f in features])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -500, 500)))

    def margin(self, features: np.ndarray) -> float:
        return self.weights[features].sum() / np.sqrt(len(features)) + self.offset


def _fit(features: list[np.ndarray], good: np.ndarray, order: np.random.Generator) -> tuple[np.ndarray, float]:
    """Weights and offset of the hinge-loss model, the naive Bayes scale included."""
    counts = np.full((2, BUCKETS), SMOOTHING)
    for own, label in zip(features, good, strict=True):
        counts[int(label), own] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rows = [ratio[own] / np.sqrt(len(own)) for own in features]
    norms = np.array([row @ row + 1 for row in rows])
    # The rarer class weighs as much as the other.
    most = PENALTY * len(good) / 2 / np.where(good, max(good.sum(), 1), max((~good).sum(), 1))
    sign, dual = np.where(good, 1.0, -1.0), np.zeros(len(good))
    weights, offset = np.zeros(BUCKETS), 0.0
    for _ in range(PASSES):
        for k in order.permutation(len(good)):
            slack = 1 - sign[k] * (weights[features[k]] @ rows[k] + offset)
            new = min(max(dual[k] + slack / norms[k], 0.0), most[k])
            step, dual[k] = (new - dual[k]) * sign[k], new
            if step:
                weights[features[k]] += step * rows[k]
                offset += step
    return weights * ratio, offset


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve with smoothed targets, by Newton's method."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, beta = np.column_stack((margins, np.ones(len(margins)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * beta)
    return float(beta[0]), float(beta[1])


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit the classifier on `labelled` (doc_id, text, good), whose size the caller bounds.

    One task fits the model, so it never depends on how rows are spread. Rows without a label are
    left out. With one class only, every text gets that class's smoothed share as its score.
    """
    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, labels, features = [], [], []
        for batch in batches:
            keys += batch["doc_id"].to_pylist()
            labels += batch["good"].to_pylist()
            features += [f for texts in text_slices(batch["text"], fold_case=True) for f in _features(texts)]
        order = sorted(range(len(keys)), key=lambda k: (keys[k], len(features[k]), labels[k]))
        good, features = np.array([labels[k] for k in order], bool), [features[k] for k in order]
        held = np.arange(len(good)) % CALIBRATION_FOLD == 0
        model = QualityModel(np.zeros(BUCKETS), 0.0, 0.0, float(np.log((good.sum() + 1) / ((~good).sum() + 1))))
        if all(len(np.unique(good[part])) == 2 for part in (held, ~held)):
            train = [f for f, h in zip(features, held, strict=True) if not h]
            model.weights, model.offset = _fit(train, good[~held], np.random.default_rng(0))
            margins = np.array([model.margin(f) for f, h in zip(features, held, strict=True) if h])
            model.slope, model.shift = _calibrate(margins, good[held])
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.tobytes()], pa.binary()), *(pa.array([v]) for v in (model.offset, model.slope, model.shift))],
            names=["weights", "offset", "slope", "shift"])

    rows = labelled.where("good is not null and doc_id is not null").select("doc_id", "text", "good").repartition(1)
    found = rows.mapInArrow(fitted, "weights binary, offset double, slope double, shift double").first()
    if found is None:
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, 0.0)
    return QualityModel(np.frombuffer(found.weights), found.offset, found.slope, found.shift)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row of `docs` (doc_id, text): the probability that the text is good.

    Null counts as an empty text. An empty text has only the features
    that nothing repeats.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], fold_case=True):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), pa.array(model.scores(list(_features(texts))))],
                    names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")

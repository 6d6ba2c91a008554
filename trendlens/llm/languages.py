"""Languages of documents as mixtures, inferred from hashed n-gram likelihoods.

Every run of `PASSAGE` n-grams of a text is written in one language, and a document has unknown
proportions of languages. Expectation-maximisation estimates them. The set of languages is the one
with the highest penalised likelihood, so a second language must explain the text clearly better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.ngram_counts import label_counts
from trendlens.llm.text_bytes import text_slices

NGRAM_BYTES = 3
BUCKETS = 1 << 15
SMOOTHING = 0.5
PASSAGE = 64
#: Rounds of expectation-maximisation.
ROUNDS = 12
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages in order, and the log probability of every n-gram bucket in each."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count the n-grams of all `docs` (text, lang) per language; rows without lang are left out."""
    names, counts = label_counts(docs.select("text", F.col("lang").alias("label")), NGRAM_BYTES, BUCKETS)
    smooth = counts + SMOOTHING
    return LanguageModel(names, np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32).copy())


def _mixtures(likelihood: np.ndarray, owner: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood of each document over the languages allowed for it.

    `likelihood` has a row of log-likelihoods per passage and `owner` the passage's document.
    """
    firsts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    count = np.diff(np.concatenate((firsts, [len(owner)])))[:, None]
    top = likelihood.max(axis=1, keepdims=True)
    scaled = np.exp(likelihood - top)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = scaled * share[owner] + 1e-300
        share = np.add.reduceat(joint / joint.sum(axis=1, keepdims=True), firsts) / count * allowed
        share = np.maximum(share, 1e-12 * allowed)
        share /= share.sum(axis=1, keepdims=True)
    total = np.log((scaled * share[owner]).sum(axis=1) + 1e-300) + top[:, 0]
    return share, np.add.reduceat(total, firsts)


def infer_mixtures(likelihood: np.ndarray, owner: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The chosen languages' proportions in each document; languages left out have 0.

    Sets of the 1, 2, ... most frequent languages compete, up to all of them. Each further language costs half the
    logarithm of the number of n-grams, for its proportion, plus the logarithm of the number of
    languages, for naming it.
    """
    languages = likelihood.shape[1]
    full, _ = _mixtures(likelihood, owner, np.ones((len(grams), languages)))
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    best, chosen = np.full(len(grams), -np.inf), full
    for size in range(1, languages + 1):
        share, fit = _mixtures(likelihood, owner, (rank < size).astype(float))
        fit = fit - (size - 1) * (0.5 * np.log(grams) + np.log(languages))
        chosen = np.where((fit > best)[:, None], share, chosen)
        best = np.maximum(fit, best)
    return chosen


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, languages) of every row of `docs` (doc_id, text).

    `languages` maps each language found to its proportion, and `lang_pred` is the largest one.
    `score` is that proportion times the certainty that the whole text prefers this language to
    the next. Texts that are null or have no letter get `und`, score 0 and an empty map. So does
    every text when the model knows no language. A text shorter than an n-gram gets the first
    language with a score of 1 over their number.
    """
    names = np.array(model.languages, dtype=object)

    def detected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch["lettered"].to_numpy(zero_copy_only=False)
            for texts in text_slices(batch["text"], fold_case=True):
                grams, firsts = texts.byte_ngrams(NGRAM_BYTES, BUCKETS)
                lengths = np.diff(firsts)
                passages = -(-lengths // PASSAGE)
                owner = np.repeat(np.arange(len(texts)), passages)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages)
                share = np.zeros((len(texts), len(names)))
                certain = np.zeros(len(texts))
                if len(owner) and len(names):
                    likelihood = np.add.reduceat(model.log_probabilities[grams], firsts[owner] + number * PASSAGE).astype(float)
                    has = lengths > 0
                    share[has] = infer_mixtures(likelihood, (np.cumsum(has) - 1)[owner], lengths[has])
                    whole = np.add.reduceat(likelihood, (np.cumsum(passages) - passages)[has])
                    gaps = np.sort(whole, axis=1)[:, ::-1]
                    margin = gaps[:, 0] - gaps[:, 1] if len(names) > 1 else np.full(len(gaps), np.inf)
                    certain[has] = 1 / (1 + np.exp(-np.minimum(margin, 700)))
                if len(names):
                    share[lengths == 0] = 1 / len(names)
                    certain[lengths == 0] = 1.0
                known = lettered[texts.first : texts.first + len(texts)] & bool(len(names))
                top = share.argmax(axis=1) if len(names) else np.zeros(len(texts), int)
                found = [names[t] if k else UNDETERMINED for t, k in zip(top, known, strict=True)]
                score = np.where(known, share.max(axis=1, initial=0) * certain, 0.0)
                maps = [[(names[at], float(row[at])) for at in np.flatnonzero(row > 0)] if k else []
                        for row, k in zip(share, known, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), pa.array(found, pa.string()), pa.array(score),
                     pa.array(maps, pa.map_(pa.string(), pa.float64()))], names=["doc_id", "lang_pred", "score", "languages"])

    return docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
    ).mapInArrow(detected, "doc_id long, lang_pred string, score double, languages map<string,double>")

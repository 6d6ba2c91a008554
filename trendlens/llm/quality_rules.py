"""Quality rules: text statistics with fixed limits, and a likelihood ratio against trusted texts.

Two multinomials over hashed byte n-grams are counted: one over all documents, one over documents
known to be good. A document's score is the mean log ratio of its n-grams under the two. A text made
of n-grams that good texts lack scores far below zero; ordinary prose scores around zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.ngram_counts import label_counts
from trendlens.llm.text_bytes import Texts, mix, text_slices, window_hashes

NGRAM_BYTES = 3
BUCKETS = 1 << 16
#: Pseudo-count of every bucket in both multinomials.
SMOOTHING = 1.0
#: Documents whose mean log ratio is below this are rejected.
MIN_SCORE = -0.6
#: Fixed limits: fewer words, or a larger share of words in repeated three-word runs, fail.
MIN_WORDS = 50
MAX_REPEATED = 0.5

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values within groups: which occur twice or more, and which equal an earlier one."""
    keys = mix(values + groups.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return again, later


def _statistics(texts: Texts) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    count = len(texts)
    text_of_word = np.repeat(np.arange(count), np.diff(texts.word_bounds))
    chars = texts.per_text(texts.in_word & ((texts.data & 0xC0) != 0x80))

    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate((texts.bounds[:-1], breaks + 1)))
    starts = starts[starts < len(texts.data)]
    ends = np.concatenate((starts[1:], [len(texts.data)]))[: len(starts)]
    text_of_line = np.searchsorted(texts.bounds, starts, side="right") - 1
    ends = ends - (texts.data[ends - 1] == 10)
    filled = np.searchsorted(texts.words[0], ends) > np.searchsorted(texts.words[0], starts)
    starts, ends, text_of_line = starts[filled], ends[filled], text_of_line[filled]
    copied = _repeats(text_of_line, texts.span_hashes(starts, ends))[1]

    runs = window_hashes(texts.word_hashes, 3)
    inside = text_of_word[: len(runs)] == text_of_word[2:]
    at = np.flatnonzero(inside)
    at = at[_repeats(text_of_word[at], runs[at])[0]]
    repeated = np.zeros(len(text_of_word), bool)
    for k in range(3):
        repeated[at + k] = True
    return [np.diff(texts.word_bounds), chars, texts.per_text(_SYMBOLS[texts.data]),
            np.bincount(text_of_line[copied], minlength=count), np.bincount(text_of_word[repeated], minlength=count)]


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Per n-gram bucket the log of its share in trusted texts over its share in all texts.

    `docs` has text and trusted (boolean). The counts cover every document. Without a trusted text
    all ratios are zero, so that only the fixed limits decide.
    """
    label = F.when(F.col("trusted"), "trusted").otherwise("other")
    names, counts = label_counts(docs.select("text", label.alias("label")), NGRAM_BYTES, BUCKETS)
    if "trusted" not in names:
        return np.zeros(BUCKETS)
    target, raw = counts[names.index("trusted")] + SMOOTHING, counts.sum(axis=0) + SMOOTHING
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def _judged(texts: Texts, ratios: np.ndarray, min_score: float) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Statistics, failures of the fixed limits, verdicts and scores of each text."""
    folded = Texts(texts.first, texts.data, texts.bounds, fold_case=True)
    grams, firsts = folded.byte_ngrams(NGRAM_BYTES, BUCKETS)
    sums = np.concatenate(([0.0], np.cumsum(ratios[grams])))
    scores = (sums[firsts[1:]] - sums[firsts[:-1]]) / np.maximum(np.diff(firsts), 1)
    statistics = _statistics(texts)
    words, repeated = statistics[0], statistics[-1]
    failed = (words < MIN_WORDS) | (repeated > MAX_REPEATED * words)
    return statistics, failed, ~failed & (scores >= min_score), scores


def judge_quality(docs: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """(doc_id, statistics, base_failed, kept, score) of every row of `docs` (doc_id, text).

    The statistics are the number of words, the characters in them, the symbols `#*$%&|<>`, the
    lines equal to an earlier line, and the words in three-word runs that occur twice or more. Null
    counts as an empty text, which fails the fixed limits. Texts shorter than an n-gram score 0.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                statistics, failed, kept, scores = _judged(texts, ratios, min_score)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), *(pa.array(x, pa.int64()) for x in statistics),
                     pa.array(failed), pa.array(kept), pa.array(scores)], names=["doc_id", *_STATISTICS, "base_failed", "kept", "score"])

    counts = ", ".join(f"{c} long" for c in _STATISTICS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judged, f"doc_id long, {counts}, base_failed boolean, kept boolean, score double")


def good_documents(docs: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of `docs` that `judge_quality` keeps, unchanged and without a shuffle."""
    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_judged(texts, ratios, min_score)[2] for texts in text_slices(batch["text"])]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(filtered, docs.schema)

"""Small corpora that the tests build. All texts, secrets and pages here are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: The columns of documents, and columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, digest string, kept string, score string"

ENGLISH = "the house was on a hill and they had seen the river from there with some of their friends when it rained".split()
GERMAN = "das haus stand auf einem huegel und sie hatten den fluss von dort aus mit ihren freunden gesehen als es regnete".split()


def sentence(seed: int, words: list[str] = ENGLISH, length: int = 120) -> str:
    return " ".join(random.Random(seed).choices(words, k=length))


def varied(seed: int) -> str:
    """A sentence of words that hardly repeat."""
    return " ".join(f"{w}{'aeiou'[(k * seed) % 5]}{'nrst'[(k + seed) % 4]}" for k, w in enumerate(sentence(seed).split()))


def odd_texts() -> list[tuple[int | None, str | None, str | None, str | None]]:
    """(doc_id, text, lang, source) with nulls in any column, empty, very long and repeated texts."""
    long = " ".join(sentence(k) for k in range(400))
    plain = sentence(1)
    return [
        (1, plain, "en", "a"), (2, plain, "en", "a"), (2, plain, "en", "a"), (3, plain.replace(" ", "\t\n", 3), None, None),
        (4, None, "en", "b"), (5, "", None, "b"), (6, " \n ", "de", None), (7, "one two", "en", "b"), (8, "One  TWO", "en", "é"),
        (9, long, "en", "a"), (10, sentence(2, GERMAN), "de", "b"), (11, "é" * 3000, None, None), (None, plain, None, None),
        (12, plain + " end", "en", None), (13, "12 % 34", None, "a"), (14, " " * 5000 + "x", "en", "c"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table of (doc_id, text, lang, source) rows with all columns of SCHEMA."""
    return spark.createDataFrame([(*r, len(r[1] or ""), -1, "x", "y", "z") for r in rows], SCHEMA)

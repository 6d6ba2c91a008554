"""Ready-to-run jobs over a folder with the tables documents, labels and pages."""

from __future__ import annotations

import os
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import (exact_duplicates, languages, near_duplicates, packing, page_text, quality_model, quality_rules,
                           secret_scan, source_mix, url_rules, web_archives)
from trendlens.llm.labelled import labelled_sample
from trendlens.plans.session import work_dir
from trendlens.sources.tables import read_table

#: From this score on a document counts as good.
GOOD_SCORE = 0.7
#: Host, path and verdict of the rules for page URLs.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def source_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return source_mix.words_taken(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, and whether it stays for its group."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of copies up to white space, and whether it stays for its group."""
    found = exact_duplicates.exact_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, from a model of the labelled documents outside one of three folds."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = languages.fit_languages(docs.where(~held_out))
    return languages.detect_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being good, from a model of the labels outside one of four folds."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    labels = read_table(spark, folder, "labels").where(~held_out & F.col("quality").isNotNull())
    sample = labelled_sample(labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    model = quality_model.fit_quality(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets: numbers of the known forms, a digest of them, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, name))).cast("long").alias(f"n_{name}") for name, *_ in secret_scan.FORMS]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_text(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("spans")).alias("spans"))


def quality_ratios(spark: SparkSession, docs: DataFrame, folder: str) -> np.ndarray:
    """The quality rules' n-gram ratios for `docs`; documents labelled good are the trusted ones."""
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("trusted")).distinct()
    texts = docs.select("doc_id", "text").join(good.hint("shuffle_hash"), "doc_id", "left")
    return quality_rules.log_ratios(texts)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    return quality_rules.judge_quality(docs, quality_ratios(spark, docs, folder))


def ranks_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 2048 tokens, with a checksum of its token ids."""
    packed = packing.wide_ids(packing.pack(packing.token_pieces(read_table(spark, folder, "documents"), ranks_file())))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives to a new shared folder and return what their merged index says."""
    archives = work_dir(spark, f"archives-{uuid4().hex}")
    web_archives.write_archives(read_table(spark, folder, "pages"), archives)
    return web_archives.capture_index(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "file", "position")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow each page, and the rule that decides."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each page, without what frames it, and its length in characters."""
    texts = page_text.page_texts(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

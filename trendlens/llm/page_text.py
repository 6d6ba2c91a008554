"""The main text of web pages, without what a site repeats on its pages.

The pages of one host are merged into a tree of elements, in which equal paths of tags and classes are one
node. A node has two importances between 0 and 1, both taken from entropies over the host's pages that have
it. The presentation's is high where the elements inside vary from page to page. The content's is high where
the texts do. A branch in which both are low looks and reads the same everywhere, so it is no part of the
article and leaves every page of the host.

Pages with the same candidate texts count once, so that copies of one article don't look like a menu. What a
page itself marks as navigation, advert, form, comments and the like leaves before. If the branches to be
removed hold all of a page's text, it stays, as then there is nothing to tell an article from its frame.

Null or empty html gives an empty text, and pages without a host are judged by their own marks alone. Rows
with equal page_id each get their text. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.frequent_keys import join_facts
from trendlens.llm.page_blocks import branches, candidate_blocks
from trendlens.plans.session import ensure_checkpoint_dir

#: Branches below this importance leave the page.
LEAST_IMPORTANCE = 0.3
#: Entropies are taken relative to at least so many pages, as a few alike pages prove little.
LEAST_PAGES = 8
BATCH_ROWS = 64

PRESENTATION, CONTENT = 0, 1


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page (site, html) adds to its site's tree: for each path the elements inside, and each text."""
    schema = pa.schema([("site", pa.string()), ("page", pa.int64()), ("path", pa.string()), ("kind", pa.int32()), ("feature", pa.int64())])
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            rows = []
            for site, html in zip(*(c.to_pylist() for c in batch.slice(start, BATCH_ROWS).columns)):
                elements, blocks = candidate_blocks(html)
                inside = defaultdict(list)
                for element in elements:
                    inside[element.path].append(" ".join(element.children))
                # Counters and dates make no new text.
                texts = [(b.element.path, CONTENT, _hash(re.sub(r"\d+", "0", b.text))) for b in blocks]
                page = _hash(repr(texts))
                forms = [(path, PRESENTATION, _hash("|".join(names))) for path, names in inside.items()]
                rows += [(site, page, *feature) for feature in {*texts, *forms}]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def repeated_branches(pages: DataFrame) -> DataFrame:
    """(site, paths) of the branches with low importance in each site of `pages` (site, html)."""
    features = pages.mapInArrow(_features, "site string, page long, path string, kind int, feature long").distinct()
    counts = features.groupBy("site", "path", "kind", "feature").agg(F.count(F.lit(1)).alias("pages"))
    form, text = F.col("kind") == PRESENTATION, F.col("kind") == CONTENT
    # Each page has one presentation of a path, so these counts add up to the pages that have the path.
    nodes = counts.groupBy("site", "path").agg(
        F.sum(F.when(form, F.col("pages"))).alias("pages"),
        F.sum(F.when(form, F.col("pages") * F.ln("pages"))).alias("form_sum"),
        F.coalesce(F.sum(F.when(text, F.ln("pages"))), F.lit(0.0)).alias("text_sum"), F.count(F.when(text, 1)).alias("texts"))
    most = F.ln(F.greatest("pages", F.lit(LEAST_PAGES)))
    around = F.transform(F.sequence(F.lit(2), F.size("names")), lambda k: F.array_join(F.slice("names", 1, k), "/"))
    importance = nodes.where("path != ''").select(
        "site", "path", F.split("path", "/").alias("names"), "texts",
        ((F.ln("pages") - F.col("form_sum") / F.col("pages")) / most).alias("form"), (F.col("texts") - F.col("text_sum") / most).alias("text"))
    branch = importance.select("site", "form", "text", "texts", F.col("path").alias("node"), F.explode(around).alias("path"))
    return branch.groupBy("site", "path").agg(
        F.max(F.when(F.col("node") == F.col("path"), F.col("form"))).alias("form"), (F.sum("text") / F.sum("texts")).alias("text")
    ).where(F.greatest("form", "text") < LEAST_IMPORTANCE).groupBy("site").agg(F.collect_list("path").alias("paths"))


def _main_text(html: str | None, removed: list[str]) -> str:
    blocks = candidate_blocks(html)[1]
    if removed:
        repeated = frozenset(removed)
        blocks = [b for b in blocks if repeated.isdisjoint(branches(b.element.path))] or blocks
    return "\n".join(b.text for b in blocks)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            some = batch.slice(start, BATCH_ROWS)
            texts = [_main_text(*row) for row in zip(some.column("html").to_pylist(), some.column("paths").to_pylist())]
            yield pa.RecordBatch.from_arrays([some.column("page_id"), some.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of `pages` (page_id, url, html). Blocks of text are joined by line breaks."""
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    sited = pages.select("page_id", "url", "html", host.alias("site"))
    sites = sited.groupBy("site").agg(F.count(F.lit(1)).alias("n_rows"))
    facts = sites.join(repeated_branches(sited.where("site != ''").select("site", "html")), "site", "left").select(
        "site", "n_rows", F.coalesce("paths", F.array().cast("array<string>")).alias("paths")).checkpoint()
    total = facts.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    return join_facts(sited, facts, "site", total).select("page_id", "url", "html", "paths").mapInArrow(
        _texts, "page_id long, url string, text string")

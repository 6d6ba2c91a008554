"""Request-log answering against a brute-force answer computed row by row."""

from __future__ import annotations

import re

import pytest

from trendlens.operators import ranking
from trendlens.plans import jobs


def _key(text):
    return re.sub(r"[^a-z0-9]", "", text.lower()) if text is not None else ""


def _brute(spark, folder):
    eng = ranking.rank_engagement(jobs.engagement_table(spark, folder)).collect()
    cat = ranking.rank_categories(jobs.category_table(spark, folder)).collect()
    tag = ranking.rank_tags(jobs.raw_tag_table(spark, folder)).collect()
    out = {}
    for r in spark.read.parquet(f"{folder}/search_requests.parquet").collect():
        q = (r.search or "").strip().lower()
        hits = []
        if q and r.table_name in ("engagement", "categories", "tags") and r.country:
            if r.table_name == "engagement":
                hits = [(x["rank"], x.title, x.engagement_rate) for x in eng
                        if x.country == r.country and _key(q) in _key(x.title)]
            else:
                rows, lab, val = ((cat, "category", "num_categories") if r.table_name == "categories"
                                  else (tag, "tag", "num_tags"))
                try:
                    pat = re.compile(q)
                except re.error:
                    pat = None
                if pat is not None:
                    hits = [(x["rank"], x[lab], float(x[val])) for x in rows
                            if x.country == r.country and x[lab] is not None
                            and pat.search(x[lab].lower())]
        out[r.request_id] = (len(hits), *(min(hits)[:2] if hits else (None, None)))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_request_answers_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.request_id: (r.hits, r.first_rank, r.first_label)
           for r in jobs.search_request_results(spark, folder).collect()}
    assert got == _brute(spark, folder)

"""Word hashing, quality rules and models on made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import ENGLISH, GERMAN, documents, odd_texts, sentence, varied
from trendlens.llm.languages import detect_languages, fit_languages
from trendlens.llm.quality_model import fit_quality, score_quality
from trendlens.llm.quality_rules import good_documents, judge_quality, log_ratios
from trendlens.llm.text_bytes import text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("aAbé \n\t%"), max_size=12), max_size=8))
def test_word_hashes_follow_the_words(texts):
    found = [h for part in text_slices(pa.array(texts, pa.string())) for h in np.split(part.word_hashes, part.word_bounds[1:-1])]
    words = [WORD.findall(t or "") for t in texts]
    assert [len(h) for h in found] == [len(w) for w in words]
    pairs = {(w, int(h)) for ws, hs in zip(words, found, strict=True) for w, h in zip(ws, hs, strict=True)}
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def _statistics(text: str) -> tuple:
    words = WORD.findall(text)
    runs, covered = Counter(zip(words, words[1:], words[2:], strict=False)), set()
    for k in range(len(words) - 2):
        covered |= {k, k + 1, k + 2} if runs[tuple(words[k : k + 3])] > 1 else set()
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_rules_count_exactly_and_drop_junk(spark):
    junk = [(300 + k, " ".join(w + "&&&%%" for w in varied(k).split()), "en", "s") for k in range(10)]
    rows = odd_texts() + [(200 + k, varied(k), "en", "s") for k in range(40)] + junk + [(400, "a b\na b\nc | d\n\n" * 4, None, None)]
    docs = documents(spark, rows)
    ratios = log_ratios(docs.selectExpr("text", "doc_id between 200 and 240 as trusted"))
    got = {r.doc_id: r for r in judge_quality(docs, ratios).collect()}
    for doc_id, text, *_ in rows:
        assert tuple(got[doc_id])[1:7] == _statistics(text or ""), doc_id
    assert all(got[200 + k].kept for k in range(40)) and not any(got[300 + k].kept for k in range(10))
    kept = good_documents(docs, ratios)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted(r[0] or 0 for r in rows if got[r[0]].kept)


def test_a_text_in_four_languages_has_four_shares(spark):
    # Each invented language has letters of its own.
    words = {name: ["".join(letters[(a * b + k) % 5] for k in range(4 + a % 3)) for a in range(1, 6) for b in range(1, 5)]
             for name, letters in {"one": "abcde", "two": "fghij", "three": "klmno", "four": "pqrst"}.items()}
    model = fit_languages(documents(spark, [(k, sentence(k, own), name, None) for k in range(12) for name, own in words.items()]))
    mixed = " ".join(sentence(50, own, length=150) for own in words.values())
    found = detect_languages(documents(spark, [(1, mixed, None, None), (2, sentence(9, words["two"]), None, None)]), model).collect()
    shares = {r.doc_id: r.languages for r in found}
    assert set(shares[1]) == set(words) and all(0.15 < s < 0.35 for s in shares[1].values())
    assert set(shares[2]) == {"two"}


def test_languages_of_unseen_texts(spark):
    rows = [(k, sentence(k, (ENGLISH, GERMAN)[k % 2]), ("en", "de")[k % 2], "s") for k in range(60)]
    both = (100, sentence(1, ENGLISH, 300) + " " + sentence(2, GERMAN, 200), None, "s")
    docs = documents(spark, [*rows, both, *odd_texts()[4:7], (13, "12 % 34", None, "a"), (8, "x", None, None)])
    model = fit_languages(docs.where("doc_id < 40 and doc_id > 13"))
    got = {r.doc_id: r for r in detect_languages(docs, model).collect()}
    assert all(got[k].lang_pred == ("en", "de")[k % 2] for k in range(40, 60))
    assert got[100].lang_pred == "en" and 0.3 < got[100].languages["de"] < 0.5
    unseen = detect_languages(documents(spark, odd_texts()), fit_languages(docs.where("doc_id < 0"))).collect()
    assert {(r.lang_pred, r.score) for r in unseen} == {("und", 0.0)}
    lettered = detect_languages(documents(spark, odd_texts()), model).collect()
    assert all((r.lang_pred == "und") == (r.doc_id in (4, 5, 6, 13)) and 0 <= r.score <= 1 for r in lettered)


def test_quality_model_ranks_unseen_texts(spark):
    rows = [(k, varied(k) if k % 3 else " ".join(w + "!!" for w in varied(k).upper().split()), "en", "s") for k in range(150)]
    docs = documents(spark, rows)
    labelled = docs.selectExpr("doc_id", "text", "if(doc_id = 7, null, doc_id % 3 > 0) as good").where("doc_id < 100")
    model = fit_quality(labelled)
    got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert min(got[k] for k in range(100, 150) if k % 3) > 0.7 > max(got[k] for k in range(100, 150) if k % 3 == 0)
    assert all(0 <= r.score <= 1 for r in score_quality(documents(spark, odd_texts()), model).collect())
    one_class = fit_quality(labelled.where("good"))
    assert {round(r.score, 6) for r in score_quality(docs, one_class).collect()} == {round(67 / 68, 6)} or one_class.slope == 0

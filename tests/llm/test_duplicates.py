"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tests.llm.rows import documents, odd_texts
from trendlens.llm.components import component_ids
from trendlens.llm.exact_duplicates import CuckooIndex, exact_duplicates
from trendlens.llm.near_duplicates import _registers, estimated_similarity, near_duplicate_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _edited(text: str, seed: int, edits: int) -> str:
    words, order = text.split(), random.Random(seed)
    for at in order.sample(range(len(words)), edits):
        words[at] = f"edit{seed}x{at}"
    return " ".join(words)


def test_near_duplicates_match_brute_force(spark):
    bases = [" ".join(f"w{seed}n{k}" for k in range(200)) for seed in range(4)]
    rows = odd_texts() + [(100 + 10 * b + k, _edited(text, 10 * b + k, k), "en", "s") for b, text in enumerate(bases) for k in range(9)]
    named = [r for r in rows if r[0] is not None]
    sets, parent = {r[0]: _shingles(r[1]) for r in named}, {r[0]: r[0] for r in named}

    def top(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    got = [r for r in near_duplicate_groups(documents(spark, rows)).collect()]
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        (d, len(sets[d]), top(d), top(d) == d) for d in sets}
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(1, False)]


def test_the_estimate_is_close_to_the_similarity():
    order = np.random.default_rng(1)
    pool = order.integers(0, 2**64, 1500, dtype=np.uint64)
    pairs = [(pool[:1000], pool[k : 1000 + k]) for k in (0, 100, 300, 500)]
    true = [len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for a, b in pairs]
    a, b = (np.array([_registers(p[k]) for p in pairs]) for k in (0, 1))
    got = estimated_similarity(a, b, np.full(4, 1000.0), np.full(4, 1000.0))
    assert np.abs(got - true).max() < 0.12


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 9)] + [(20, k) for k in range(21, 30)] + [(21, 20), (40, 40)]
    got = {r.id: r.component for r in component_ids(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 1 for k in range(1, 10)}, **{k: 20 for k in range(20, 30)}, 40: 40}


def test_exact_duplicates_keep_one_row_of_each_text(spark):
    rows = odd_texts()
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows]
    got = exact_duplicates(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    want = {}
    for row, text in zip(rows, texts, strict=True):
        want.setdefault(hashlib.sha256(text.encode()).digest(), []).append(row[0])
    for digest, ids in want.items():
        own = [r for r in got if bytes(r.digest) == digest]
        assert {r.keep_id for r in own} == {min(i for i in ids if i is not None)}
        assert {r.group_size for r in own} == {len(ids)} and sum(r.kept for r in own) == 1


def test_the_cuckoo_index_behaves_like_a_dictionary():
    index, live, order = CuckooIndex(2), {}, random.Random(3)
    for step in range(6000):
        digest = hashlib.sha256(str(order.randrange(1500)).encode()).digest()
        if digest in live and order.random() < 0.5:
            assert index.delete(digest)
            del live[digest]
        elif digest not in live:
            assert not index.delete(digest)
            index.insert(digest, step)
            live[digest] = step
        assert index.get(digest) == live.get(digest) and index.live == len(live)
    assert dict(index.release(10**6)) == live and index.live == 0



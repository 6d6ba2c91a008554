"""Mixing, packing, secrets, archives and URL rules against brute force and round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import ENGLISH, GERMAN, documents, odd_texts, sentence, varied
from trendlens.llm import (exact_duplicates, jobs, languages, near_duplicates, packing, quality_model, quality_rules, secret_scan,
                           source_mix, url_rules, web_archives)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_the_mix_meets_its_targets(spark):
    rows = odd_texts() + [(100 + k, sentence(k, length=37 * k), "en", "abcde"[k % 5]) for k in range(60)]
    docs = documents(spark, rows)
    got = source_mix.words_taken(docs).collect()
    assert sorted(r.size for r in got) == sorted(len(WORD.findall(r[1] or "")) for r in rows)
    assert all(r.taken <= 2 * r.size for r in got)
    by_target = defaultdict(int)
    for r in got:
        by_target[r.source_size, r.target] += r.taken
    assert all(taken == int(target) for (_, target), taken in by_target.items())
    assert sum(t for _, t in by_target) == pytest.approx(1.5 * sum(r.size for r in got))
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(WORD.findall(r.text))
        assert r.n_chars == len(r.text)
    taken = Counter()
    for r in got:
        taken[r.doc_id] += r.taken
    assert words == +taken


def shared_out(sizes: dict) -> dict:
    """Each source's target: 1.5 times all words by the weights 5, 2, 1, ... with the excess over twice a source's size shared anew."""
    order = sorted((s for s in sizes if s is not None), key=str) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    targets, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        rate = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * rate > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] if over else weights[s] * rate for s in over or free}
        free -= over or free
        left -= sum(2 * sizes[s] for s in over)
    return targets


def test_targets_and_shards_of_the_mix(spark):
    sizes = {"a": 900, "b": 60000, "c": 200, "d": 30000, None: 700}
    docs = documents(spark, [(10 * k + part, "w " * (size // 10), None, source) for k, (source, size) in enumerate(sizes.items()) for part in range(10)])
    numbered, targets = source_mix.numbered_documents(docs)
    found = {r.source: r for r in targets.collect()}
    assert {s: r.target for s, r in found.items()} == pytest.approx(shared_out(sizes))
    # Each block of a source draws its shard by hash, so a source's blocks spread evenly over the shards.
    for source, of in source_mix.mixed_pieces(numbered, targets).select("source_no", "pass_no", "block", "shard").distinct().toPandas().groupby("source_no"):
        counts, shards = of.shard.value_counts(), of.shard.max() + 1
        assert abs(counts - len(of) / shards).max() <= 5 * (len(of) / shards) ** 0.5 + 1, source
    taken = source_mix.words_taken(docs).collect()
    assert all(bool(r.shards) == (r.taken > 0) and r.shards == sorted(set(r.shards)) for r in taken)


def test_permutations_visit_every_block_once(spark):
    for size in (1, 2, 7, 100):
        key = F.lit(5).cast("long")
        there = spark.range(size).withColumn("to", source_mix._permuted(F.col("id"), F.lit(size).cast("long"), key))
        back = there.withColumn("back", source_mix._permuted(F.col("to"), F.lit(size).cast("long"), key, inverse=True)).collect()
        assert sorted(r.to for r in back) == list(range(size)) and all(r.id == r.back for r in back)


def test_packed_ids_are_the_documents(spark):
    rows = [r for r in odd_texts() if r[0]] + [(100 + k, sentence(k, length=50 * k), "en", "s") for k in range(40)]
    rows += [(200, "one <|endoftext|> two<|endoftext|>", None, None), (201, "<|endoftext|", None, None)]
    docs = documents(spark, rows)
    got = packing.pack(packing.token_pieces(docs, jobs.ranks_file())).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r[0]: r[1] or "" for r in rows}
    pieces = defaultdict(dict)
    for r in got:
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u2")
        assert len(pieces[r.doc_id][r.start]) == r.length
    for doc_id, own in pieces.items():
        ids = np.concatenate([own[at] for at in sorted(own)])
        assert ids.tolist() == [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1]
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 2048
    tokens = sum(r.length for r in got)
    assert len(sequences) <= tokens / 2048 * 1.1 + 1


def test_repeated_words_are_encoded_once():
    plain, order, encoded = packing.encoding(Path(jobs.ranks_file()).read_bytes()), random.Random(4), []

    class Recorded(type(plain)):
        def __init__(self):
            self.__dict__.update(plain.__dict__)

        def encode_to_numpy(self, text, **options):
            encoded.append(len(text))
            return super().encode_to_numpy(text, **options)

    parts = [" ", "  ", "\n", " \n", "a", "don't", "é", "\xa0", "\u3000", "\u2009", " дом", "р ", "す", "漢字 ", "<|endoftext|>", "\x1c", " b", "😀"]
    texts = [None, "", *("".join(order.choices(parts, k=k % 12)) for k in range(3000)), "here and there " * 50_000]
    ids, ends = packing.text_ids(Recorded(), pa.array(texts))
    assert [ids[a:b].tolist() for a, b in pairwise(ends)] == [[*plain.encode(t or "", allowed_special="all"), 1] for t in texts]
    assert sum(encoded) < 100_000


def test_packing_plans_hold_every_piece():
    order = np.random.default_rng(2)
    for histogram in (np.zeros(2049, int), order.integers(0, 9, 2049), np.bincount([1] * 5000 + [2048] * 3 + [1500] * 40, minlength=2049)):
        used = np.zeros(2049, int)
        for lengths, count in packing.packing_plan(histogram):
            assert sum(lengths) <= 2048
            np.add.at(used, list(lengths), count)
        assert (used[1:] == histogram[1:]).all()


def test_packing_plans_fill_sequences():
    order = np.random.default_rng(3)
    cuts = np.sort(order.integers(1, 2048, (3000, 2)), axis=1)
    lengths = np.column_stack((cuts[:, 0], cuts[:, 1] - cuts[:, 0], 2048 - cuts[:, 1])).ravel()
    histogram = np.bincount(lengths[lengths > 0], minlength=2049)
    plan = packing.packing_plan(histogram)
    full = sum(len(own) * count for own, count in plan if sum(own) == 2048)
    assert full > 0.95 * histogram.sum()
    assert sum(count for _, count in plan) <= 3000 * 1.01


FORMS = (  # the patterns' plain Python form
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24))


def test_secrets(spark, scratch):
    # All secrets are made up.
    key = "q8Zr2LxV0bTn7YcKd4WmHs9PfJ1uGa6EoX3iRt5B"
    texts = ["é😀 secret=token:abcdefgh", f"id {key} end", "AKIA" + "Q7" * 9, "ab" * 20, "Donaudampfschifffahrtsgesellschaft",
             "token = 'abc'; API_KEY: \"zzzzzz9\"" * 700, "passwordpassword=123456", ""]
    rows = [(k, t, None, None) for k, t in enumerate(texts)] + [(50, None, None, None)]
    got = {r.doc_id: r for r in secret_scan.find_secrets(documents(spark, rows)).collect()}
    for doc_id, text, *_ in rows:
        want = sorted((m.start(), rank, name, m.end()) for rank, (name, form, group, least) in enumerate(FORMS)
                      for m in re.finditer(form, text or "") if len(m[group]) >= least)
        assert [tuple(s) for s in got[doc_id].base] == want, doc_id
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    for r in jobs.document_secrets(spark, scratch).collect():
        kinds, base = Counter(s.kind for s in got[r.doc_id].base), ",".join(f"{s.kind}:{s.start}:{s.end}" for s in got[r.doc_id].base)
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert [tuple(s) for s in got[1].spans] == [(3, 3, "random", 3 + len(key))]
    assert got[4].spans == []


def test_random_keys_are_found_in_long_texts(spark):
    # All keys are made up.
    order, upper, lower, digits = random.Random(6), string.ascii_uppercase, string.ascii_lowercase, string.digits
    alphabets = (digits + "ABCDEF", upper + "234567", upper + lower + digits, upper + lower + digits + "-_", upper + lower + digits + "+/")
    paths = [f"/{'/'.join(order.choices(ENGLISH + GERMAN, k=6))}/index-{k}" for k in range(300)]
    names = ["".join(w.title() for w in order.choices(ENGLISH, k=7)) for _ in range(100)]
    plain = [*paths, *names, "-" * 40, "=" * 30, "a" + "=" * 30, "ab" + "=" * 30, "2024010112000000000000", "INTERNATIONALIZATIONS"]
    rows, want = [(0, " ".join(plain), None, None)], {0: []}
    for alphabet in alphabets:
        for length in (32, 40) * 5:
            key = "".join(order.choices(alphabet, k=length))
            text = " ".join([*plain[:200], key, *plain[200:]])
            want[len(rows)] = [(text.index(key), 3, "random", text.index(key) + length)]
            rows.append((len(rows), text, None, None))
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(documents(spark, rows)).collect()}
    assert got == want


def test_archives_give_every_page_back(spark, scratch):
    big, trap = "<p>é</p>" * 200, "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nb" * 40
    pages = [(1, "http://b.org/x", big), (5, "http://a.b.org/", big), (3, None, big), (4, "http://b.org/x", trap), (6, "no\r\nurl", None),
             (7, "http://b.org/x", "small"), (8, "http://b.org/y", "small"), (None, "http://c.org", big)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    web_archives.write_archives(frame, f"{scratch}/warc")
    got = web_archives.capture_index(spark, f"{scratch}/warc").collect()
    keys = [(r.url_key, r.captured_at) for r in got]
    assert keys == sorted(keys)
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got} == {
        (i, len((h or "").encode()), "revisit" if h == big and i != 5 else "response", 5 if h == big and i != 5 else None) for i, _, h in pages}


def test_archives_of_hashed_ids_and_of_no_pages(spark, scratch):
    ids = [10**12, 2**63 - 1, -(2**63), -5, 0]
    web_archives.write_archives(spark.createDataFrame([(i, "http://a.org", f"p{i}") for i in ids], "page_id long, url string, html string"), f"{scratch}/ids")
    assert sorted(r.page_id for r in web_archives.capture_index(spark, f"{scratch}/ids").collect()) == sorted(ids)
    web_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert web_archives.capture_index(spark, f"{scratch}/none").collect() == []


def test_the_loser_tree_merges_sorted_runs():
    order = random.Random(4)
    for count in range(9):
        runs = [sorted(order.choices(range(30), k=order.randrange(8))) for _ in range(count)]
        assert list(web_archives.merge_runs(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_url_rules_match_brute_force(spark):
    order = random.Random(5)
    hosts, paths = ["com", "a.com", "b.a.com", "ab.com", "org", "x.org"], ["", "/", "/e", "/en/", "/en/x"]
    rules = sorted({(order.choice(hosts), order.choice(paths), order.choice(("allow", "block"))) for _ in range(25)})
    urls = [f"http://{order.choice(['', 'www.', 'W.'])}{order.choice(hosts)}{order.choice(paths)}{order.choice(['', '?q', '#f'])}" for _ in range(200)]
    urls += [None, "", "nothing", "http://", "http://A.com/en/://b.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("key", F.lit(1))
    frame = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    for r in url_rules.judge_urls(pages, frame).collect():
        match = re.search(r"(?s)://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[2:] if fits else (None, "allow"))), urls[r.page_id]


def test_all_good_labels_count_as_trusted(spark, scratch):
    docs = documents(spark, odd_texts() + [(100 + k, varied(k), "en", "s") for k in range(60)])
    labels = spark.range(130, 1_000_000).selectExpr("id as doc_id", "1 as quality")
    labels.union(labels.limit(20)).union(spark.sql("select 110L, 0 union all select null, 1")).write.parquet(f"{scratch}/labels.parquet")
    want = quality_rules.log_ratios(docs.selectExpr("text", "coalesce(doc_id >= 130, false) as trusted"))
    assert want.any() and np.array_equal(jobs.quality_ratios(spark, docs, scratch), want)


def test_empty_tables(spark):
    docs = documents(spark, [])
    ratios = quality_rules.log_ratios(docs.selectExpr("text", "true as trusted"))
    results = [
        source_mix.words_taken(docs), source_mix.mixed_documents(docs), near_duplicates.near_duplicate_groups(docs),
        exact_duplicates.exact_duplicates(docs), languages.detect_languages(docs, languages.fit_languages(docs)),
        quality_model.score_quality(docs, quality_model.fit_quality(docs.selectExpr("doc_id", "text", "true as good"))),
        secret_scan.find_secrets(docs), quality_rules.judge_quality(docs, ratios),
        packing.pack(packing.token_pieces(docs, jobs.ranks_file())),
        url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "host string, path string, verdict string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_the_pipeline_takes_odd_rows(spark, scratch):
    rows = odd_texts() + [(100 + k, varied(k), "en", "s") for k in range(30)]
    docs = documents(spark, rows)
    spark.createDataFrame([(100 + k, 1, 0) for k in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    kept = spark.read.parquet(f"{scratch}/near_duplicates").select("doc_id").collect()
    assert len({r.doc_id for r in kept}) == len(kept) and {100 + k for k in range(30)} <= {r.doc_id for r in kept}
    assert docs.count() >= len(kept)

    mixed = Counter((r.doc_id, r.text or "") for r in spark.read.parquet(f"{scratch}/source_mix").collect())
    sequences = defaultdict(list)
    for r in docs.collect():
        sequences[r.sequence_id].append(r)
    tokenizer = packing.encoding(Path(jobs.ranks_file()).read_bytes())
    short = Counter()
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u2")
        assert len(ids) == sum(r.length for r in own) <= packing.SEQUENCE
        for r in own:
            if r.doc_tokens == r.length:
                short[r.doc_id, tokenizer.decode(ids[r.offset : r.offset + r.length - 1].tolist())] += 1
    assert short and short == Counter({k: n for k, n in mixed.items() if len(tokenizer.encode_ordinary(k[1])) < packing.SEQUENCE})

"""SimHash groups, source divergence and lexical search against brute force.

All texts here are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vecpipe.llm import divergence, search, simhash_dedup
from vecpipe.llm.divergence import run_differences, source_divergence
from vecpipe.llm.exact_dedup import drop_exact_copies
from vecpipe.llm.hot_keys import with_lookup
from vecpipe.llm.mixing import mixed_documents
from vecpipe.llm.near_dedup import drop_near_copies
from vecpipe.llm.quality import fit_quality
from vecpipe.llm.search import ranked_documents
from vecpipe.llm.simhash_dedup import fingerprint_links, simhash, simhash_groups

WORDS = [a + b for a in ("ba", "Ke", "li", "mo9", "zu", "ñe", "É") for b in ("n", "r", "st", "x-y", "ling", ",")]
SCHEMA = "doc_id long, text string, lang string, source string, id string, n string, fingerprint string, term string"


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def rows() -> list[tuple]:
    texts = [made_up(k, 20 + 5 * k) for k in range(40)]
    long = made_up(99, 30_000)
    texts += [None, None, "", " \n\t", "one", "One", "one two", "a b a b", "x" * 700_000, long, long + " end", texts[3], texts[3]]
    texts += [f"{texts[k]} added words {k}" for k in range(20, 40)]
    return [
        (k, t, "de" if k % 3 == 0 else None if k % 11 == 0 else "en", None if k % 7 == 0 else f"s{k % 4}", "clash", "clash", "clash", "clash")
        for k, t in enumerate(texts)
    ] + [(None, texts[5], "xx", "alone", "c", "c", "c", "c"), (3, texts[3], "en", "s1", "c", "c", "c", "c"), (None, None, "xx", "other", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def collected(frame) -> list[tuple]:
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def linked_groups(fingerprints: list[int]) -> list[int]:
    group = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and group[a] != group[b]:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    return group


def test_simhash_groups(docs, nothing):
    table = rows()
    fingerprints = [plain_simhash(text) for _, text, *_ in table]
    group = linked_groups(fingerprints)
    smallest = {}
    for g, (doc_id, *_) in zip(group, table, strict=True):
        smallest[g] = min((x for x in (doc_id, smallest.get(g)) if x is not None), default=None)
    want = [(doc_id, f"{f:016x}", smallest[g]) for (doc_id, *_), f, g in zip(table, fingerprints, group, strict=True)]
    assert collected(simhash_groups(docs)) == sorted(want, key=repr)
    assert len(set(group)) < len(set(fingerprints))
    assert simhash_groups(nothing).count() == 0


def test_simhash_of_a_text_hashed_in_parts(monkeypatch):
    text = made_up(1, 5000)
    monkeypatch.setattr(simhash_dedup, "CHUNK", 7)
    assert int(simhash(text)) == plain_simhash(text)


def test_links_join_dense_and_distant_fingerprints(spark):
    """Chains of changed bits, a ball around one fingerprint, and random ones."""
    rng = random.Random(5)
    found = {rng.getrandbits(64) for _ in range(300)}
    centre, chain = rng.getrandbits(64), rng.getrandbits(64)
    found |= {centre ^ 1 << a ^ 1 << b ^ 1 << c for a in range(0, 64, 5) for b in range(0, 64, 3) for c in (1, 2, 63)}
    for step in range(60):
        chain ^= 1 << step ^ (1 << rng.randrange(64)) * (step % 2)
        found.add(chain)
    found = sorted(found)
    signed = [f - (1 << 64) if f >> 63 else f for f in found]
    links = fingerprint_links(spark.createDataFrame([(f,) for f in signed], "fingerprint long").repartition(4)).collect()
    place = {f: k for k, f in enumerate(signed)}
    group = list(range(len(found)))
    for a, b in links:
        assert (found[place[a]] ^ found[place[b]]).bit_count() <= 2
        old, new = group[place[a]], group[place[b]]
        group = [new if g == old else g for g in group]
    want = linked_groups(found)
    assert len(set(zip(group, want, strict=True))) == len(set(group)) == len(set(want))


def test_lookup_with_hot_keys(spark):
    keys = [1] * 5000 + list(range(2, 3000)) + [None] * 5
    table = spark.createDataFrame([(k, n) for n, k in enumerate(keys)], "key long, row long")
    lookup = table.where("key % 2 = 1").groupBy("key").agg(F.max("row").alias("last"), F.count("*").alias("n"))
    last = {k: n for n, k in enumerate(keys)}
    want = sorted((k, n, last[k]) for n, k in enumerate(keys) if k and k % 2)
    assert sorted(map(tuple, with_lookup(table, lookup, "key", len(keys)).collect())) == want


def plain_divergence(table: list[tuple], least_docs: int, top: int) -> list[tuple]:
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in table:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    want = []
    for lang, source in counts:
        kept = [t for t, n in held[lang].items() if n >= least_docs]
        whole = sum((c for (other, _), c in counts.items() if other == lang), Counter())

        def share(c: Counter, kept=kept) -> dict:
            size = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // size for t in kept}

        p, q = share(counts[lang, source]), share(whole)
        pairs = []
        for other_lang, other in counts:
            if other_lang == lang and other != source:
                r = share(counts[lang, other])
                pairs.append((sum(abs(p[t] - r[t]) for t in kept), other))
        terms = [(p[t] - q[t], t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for part, found in (("pair", pairs), ("term", terms)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            found = found[:top] if part == "term" else found
            want += [(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(found)]
    return want


def test_source_divergence(docs, nothing, monkeypatch):
    want = sorted(plain_divergence(rows(), 10, 12), key=repr)
    assert {row[2] for row in want} == {"pair", "term"}
    assert collected(source_divergence(docs, least_docs=10, top_terms=12)) == want
    # The same with many small blocks and counts passed on early.
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 20)
    monkeypatch.setattr(divergence, "ENTRIES", 10)
    assert collected(source_divergence(docs, least_docs=10, top_terms=12)) == want
    assert {row[4] for row in collected(source_divergence(docs, least_docs=1000))} == {0}
    assert source_divergence(nothing).count() == 0


def test_run_differences_of_counts_beyond_64_bits():
    counts = np.array([[10**14, 0, 0, 7, 0], [3, 0, 2 * 10**14, 7, 0], [0, 0, 0, 0, 0]])
    sizes = [int(c.sum()) + 25 for c in counts]
    p = [[1 + 10**9 * (int(n) + 5) // size for n in c] for c, size in zip(counts, sizes, strict=True)]
    want = {(a, b): sum(abs(x - y) for x, y in zip(p[a], p[b], strict=True)) for a in range(3) for b in range(a)}
    assert {(a, b): value for a, b, value in run_differences(counts, sizes)} == want


def queries() -> list[tuple]:
    return [
        (1, WORDS[0] + " " + made_up(3, 12)), (2, made_up(8, 30)), (3, "one"), (4, "no such words"), (5, None), (6, ""),
        (7, "One two one"), (8, "added words 25"), (8, "added words 25"), (None, "end"), (9, "É"),
    ]


def plain_search(table: list[tuple], k: int) -> list[tuple]:
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))

    docs = [(doc_id, Counter(split(text))) for doc_id, text, *_ in table]
    docs = [(doc_id, c) for doc_id, c in docs if c]
    n_docs, n_terms = len(docs), sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    found = []
    for query, text in set(queries()):
        scored = []
        for doc_id, c in docs:
            m = 100 - 25 + 25 * c.total() * n_docs // n_terms
            score = 0
            for t in split(text):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                score += w * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
            if score:
                scored.append((-score, doc_id is None, doc_id or 0))
        found += [(query, rank + 1, None if null else i, -s) for rank, (s, null, i) in enumerate(sorted(scored)[:k])]
    return sorted(found, key=repr)


@pytest.mark.parametrize("k", [1, 4, 20])
def test_ranked_documents(spark, docs, nothing, monkeypatch, k):
    asked = spark.createDataFrame(queries(), "item_id long, text string")
    want = plain_search(rows(), k)
    assert collected(ranked_documents(docs, asked, k)) == want
    monkeypatch.setattr(search, "QUERIES_PER_PASS", 4)
    assert collected(ranked_documents(docs.coalesce(1), asked, k)) == want
    if k == 1:
        assert ranked_documents(nothing, asked).count() == ranked_documents(docs, asked.limit(0)).count() == 0


def test_search_creates_no_scores_once_bounds_are_too_low():
    index = {0: (np.array([4, 7]), np.array([90, 80])), 1: (np.arange(10), np.full(10, 5))}
    scores = np.zeros(10, np.int64)
    top = search.ranked([(0, 10), (1, 10)], index, scores, 2, 0)
    assert top.tolist() == [4, 7] and scores.nonzero()[0].tolist() == [4, 7] and scores[4] == 950


def test_documents_keep_columns_named_like_helpers(spark):
    names = ["_id", "_sha", "_copy", "_copies", "_mixed_id", "_kept_id", "grade", "rated_id"]
    table = [(k, made_up(k, 30), "s", *(f"{name}{k}" for name in names)) for k in range(6)]
    docs = spark.createDataFrame(table, ["doc_id", "text", "source", *names])
    for kept in (drop_exact_copies(docs), drop_near_copies(docs), mixed_documents(docs).distinct()):
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == table
    ratings = spark.createDataFrame([(k, k % 2) for k in range(6)], "doc_id long, grade int")
    model = fit_quality(docs, ratings, 2)
    assert docs.where(model.at_least(model.score(F.col("text")), 1) >= 0).count() == 6

"""Ranked search against scoring every document, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stepwise.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, queries, k):
    """Every document's score for every query, from the definition."""
    held = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scored = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n // length
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in set(TERM.findall((text or "").translate(UPPER))) if c[t])
            if s > 0:
                scored.append((-s, 2**63 if i is None else i))
        out += [(item, r, None if i == 2**63 else i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return out


WORDS = ["the", "The", "É", "é", "naïve", "x1", *[f"w{i}" for i in range(40)]]


def text(rng, n):
    return rng.choice([" ", "-", "\n", "_ "]).join(rng.choices(WORDS, [60 / (i + 1) for i in range(len(WORDS))], k=n))


def test_equals_scoring_every_document(spark):
    rng = random.Random(4)
    docs = [(i * 3 % 401, text(rng, rng.choice([1, 3, 10, 60]))) for i in range(400)]
    docs += [(7, "the w1"), (7, "the w1"), (None, "w1 w2"), (None, "w3"), (1000, None), (1001, ""), (1002, " -- "), (1003, "w5 " * 50_000 + "w39")]
    queries = [(i, text(rng, 12)) for i in range(12)] + [(3, "w1 the"), (20, None), (21, "unheard"), (None, "w39 w39 w38")]
    extra = lambda rows: [(*r, "clash") for r in rows]
    got = search.ranked_documents(
        spark.createDataFrame(extra(docs), "doc_id long, text string, item_id string").repartition(3),
        spark.createDataFrame(extra(queries), "item_id long, text string, doc_id string"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, brute_force(docs, queries, 10)))


@pytest.mark.parametrize(("block", "stretches", "k"), [(1, (1, 1), 1), (2, (3, 5), 3), (16, (40, 200), 10), (7, (60, 61), 2)])
def test_bounds_reject_no_document_of_the_result(monkeypatch, block, stretches, k):
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "STRETCHES", stretches)
    rng = random.Random(block)
    docs = [(i * 7 % 601, text(rng, rng.choice([0, 1, 3, 10, 60]))) for i in range(600)]
    queries = [(i, text(rng, rng.choice([1, 4, 12]))) for i in range(40)]
    asked, query = search.split_terms(pa.array([t for _, t in queries]))
    seen = search._Postings()
    for start in range(0, 600, 170):
        part = docs[start:start + 170]
        seen.add(pa.array([i for i, _ in part]), pa.array([t for _, t in part]), asked.dictionary)
    row = seen.shard(len(asked.dictionary)).to_pylist()[0]
    n, length = row["documents"], row["length"]
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in row["held"]])
    shard, got = search.IndexShard(row, weights, n, length), []
    for q, (item, _) in enumerate(queries):
        ids, scores = shard.best(np.unique(asked.indices.to_numpy()[query == q]), k)
        got += [(item, r, i, s) for r, (i, s) in enumerate(zip(ids.tolist(), scores.tolist(), strict=True), 1)]
    assert got == brute_force(docs, queries, k)
    assert len(shard.open) < len(shard.blocks) or block > 2


def test_no_documents_or_no_queries_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search.ranked_documents(docs.limit(0), queries).count() == 0
    assert search.ranked_documents(docs, queries.where("item_id < 0")).count() == 0

"""Fingerprints and likeness against plain Python, on made-up texts."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from stepwise.llm import syncmers


def signed(n):
    return n - 2**64 if n >= 2**63 else n


def anchors(text):
    """(place, hash) of every anchor, from the definition."""
    digest = lambda raw: signed(xxhash.xxh64_intdigest(raw, 42))
    top = lambda n: (n % 2**64) >> (64 - syncmers.HASH_BITS)
    pieces = [digest(text[i:i + syncmers.PIECE].encode()) for i in range(len(text))]
    places = [0]
    for i in range(1, len(text) - syncmers.PIECE - syncmers.PIECES + 2):
        run = pieces[i:i + syncmers.PIECES]
        if run[0] & syncmers.ZEROS == 0 and min(run) in (run[0], run[-1]):
            places.append(i)

    def held(start, end):
        """A hash of several numbers takes the hash of those before as its seed."""
        value = 42
        for piece in pieces[start:end]:
            value = xxhash.xxh64_intdigest((piece % 2**64).to_bytes(8, "little"), value)
        return top(value)

    return [(i, held(i, j)) for i, j in zip(places, places[1:] + [len(text)], strict=True)]


def likeness(a, b):
    """The longest chain of common anchors that rises in both texts, over all different anchors."""
    first = lambda text: dict((h, i) for i, h in reversed(anchors(text)))
    x, y = first(a), first(b)
    places = [y[h] for h in sorted(x, key=x.get) if h in y]
    best = []
    for i, p in enumerate(places):
        best.append(1 + max((n for n, q in zip(best, places[:i], strict=True) if q < p), default=0))
    return max(best, default=0) / len(x.keys() | y.keys())


@pytest.fixture(scope="module")
def pairs():
    rng = random.Random(6)
    letters = lambda n, of="abcdefghij": "".join(rng.choices(of, k=n))
    long, prose = letters(3000), " ".join(letters(rng.randint(1, 9), "abcé\n") for _ in range(600))
    texts = [(long, "x" + long), (long, long[1500:] + long[:1500]), (long, long[:1500] + letters(1500)), (long, letters(3000)), (long, long)]
    texts += [(prose, prose.replace("a", "b", 20)), (prose, prose[500:1500] + prose[:500] + prose[900:]), (prose * 3, prose)]
    texts += [("", ""), ("", "a"), ("short", "short"), ("short", "other"), ("a" * 500, "a" * 400), (long, ""), ("東京🙂" * 200, "東京🙂" * 200)]
    return texts


def test_anchors_and_likeness_equal_the_definition(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    df = df.withColumns({"x": syncmers.anchors("a"), "y": syncmers.anchors("b")})
    got = df.select("i", "x", syncmers.as_text("x").alias("text"), syncmers.likeness("x", "y").alias("near")).orderBy("i").collect()
    for (a, b), r in zip(pairs, got, strict=True):
        expected = anchors(a)
        assert [(n >> syncmers.HASH_BITS, n % 2**syncmers.HASH_BITS) for n in r.x] == expected
        assert len(r.text.split(" ")) == len(expected)
        assert r.near == pytest.approx(likeness(a, b)), (a[:20], b[:20])
    near = [r.near for r in got]
    assert near[0] > 0.98 and 0.4 < near[1] < 0.6 and 0.2 < near[2] < 0.45 and near[3] < 0.02 and near[4] == 1


def test_an_edit_changes_no_anchor_outside_it(spark, pairs):
    long = pairs[0][0]
    df = spark.createDataFrame([(long,), (long[:1000] + "?" + long[1001:],)], "t string")
    a, b = (r[0] for r in df.select(syncmers.anchors("t")).collect())
    place = lambda n: n >> syncmers.HASH_BITS
    # The last anchor out of the edit's reach holds the pieces up to the edit.
    last = max(place(n) for n in a if place(n) <= 988)
    assert a != b and all(last <= place(n) <= 1000 for n in set(a) ^ set(b))


def test_every_single_edit_shows(spark, pairs):
    long = pairs[0][0][:300]
    edited = [long] + [long[:i] + "?" + long[i + 1:] for i in range(len(long))]
    df = spark.createDataFrame([(t,) for t in edited], "t string").select(syncmers.anchors("t").alias("x"))
    assert df.distinct().count() == len(edited)
    near = df.select(syncmers.likeness("x", F.lit(df.first().x)).alias("near")).collect()
    assert sum(r.near == 1 for r in near) == 1


@pytest.mark.parametrize("keep", [0, 1, 5, 11, 12, 13, 200, 399, 400])
def test_spliced_texts_need_no_second_reading(spark, pairs, keep):
    a, b = pairs[0][0][:400], pairs[5][0][:390]
    rows = [(a[:keep] + b[:take], b) for take in (0, 1, 11, 12, 40, 390)]
    df = spark.createDataFrame([(a, t, b) for t, b in rows], "a string, t string, b string")
    both = df.select(syncmers.runs("t").alias("x"), syncmers.spliced("t", F.lit(keep), syncmers.runs("a"), syncmers.runs("b")).alias("y")).collect()
    assert all(r.x == r.y for r in both) and len(both[-1].x) > 5

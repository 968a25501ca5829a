"""Spelling groups against comparing every pair of words, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from stepwise.llm import spelling


def near(a: str, b: str) -> bool:
    """Does exactly one inserted, deleted or replaced letter turn one word into the other?"""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    if abs(len(a) - len(b)) != 1:
        return False
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(words, letters, occurrences):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= letters and n >= occurrences}
    forms = {}
    for w, n in counts.items():
        around = [v for v in counts if near(v, w)]
        best = min(around, key=lambda v: (-counts[v], v), default=None)
        forms[w] = (best if best and counts[best] >= 2 * n else None, len(around))
    out = set()
    for w, n in counts.items():
        form, root = forms[w][0], w
        while forms[root][0]:
            root = forms[root][0]
        out.add((w, form, root, n, forms[w][1], counts.get(form)))
    return out


def test_equals_comparing_every_pair(spark):
    rng = random.Random(1)
    stems = ["".join(rng.choices("aabé", k=rng.choice([4, 5, 5, 6, 7]))) for _ in range(60)] + ["ÿaaaa", "zaaaa", "ÀÉÎõü", "x" * 3000, "x" * 2999]
    texts = [rng.choice([" ", "_", "-1", "\n", "×", "Ω"]).join(rng.choices(stems, [200 / (i + 1) for i in range(65)], k=300)) for _ in range(12)]
    texts += [("x" * 3000 + " ") * 3 + ("x" * 2999 + " ") * 6, "ZAAAA Zaaaa zaaaa ÉÉÉÉÉ éÉÉÉÉ", None, "", "1 2"] + ["same same sames samess"] * 4
    docs = spark.createDataFrame([(i if i % 5 else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    words = [w.translate(str.maketrans(spelling.UPPER, spelling.LOWER)) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    got = spelling.spelling_forms(spelling.text_words(docs)).select("word", "form", "root", "n", "n_near", "form_n").collect()
    expected = brute_force(words, 5, 3)
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert any(form and root != form for _, form, root, *_ in expected)


def test_no_word_is_missed_with_too_small_filters(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FILTER_BLOCKS", 4)
    rng = random.Random(2)
    words = ["".join(rng.choices("abcd", k=5)) for _ in range(400)]
    got = spelling.spelling_forms(spark.createDataFrame([(w,) for w in [*words, None]], "word string"), occurrences=1)
    assert set(map(tuple, got.collect())) == brute_force(words, 5, 1)


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string")).count() == 0

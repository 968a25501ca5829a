"""Drop-off patterns against trying every subsequence of every history.  All histories are made up."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from stepwise.config import DEFAULT_ROLES as R
from stepwise.operators import cleaning, patterns
from tests.fixtures import event_row, frame
from tests.test_histories import in_order, kept


def every_subsequence(items, size):
    return {c for n in range(2, size + 1) for c in itertools.combinations(items, n)}


@pytest.mark.parametrize("seed", range(20))
def test_the_needed_items_keep_all_subsequences(seed):
    rng = random.Random(seed)
    items = [rng.choice([1, 1, 1, 2, 3][: 2 + seed % 4]) for _ in range(30)]
    needed, found = patterns.subsequences(items, 4)
    assert set(found) == every_subsequence(items, 4) == every_subsequence(needed, 4) and len(found) == len(set(found))
    assert len(patterns.subsequences(items * 50, 4)[0]) < 130
    cut = patterns.subsequences(items[:13], 4)[0] + patterns.subsequences(items[13:], 4)[0]
    assert set(patterns.subsequences(cut, 4)[1]) == set(found)


@pytest.mark.parametrize(("support", "size"), [(0.05, 4), (0.4, 3)])
def test_patterns_equal_trying_every_subsequence(spark, support, size):
    rng, rows = random.Random(size), []
    for v in range(60):
        rows.append(event_row(len(rows), f"v{v}", None, 0, "start"))
        for k in range(40 if v == 7 else rng.choice([0, 1, 4, 9])):
            name = rng.choice(["answer", "answer", "answer", "resume", "help", None, "finish" if v % 3 == 0 else "rare"])
            rows.append(event_row(len(rows), f"v{v}", None, rng.choice([10 * k, 700 * k]), name, action=rng.choice([None, "skipped"]) if name == "answer" else None))
    histories, _ = in_order(spark, rows)
    counts, leavers = (Counter(), Counter()), 0
    for events in histories.values():
        names = [e["event"] for e in events]
        if not kept(events):
            continue
        leaver = R.finish not in names
        leavers += leaver
        held = events if leaver else events[: names.index(R.finish)]
        items = [e["event"] + (f":{e['action']}" if e["action"] else "") for e in held if e["event"]]
        counts[leaver].update(every_subsequence([i for i, _ in itertools.groupby(items)], size))
    expected = {(" → ".join(p), len(p), n, counts[False][p], n / leavers, n / (n + counts[False][p])) for p, n in counts[True].items() if n >= support * leavers - 1e-9}
    got = patterns.dropoff_patterns(cleaning.clean_log(frame(spark, rows)), support, size).collect()
    assert len(got) == len(expected) > 1 and set(map(tuple, got)) == expected


def test_without_leavers_there_are_no_patterns(spark):
    rows = [event_row(1, "a", None, 0, "start"), event_row(2, "a", None, 5, "finish")]
    assert patterns.dropoff_patterns(cleaning.clean_log(frame(spark, rows))).count() == 0

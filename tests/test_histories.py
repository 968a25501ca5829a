"""Attempts, sittings and people against plain walks through every history.

All rows are made up: a few devices, one of them with most of the events, with ties, missing
times, missing names and accounts that come and go.
"""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import pytest

from stepwise.config import DEFAULT_ROLES as R
from stepwise.operators import attempts, cleaning, people
from tests.fixtures import BASE, event_row, frame

STAGES = [R.start, R.answer, R.finish, R.overview, R.report]


def made_up_rows(seed: int, visitors: int = 40, busy: int = 600) -> list[tuple]:
    rng = random.Random(seed)
    rows, names = [], ["land", "start", "resume", "answer", "answer", "answer", "finish", "overview", "report", "other", None]
    for v in range(visitors):
        size = busy if v == 1 else rng.choice([1, 2, 5, 20, 80])
        for k in range(size):
            at = None if rng.random() < 0.03 else rng.choice([rng.random() * 4000, rng.randrange(200_000), 900 * rng.randrange(200), 1800.0 * k])
            name = rng.choice(["land", "start"]) if k == 0 and at is None else rng.choice(names)
            account = rng.choice([None, None, 1, 2, 3 + v])
            rows.append(event_row(len(rows), f"v{v}", account if v % 3 else None, at, name, question_sequence=rng.choice([None, 0, 1, 2, 56, 99])))
    for r in range(visitors):  # every other device surely opens with a landing
        if r % 2:
            rows.append(event_row(-1 - r, f"v{r}", None, None, "land"))
    return rows


def in_order(spark, rows):
    """Events as dictionaries by visitor, in history order."""
    names = frame(spark, []).columns
    histories = defaultdict(list)
    for row in rows:
        event = dict(zip(names, row, strict=True))
        histories[event["anonymous_id"]].append(event)
    key = lambda e: (e["original_timestamp"] is not None, e["original_timestamp"] or BASE, e["event_id"])
    return {v: sorted(events, key=key) for v, events in histories.items()}, key


def kept(events):
    names = [e["event"] for e in events]
    return names[0] in (R.land, R.start) and not (R.finish in names and R.start not in names)


def whole_seconds(a, b):
    return None if a is None or b is None else math.floor(b.timestamp()) - math.floor(a.timestamp())


@pytest.fixture(scope="module", params=[1, 2])
def case(spark, request):
    rows = made_up_rows(request.param)
    histories, key = in_order(spark, rows)
    return frame(spark, rows).repartition(3), histories, key


def same(df, expected):
    assert sorted(map(str, map(tuple, df.collect()))) == sorted(map(str, expected))


def test_clean_log_is_numbered_in_history_order(case):
    raw, histories, _ = case
    expected = [(v, e["event_id"], n) for v, events in histories.items() if kept(events) for n, e in enumerate(events, 1)]
    assert len({v for v, *_ in expected}) > 10
    same(cleaning.clean_events(raw).select("anonymous_id", "event_id", "event_order"), expected)


def test_attempts_run_from_start_to_start(case):
    raw, histories, _ = case
    expected = []
    for v, events in histories.items():
        cuts = [i for i, e in enumerate(events) if e["event"] == R.start]
        for n, (a, b) in enumerate(itertools.pairwise([*cuts, len(events)]), 1):
            held = events[a:b]
            answers = [e for e in held if e["event"] == R.answer]
            finish = next((e for e in held if e["event"] == R.finish), None)
            started = held[0]["original_timestamp"]
            if kept(events):
                expected.append((
                    v, n, next((e["user_id"] for e in held if e["user_id"] is not None), None), started and started.replace(tzinfo=None),
                    sum(e["event"] == R.resume for e in held), len(answers),
                    len({e["question_sequence"] for e in answers} & set(range(1, 57))), int(finish is not None),
                    finish and whole_seconds(started, finish["original_timestamp"])))
    same(attempts.test_attempts(cleaning.clean_log(raw)), expected)


def test_sittings_end_with_a_pause_of_half_an_hour(case):
    raw, histories, _ = case
    expected = []
    for v, events in histories.items():
        sittings = []
        for e in events if kept(events) else []:
            at = e["original_timestamp"]
            if at is None:
                continue
            if not sittings or (at - sittings[-1][-1]["original_timestamp"]).total_seconds() >= 1800:
                sittings.append([])
            sittings[-1].append(e)
        for n, held in enumerate(sittings, 1):
            first, last, names = held[0], held[-1], [e["event"] for e in held]
            expected.append((
                v, n, first["original_timestamp"].replace(tzinfo=None), last["original_timestamp"].replace(tzinfo=None),
                whole_seconds(first["original_timestamp"], last["original_timestamp"]), names[0], names[-1], len(held), names.count(R.answer),
                *[int(x in names) for x in (R.start, R.resume, R.finish)]))
    same(attempts.visitor_sessions(cleaning.clean_log(raw)), expected)


def test_people_are_joined_across_devices_and_sign_ins(case):
    raw, histories, key = case
    persons = defaultdict(list)
    for v, events in histories.items():
        accounts = [e["user_id"] for e in events]
        for i, e in enumerate(events):
            known = [a for a in accounts[i:] if a is not None] or [a for a in reversed(accounts[:i]) if a is not None] or [None]
            persons[known[0], None if known[0] is not None else v].append(e)
    expected = []
    for (account, alone), events in persons.items():
        events.sort(key=key)
        if kept(events):
            names = {e["event"] for e in events}
            expected.append((account, alone, len({e["anonymous_id"] for e in events}), len(events), *[int(s in names) for s in STAGES]))
    assert any(r[2] > 1 for r in expected) and any(r[1] for r in expected)
    same(people.person_profile(raw), expected)

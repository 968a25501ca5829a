"""Reach from daily summaries and intervals of reminder lifts.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from stepwise.config import DEFAULT_ROLES as R
from stepwise.operators import lift, reach
from stepwise.sources.tables import REMINDERS
from tests.fixtures import BASE, event_row, frame

DAY = 86400


def test_small_sets_are_counted_exactly_in_every_window(spark):
    rng, rows = random.Random(5), []
    for day in [0, 1, 2, 5, 6, 7, 8, 20, 21, 60]:
        for _ in range(40):
            rows.append(event_row(len(rows), f"v{rng.randrange(60)}", None, day * DAY + rng.randrange(DAY), rng.choice(["land", "start", "finish", None])))
    rows += [rows[3], event_row(9000, None, 1, 0, "land"), event_row(9001, "x", 1, None, "start")]
    days = defaultdict(lambda: defaultdict(set))
    for r in {r[0]: r for r in rows}.values():
        event = dict(zip(frame(spark, []).columns, r, strict=True))
        if event["anonymous_id"] and event["original_timestamp"]:
            kinds = ["events", "visitors", *{R.start: ["starters"], R.finish: ["finishers"]}.get(event["event"], [])]
            for kind in kinds:
                days[event["original_timestamp"].date()][kind].add(event["event_id"] if kind == "events" else event["anonymous_id"])
    expected = set()
    for day in days:
        for size in (2, 7):
            over = lambda kind, skip: set().union(*[days[day - dt.timedelta(days=n)][kind] for n in range(skip, skip + size) if day - dt.timedelta(days=n) in days.keys()])
            counts = [len(over(kind, 0)) for kind in ("events", "visitors", "starters", "finishers")]
            expected.add((day, size, *counts, len(over("visitors", 0) & over("visitors", size))))
    got = reach.rolling_reach(reach.daily_reach(frame(spark, rows)), (2, 7)).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_large_sets_are_within_two_percent(spark):
    raw = frame(spark, [event_row(1, "a", None, 0, "start")]).drop("event_id", "anonymous_id", "original_timestamp", "received_at")
    ids = spark.range(150_000).selectExpr(
        "id as event_id", "'v' || (id % 100000) as anonymous_id", "timestamp_seconds(1772323200 + (id div 100000) * 86400) as original_timestamp", "now() as received_at")
    last = reach.rolling_reach(reach.daily_reach(ids.crossJoin(raw)), (1, 2)).orderBy("event_date", "window_days").collect()[-2:]
    assert last[0].visitors == pytest.approx(50_000, rel=0.02) and last[0].returning == pytest.approx(50_000, rel=0.03)
    assert last[1].visitors == last[1].starters == pytest.approx(100_000, rel=0.02) and last[1].finishers == 0


def test_weights_are_poisson_and_depend_on_the_key():
    weights = lift.poisson_weights(np.arange(4000), 500)
    assert weights.mean() == pytest.approx(1, abs=0.01) and weights.var() == pytest.approx(1, abs=0.02)
    assert (lift.poisson_weights(np.array([7, 9]), 500) == weights[[7, 9]]).all()
    assert abs(np.corrcoef(weights[:50])[~np.eye(50, dtype=bool)]).max() < 0.25


def reminder(number, account, variant, **other):
    row = {f.name: None for f in REMINDERS.fields} | {
        "reminder_id": number, "user_id": account, "variant": variant, "channel": "sms", "dropoff_stage": "answer", "status": "sent", "sent_at": BASE} | other
    return tuple(row[f.name] for f in REMINDERS.fields)


def test_lift_and_its_interval(spark):
    rng, sent, events = np.random.default_rng(2), [], []
    shares = {"control": 0.3, "generic": 0.5, "rare": 0.5}
    hits = defaultdict(list)  # per variant, one entry per account: outcomes and reminders
    for account in range(640):
        variant = "rare" if account < 10 else ["control", "generic"][account % 2]
        copies, hit = 1 + account % 3, bool(rng.random() < shares[variant])
        sent += [reminder(10 * account + k, account, variant) for k in range(copies)]
        hits[variant].append((hit * copies, copies))
        events.append(event_row(account, f"v{account}", account, 48 * 3600 + (0 if hit else 1), "resume"))
        events.append(event_row(5000 + account, f"v{account}", account, 0, "finish"))  # at the reminder, not after it
    sent += sent[:50]
    got = {(r.outcome, r.variant, r.baseline): r for r in lift.reminder_variant_lift(spark.createDataFrame(sent, REMINDERS), frame(spark, events)).collect()}
    assert len(got) == 6
    a, b = np.array(hits["generic"]), np.array(hits["control"])
    r = got["resumed", "generic", "control"]
    assert (r.reminders, r.baseline_reminders) == (a[:, 1].sum(), b[:, 1].sum())
    assert (r.rate, r.baseline_rate) == (a[:, 0].sum() / a[:, 1].sum(), b[:, 0].sum() / b[:, 1].sum())
    everyone = np.concatenate([np.c_[x, np.full(len(x), v)] for v, x in enumerate((a, b, np.array(hits["rare"])))])
    lifts = []
    for _ in range(4000):
        drawn = everyone[rng.integers(0, len(everyone), len(everyone))]
        rate = [drawn[drawn[:, 2] == v][:, 0].sum() / drawn[drawn[:, 2] == v][:, 1].sum() for v in (0, 1)]
        lifts.append(rate[0] - rate[1])
    assert 0.01 <= np.mean(np.array(lifts) <= r.low) <= 0.04 and 0.01 <= np.mean(np.array(lifts) >= r.high) <= 0.04
    assert got["resumed", "rare", "generic"].low is None and got["resumed", "rare", "control"].high is None
    assert tuple(got["finished", "generic", "control"])[5:] == (0, 0, 0, 0, 0)

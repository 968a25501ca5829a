"""Approximate answers, the step model and the propensity score, against exact or held-out truth."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from stepwise.operators import activity, cleaning, paths, segments
from stepwise.plans import jobs
from stepwise.sources.tables import read_from
from tests.fixtures import event_row, frame


def test_approx_device_accounts_close_to_exact(spark, sf001):
    log = cleaning.clean_log(read_from(spark, sf001, "track_events"))
    exact = {r.device_type: r.accounts for r in segments.device_accounts(log).collect()}
    approx = {r.device_type: r.accounts for r in segments.approx_device_accounts(log).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_approx_daily_visitors_close_to_exact(spark, sf001):
    raw = read_from(spark, sf001, "track_events")
    key = ["event_date", "event"]
    exact = activity.daily_step_activity(raw).toPandas().set_index(key)
    approx = activity.approx_daily_visitors(raw).toPandas().set_index(key)
    joined = exact.join(approx, rsuffix="_approx", how="outer")
    assert (joined.events == joined.events_approx).all()
    assert ((joined.visitors_approx - joined.visitors).abs() <= 0.05 * joined.visitors).all()


def brute_force_finish_probability(sequences: list[list[str]]) -> dict[str, float]:
    counts: dict[tuple[str, str], int] = {}
    for seq in sequences:
        for a, b in zip(seq, seq[1:] + ["exit"]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    states = sorted({a for a, _ in counts} | {b for _, b in counts} | {"finish", "exit"})
    h = {s: 0.0 for s in states}
    h["finish"] = 1.0
    for _ in range(20000):
        for s in states:
            if s in ("finish", "exit"):
                continue
            out = {b: n for (a, b), n in counts.items() if a == s}
            total = sum(out.values())
            if total:
                h[s] = sum(n / total * h[b] for b, n in out.items())
    return h


def test_finish_probability_matches_brute_force(spark):
    # Made-up histories over roles and one unknown event name.
    histories = {
        "a": ["land", "start", "answer", "answer", "finish", "report"],
        "b": ["land", "start", "answer", "clicked_share_report"],
        "c": ["start", "answer", "resume", "answer", "finish"],
        "d": ["land", "land"],
        "e": ["start", "answer", "answer", "answer"],
    }
    rows, eid = [], 0
    for visitor, steps in histories.items():
        for i, step in enumerate(steps):
            eid += 1
            rows.append(event_row(eid, visitor, None, i, step))
    log = cleaning.clean_events(frame(spark, rows))
    got = {r.state: r for r in paths.finish_probability_by_step(log).collect()}
    role_of = {"clicked_share_report": "other"}
    sequences = [[role_of.get(s, s) for s in steps] for steps in histories.values()]
    expected = brute_force_finish_probability(sequences)
    for state, row in got.items():
        assert abs(row.finish_probability - expected[state]) < 1e-6, state
    assert got["answer"].visits == sum(s.count("answer") for s in histories.values())


def auc(labels, scores) -> float:
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    y = np.asarray(labels)
    n1, n0 = y.sum(), len(y) - y.sum()
    return (ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_finish_propensity_held_out_auc(spark, sf001):
    scored = jobs.finish_propensity(spark, sf001).toPandas()
    assert scored.finish_probability.between(0, 1).all()
    assert auc(scored.finished, scored.finish_probability) >= 0.75


def test_finish_propensity_does_not_read_the_log_again_for_scoring(spark, tmp_path):
    # Made-up visitors: one starts every other day of the month, and every second one finishes.
    rows = []
    for day in range(0, 30, 2):
        rows += [event_row(10 * day + i, f"v{day}", None, day * 86400 + i, step) for i, step in enumerate(["start", "answer", "finish"][: 2 + day // 2 % 2])]
    frame(spark, rows).write.parquet(str(tmp_path / "track_events.parquet"))
    scored = jobs.finish_propensity(spark, str(tmp_path))
    assert scored.inputFiles() == []
    assert {r.anonymous_id: r.finished for r in scored.collect()} == {"v20": 0, "v22": 1, "v24": 0, "v26": 1, "v28": 0}


def test_top_journeys_collapse_and_rank(spark):
    rows = []
    eid = 0
    # Made-up visitors: two share a path once repeats are collapsed.
    for visitor, steps in {"a": ["land", "start", "answer", "answer"], "b": ["land", "start", "answer"], "c": ["land"]}.items():
        for i, step in enumerate(steps):
            eid += 1
            rows.append(event_row(eid, visitor, None, i, step))
    top = paths.top_journeys(cleaning.clean_log(frame(spark, rows))).collect()
    assert [(r.rank, r.visitors) for r in top] == [(1, 2), (2, 1)]
    assert top[0].path.count("→") == 2 and abs(top[0].share - 2 / 3) < 1e-12



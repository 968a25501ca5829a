"""Ordered conversion, the finish curve and changes of completion, against plain calculations.

All histories and rates are made up.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics

import pytest

from stepwise.operators import cleaning, conversion
from tests.fixtures import BASE, event_row, frame
from tests.test_histories import STAGES, in_order, kept, made_up_rows

DAY = 86400


def shortest_span(events, stages):
    """Shortest time of one event per stage in order, by trying every first event."""
    spans = []
    for i, e in enumerate(events):
        if e["event"] != stages[0]:
            continue
        at, last = 1, e
        for f in events[i + 1:]:
            if at < len(stages) and f["event"] == stages[at]:
                at, last = at + 1, f
        if at == len(stages):
            spans.append((last["original_timestamp"] - e["original_timestamp"]).total_seconds())
    return min(spans, default=None)


@pytest.mark.parametrize("seed", [3, 4])
def test_ordered_funnel_equals_a_walk_through_every_history(spark, seed):
    rows = made_up_rows(seed, busy=400)
    histories, _ = in_order(spark, rows)
    clean = [events for events in histories.values() if kept(events)]
    clean = [events for events in clean if any(e["event"] in STAGES for e in events)]
    spans = [[shortest_span([e for e in events if e["original_timestamp"]], STAGES[:k]) for events in clean] for k in range(1, 6)]
    got = {(r.limit_hours, r.stage_no): r for r in conversion.ordered_funnel(cleaning.clean_log(frame(spark, rows))).collect()}
    assert len(got) == 15
    for hours in (1, 24, 168):
        before = len(clean)
        for k in range(1, 6):
            within = [s for s in spans[k - 1] if s is not None and s <= hours * 3600]
            r = got[hours, k]
            assert (r.stage, r.visitors) == (conversion.STAGES[k - 1], len(within))
            assert r.conversion_rate == (len(within) / before if before else None)
            assert r.median_seconds == (pytest.approx(statistics.median(within)) if within else None)
            before = len(within)
    assert got[168, 5].visitors > 1


def test_finish_curve_counts_recent_starters_as_not_finished_yet(spark):
    # Finishes after 2, 2 and 5 minutes; one watched for 3 minutes only, one for a day.
    minutes = [(0, 2), (0, 2.5), (0, 5), (2 * 1440 - 3, None), (1440, None)]
    rows = []
    for v, (start, end) in enumerate(minutes):
        rows.append(event_row(10 * v, f"v{v}", None, 60 * start, "start"))
        if end:
            rows.append(event_row(10 * v + 1, f"v{v}", None, 60 * (start + end), "finish"))
    rows += [event_row(90, "late", None, 2 * DAY, "start"), event_row(91, "v4", None, 2 * DAY, "finish"), event_row(92, "v4", None, -5, "land")]
    curve = conversion.finish_curve(*cleaning.clean_tables(frame(spark, rows)), BASE, BASE + dt.timedelta(days=2))
    got = [tuple(r) for r in curve.orderBy("minute").collect()]
    assert got[0] == (2, 5, 2, pytest.approx(0.4), pytest.approx(0.6 * math.sqrt(2 / 15)))
    assert got[1] == (5, 2, 1, pytest.approx(0.7), pytest.approx(0.3 * math.sqrt(2 / 15 + 1 / 2)))
    assert len(got) == 2


def test_everyone_finished_leaves_no_error_bar(spark):
    rows = [event_row(1, "a", None, 0, "start"), event_row(2, "a", None, 30, "finish")]
    curve = conversion.finish_curve(*cleaning.clean_tables(frame(spark, rows)), BASE, BASE + dt.timedelta(days=2))
    assert [tuple(r) for r in curve.collect()] == [(0, 1, 1, 1.0, None)]


def cost(starters, completed, firsts):
    total = 0.0
    for a, b in itertools.pairwise([*firsts, len(starters)]):
        n, k = sum(starters[a:b]), sum(completed[a:b])
        total += 2 * math.log(sum(starters)) - 2 * sum(x * math.log(x / n) for x in (k, n - k) if x)
    return total


@pytest.mark.parametrize("seed", range(12))
def test_periods_have_the_lowest_cost_of_all_splits(seed):
    rng = random.Random(seed)
    starters = [rng.choice([1, 5, 40, 300]) for _ in range(8)]
    completed = [round(n * (rng.choice([0.2, 0.7]) if seed % 3 else 0.4)) for n in starters]
    splits = [[0, *c] for size in range(8) for c in itertools.combinations(range(1, 8), size)]
    best = min(splits, key=lambda s: (round(cost(starters, completed, s), 9), len(s), s))
    assert conversion.steady_periods(starters, completed) == best


def test_a_planted_change_is_found_and_a_steady_series_kept_whole(spark):
    rows = []
    for day, v in itertools.product(range(6), range(60)):
        start, rate = day * DAY + v, 0.3 if day < 4 else 0.8
        rows.append(event_row(len(rows), f"{day}-{v}", None, start, "start"))
        if v < 60 * rate:  # finished in time, or a second too late
            rows.append(event_row(len(rows), f"{day}-{v}", None, start + DAY, "finish"))
        else:
            rows.append(event_row(len(rows), f"{day}-{v}", None, start + DAY + 1, "finish"))
    tables = cleaning.clean_tables(frame(spark, rows))
    first = BASE.date()
    day = lambda n: first + dt.timedelta(days=n)
    got = [tuple(r) for r in conversion.completion_changes(*tables, first, day(9)).orderBy("period_no").collect()]
    assert got == [(1, day(0), day(3), 240, 72, 0.3, None), (2, day(4), day(5), 120, 96, 0.8, pytest.approx(0.5))]
    assert [tuple(r) for r in conversion.completion_changes(*tables, first, day(3)).collect()] == [(1, day(0), day(3), 240, 72, 0.3, None)]
    assert conversion.completion_changes(*tables, day(20), day(21)).count() == 0

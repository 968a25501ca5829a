from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stepwise.operators import cleaning, events
from stepwise.operators.events import first_copies
from stepwise.operators.sequence import number_rows
from stepwise.functions.columns import sort_columns
from tests.fixtures import edge_log, event_row, frame


def ids(df, col="anonymous_id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_carryover_and_entry(spark):
    raw = edge_log(spark)
    assert ids(cleaning.carryover_visitors(raw)) == ["v8"]
    # v9's tie at one instant is broken by event id: the answer comes first.
    assert ids(cleaning.entry_cohort(raw)) == sorted(["v1", "v2", "v3", "v4", "v5", "v6", "v7", "v8", "v10"])


def test_clean_log_rows(spark):
    log = cleaning.clean_events(edge_log(spark)).collect()
    assert len(log) == 25
    assert sorted({r.anonymous_id for r in log}) == sorted(["v1", "v2", "v3", "v4", "v5", "v6", "v7", "v10"])
    v3 = sorted((r.event_order, r.event_id) for r in log if r.anonymous_id == "v3")
    assert v3 == [(1, 14), (2, 13), (3, 12)]


def test_cleaning_is_idempotent(spark):
    once = cleaning.clean_events(edge_log(spark)).drop("event_order")
    twice = cleaning.clean_events(once).drop("event_order")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_finish_then_start_is_kept(spark):
    rows = [event_row(1, "a", None, 0, "land"), event_row(2, "a", None, 5, "finish"), event_row(3, "a", None, 9, "start")]
    assert ids(cleaning.clean_log(frame(spark, rows))) == ["a", "a", "a"]


def test_odd_rows_pass_through(spark):
    rows = [
        event_row(1, "b", None, None, "land"),  # NULL time sorts first
        event_row(2, "b", None, 3, None),  # NULL event name
        event_row(3, "b", None, 4, "Attempted_Question "),  # unknown spelling
        event_row(4, "b", None, 5, "start", context_locale="hi-IN"),
        event_row(4, "b", None, 5, "start", received_delay=9.0),  # late copy
    ]
    log = cleaning.clean_events(frame(spark, rows)).orderBy("event_order").collect()
    assert [r.event_id for r in log] == [1, 2, 3, 4]
    assert log[-1].context_locale == "hi-IN"


def test_first_copy_is_earliest_arrival(spark):
    rows = [
        event_row(7, "c", None, 1, "start", action="late", received_delay=50),
        event_row(7, "c", None, 1, "start", action="early", received_delay=2),
        event_row(7, "c", None, 1, "start", action="early", received_delay=2),
    ]
    out = first_copies(frame(spark, rows)).collect()
    assert [r.action for r in out] == ["early"]


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_numbering_matches_window_with_hot_key(spark, partitions):
    rng = random.Random(partitions)
    rows = []
    for i in range(1, 1500):
        visitor = "hot" if rng.random() < 0.6 else (None if rng.random() < 0.05 else f"v{rng.randint(1, 40)}")
        seconds = None if rng.random() < 0.03 else rng.randint(0, 500)
        rows.append(event_row(i, visitor, None, seconds, "answer"))
    df = frame(spark, rows).select("event_id", "anonymous_id", "original_timestamp")
    ours = number_rows(df, "anonymous_id", sort_columns(), "k", partitions)
    w = Window.partitionBy("anonymous_id").orderBy(*sort_columns())
    expected = df.withColumn("k", F.row_number().over(w).cast("long"))
    assert sorted(ours.collect()) == sorted(expected.collect())


def test_event_sequence_keeps_null_visitor_group(spark):
    seq = cleaning.event_sequence(edge_log(spark)).filter(F.col("anonymous_id").isNull()).collect()
    assert [(r.event_id, r.event_order) for r in seq] == [(31, 1)]


@pytest.mark.parametrize("sent", [0, 1000])
def test_copies_that_differ_in_visitor_or_time_are_reduced_alike(spark, monkeypatch, sent):
    monkeypatch.setattr(events, "SENT_IDS", sent)
    rng = random.Random(3)
    at = lambda minutes: dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    # Made-up copies: of one event, with other visitors, times and arrivals, or missing values.
    rows = [(rng.randrange(150), rng.choice(["a", "b", None]), rng.choice([None, at(0), at(1), at(40)]), at(rng.randrange(3)), rng.choice("xy")) for _ in range(400)]
    rows += [(1000 + i, "a", at(i), at(i), "x") for i in range(50)] * 2
    raw = spark.createDataFrame(rows, "event_id long, anonymous_id string, original_timestamp timestamp, received_at timestamp, event string")
    placed = events.first_copies_in_pieces(raw).drop("_piece")
    assert sorted(map(str, placed.collect())) == sorted(map(str, events.first_copies(raw).collect()))


def test_a_visitors_events_are_summed_up_before_they_move(spark, tmp_path):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up histories: one visitor does 2000 things within a quarter hour.
    rows = [(i, "a", at + dt.timedelta(milliseconds=i), at, "x") for i in range(2000)]
    raw = spark.createDataFrame(rows, "event_id long, anonymous_id string, original_timestamp timestamp, received_at timestamp, event string")
    placed = events.first_copies_in_pieces(raw)
    assert placed.select(F.spark_partition_id()).distinct().count() == 1

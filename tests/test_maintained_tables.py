"""Stored tables stay right when deliveries repeat, overlap or come in any order."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest

from stepwise.operators import schedules
from stepwise.operators.cleaning import clean_summary
from stepwise.sources import ingest
from stepwise.sources.tables import SCHEMAS
from stepwise.streaming import alerts
from stepwise.streaming import profile as stream_profile
from tests.fixtures import event_row, frame


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def booking(number: int, version: int, op: str = "update") -> tuple:
    when = dt.datetime(2026, 3, version, tzinfo=dt.timezone.utc)
    values = {"schedule_id": number, "version": version, "op": op, "user_id": number * 10, "anonymous_id": f"v{number}",
              "scheduled_for": None if op == "delete" else when, "user_timezone": None, "phone_reminder": False, "status": "scheduled", "updated_at": when}
    return tuple(values[f] for f in SCHEMAS["test_schedules"].fieldNames())


def test_bookings_merge_in_any_split_and_order(spark, tmp_path):
    # Made-up bookings: 1 is changed twice, 2 is deleted, 3 stays.
    batches = [[booking(1, 1, "insert"), booking(2, 1, "insert")], [booking(1, 3), booking(2, 2, "delete")], [booking(1, 2), booking(3, 1, "insert")]]
    for k, order in enumerate(itertools.islice(itertools.permutations(batches), 0, None, 2)):
        root = str(tmp_path / str(k))
        for rows in [*order, order[0]]:
            live = schedules.apply_changes(spark, root, spark.createDataFrame(rows, SCHEMAS["test_schedules"]))
        assert sorted((r.schedule_id, r.version) for r in live.collect()) == [(1, 3), (3, 1)]


def test_second_delivery_keeps_earlier_rejected_rows(spark, tmp_path):
    # Made-up rows: a rejected message in each delivery of one arrival day.
    first = frame(spark, [event_row(1, None, None, 0, "start"), event_row(2, "a", None, 5, "start")])
    second = frame(spark, [event_row(3, None, None, 9, "land"), event_row(2, "a", None, 5, "start")])
    events, rejected = str(tmp_path / "events"), str(tmp_path / "rejected")
    for delivery in (first, second, second):
        stored = ingest.ingest_track_events(spark, delivery, events, rejected)
    assert [r.event_id for r in stored.collect()] == [2]
    assert sorted(r.event_id for r in spark.read.parquet(rejected).collect()) == [1, 3]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_ingest_keeps_one_copy_whatever_its_date(spark, tmp_path, order):
    # Made-up rows: the two copies of event 1 carry different dates; the first-arrived one counts.
    day = 86400
    parts = [
        frame(spark, [event_row(1, "a", None, 2 * day, "start", received_delay=1.0)]),
        frame(spark, [event_row(1, "a", None, day, "start", received_delay=3.0 * day), event_row(2, "b", None, 0, "land")]),
    ]
    for part in order:
        stored = ingest.ingest_track_events(spark, parts[part], str(tmp_path / "events"), str(tmp_path / "rejected"))
    assert sorted((r.event_id, r.event_date.day) for r in stored.collect()) == [(1, 3), (2, 1)]


def test_alerts_once_per_idle_spell_and_never_after_a_finish(spark, tmp_path):
    # Made-up visitors: "idle" stops; "done" finishes, but that message is the last to arrive before the clock moves on.
    day, root = 86400, str(tmp_path)
    batches = [
        [event_row(1, "idle", None, 0, "start"), event_row(2, "done", None, 0, "start")],
        [event_row(3, "done", None, 60, "finish")],
        [event_row(4, "other", None, 2 * day, "land")],
        [event_row(5, "other", None, 3 * day, "land")],
    ]
    for number, rows in enumerate(batches):
        alerts.apply_alert_batch(root, frame(spark, rows), number)
    alerts.apply_alert_batch(root, frame(spark, batches[-1]), len(batches) - 1)  # a replay repeats nothing
    found = spark.read.parquet(os.path.join(root, "alerts")).collect()
    assert [(r.anonymous_id, r.dropoff_stage) for r in found] == [("idle", "answer")]


def test_a_late_event_alerts_no_spell_twice(spark, tmp_path):
    # Made-up visitor: idle for two days but for an hour that is reported late, then back and idle again.
    hour, root = 3600, str(tmp_path)
    batches = [
        [event_row(1, "a", None, 0, "start"), event_row(2, "b", None, 48 * hour, "land")],
        [event_row(3, "a", None, hour, "answer", received_delay=48 * hour)],
        [event_row(4, "a", None, 50 * hour, "answer"), event_row(5, "b", None, 90 * hour, "land")],
    ]
    for number, rows in enumerate(batches):
        alerts.apply_alert_batch(root, frame(spark, rows), number)
    found = spark.read.parquet(os.path.join(root, "alerts")).orderBy("alert_at").collect()
    assert [(r.anonymous_id, (r.last_seen - dt.datetime(2026, 3, 1)).total_seconds()) for r in found] == [("a", 0), ("a", 50 * hour)]


def test_streams_read_a_table_stored_as_a_folder(spark, tmp_path):
    rows = [event_row(i, f"v{i}", None, i, "start") for i in range(6)]
    frame(spark, rows).repartition(3).write.parquet(str(tmp_path / "in" / "track_events.parquet"))
    stream_profile.run_profile_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert stream_profile.current_profile(spark, str(tmp_path / "out")).count() == 6

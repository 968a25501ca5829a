"""Streaming and incremental jobs equal their batch results, across batch splits and restarts."""

from __future__ import annotations

import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.operators import profile
from stepwise.operators import profile_upsert
from stepwise.operators.events import first_copies
from stepwise.sources import ingest
from stepwise.sources.tables import read_from
from stepwise.streaming import alerts, hourly
from stepwise.streaming import ingest as stream_ingest
from stepwise.streaming import profile as stream_profile


@pytest.fixture(scope="module")
def split_input(spark, sf0001, tmp_path_factory):
    """The smallest sample log split into five files, in shuffled row order."""
    folder = str(tmp_path_factory.mktemp("split"))
    raw = read_from(spark, sf0001, "track_events")
    shuffled = raw.withColumn("_part", F.pmod(F.xxhash64("event_id", "received_at"), F.lit(5)))
    for i in range(5):
        shuffled.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/tmp{i}")
        part = [f for f in os.listdir(f"{folder}/tmp{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/tmp{i}/{part}", f"{folder}/track_events_{i}.parquet")
    return folder, raw


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_ingest_survives_restart(spark, split_input, tmp_path):
    folder, raw = split_input
    root = str(tmp_path)
    args = (spark, folder, f"{root}/events", f"{root}/quarantine", f"{root}/checkpoint")
    stream_ingest.stream_ingest(*args, files_per_batch=2)  # first run stops after what is available
    again = stream_ingest.stream_ingest(*args, files_per_batch=1)  # restart: nothing new, nothing doubled
    expected = ingest.valid_events(raw).select(*again.columns)
    assert again.count() == expected.count() == again.select("event_id").distinct().count()
    assert sorted(r.event_id for r in again.collect()) == sorted(r.event_id for r in expected.collect())
    rejected = stream_ingest.read_quarantine(spark, f"{root}/quarantine")
    assert rejected.count() == ingest.quarantine_rows(raw).count()


def test_hourly_counts_equal_batch(spark, split_input, tmp_path):
    folder, raw = split_input
    out = hourly.run_hourly_counts(spark, folder, str(tmp_path), files_per_batch=2)
    expected = hourly.hourly_counts(hourly.accepted_rows(first_copies(raw)))
    assert sorted_rows(out) == sorted_rows(expected)


def test_profile_upsert_ignores_replays(spark, sf0001, tmp_path):
    raw = read_from(spark, sf0001, "track_events")
    root = str(tmp_path)
    day = F.to_date("received_at")
    days = sorted(r[0] for r in raw.select(day).distinct().collect())
    for d in days[:5]:
        profile_upsert.apply_batch(spark, root, d.isoformat(), raw.filter(day == F.lit(d)))
    assert not profile_upsert.apply_batch(spark, root, days[2].isoformat(), raw.filter(day == F.lit(days[2])))
    stored = profile_upsert.upsert_by_arrival_day(spark, raw, root)
    assert sorted_rows(stored) == sorted_rows(profile.visitor_profile(raw))


def test_profile_upsert_merges_a_batch_with_the_latest_few(spark, tmp_path):
    from tests.fixtures import event_row, frame

    # Made-up rows: each batch has a visitor of its own, and one who comes every time.
    root = str(tmp_path)
    batches = [frame(spark, [event_row(2 * n, f"v{n}", None, n, "land"), event_row(2 * n + 1, "all", None, n, "answer")]) for n in range(1, 8)]
    for n, batch in enumerate(batches, 1):
        assert profile_upsert.apply_batch(spark, root, f"day{n}", batch)
    held = [spark.read.parquet(f"{root}/state/v={n}").count() - 1 for n in range(1, 8)]
    assert held == [1, 2, 1, 4, 1, 2, 1]
    every = reduce(DataFrame.unionByName, batches)
    assert sorted_rows(profile_upsert.stored_profile(spark, root)) == sorted_rows(profile.visitor_profile(every))


def test_profile_upsert_searches_waiting_days_together(spark, tmp_path, monkeypatch):
    from tests.fixtures import event_row, frame

    # Made-up rows: event 1 comes again on the third day under another visitor, event 2 twice on one
    # day, event 3 has neither visitor, time nor name, event 5 only a visitor; 4 and 6 arrive in the second delivery.
    day = 86400
    first = frame(spark, [
        event_row(1, "a", None, 0, "land"), event_row(1, "b", None, 0, "finish", received_delay=2 * day),
        event_row(2, "a", None, day, "start"), event_row(2, "a", None, day, "start"),
        event_row(3, None, None, None, None), event_row(5, "b", None, None, None, received_delay=2 * day),
    ])
    second = first.unionByName(frame(spark, [
        event_row(4, "a", None, 3 * day, "answer"), event_row(1, "c", None, 4 * day, "land"), event_row(6, "b", None, 5 * day, "start"),
    ]))
    searches = []
    monkeypatch.setattr(profile_upsert, "first_copies", lambda rows: searches.append(1) or first_copies(rows))
    for log, searched in ((first, 1), (first, 1), (second, 2), (second, 2)):
        stored = profile_upsert.upsert_by_arrival_day(spark, log, str(tmp_path))
        assert sorted_rows(stored) == sorted_rows(profile.visitor_profile(log))
        assert len(searches) == searched
    assert sorted(p.name for p in tmp_path.iterdir()) == ["commits", "ids", "state"]
    assert len(list((tmp_path / "commits").glob("2026*@*"))) == 6


def test_alerts_fire_for_idle_unfinished(spark, tmp_path):
    from tests.fixtures import event_row, frame

    # Made-up visitors: "idle" starts and stops; "done" finishes; "late" moves the clock on.
    rows = [
        event_row(1, "idle", 5, 0, "start"),
        event_row(2, "idle", 5, 60, "answer"),
        event_row(3, "done", None, 0, "start"),
        event_row(4, "done", None, 90, "finish"),
        event_row(5, "late", None, 5 * 86400, "land"),
    ]
    folder = str(tmp_path / "in")
    frame(spark, rows).coalesce(1).write.parquet(folder)
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            os.rename(f"{folder}/{f}", f"{folder}/track_events_0.parquet")
    out = alerts.run_alerts(spark, folder, str(tmp_path / "out"), idle_hours=24).collect()
    assert [(r.anonymous_id, r.user_id, r.dropoff_stage) for r in out] == [("idle", 5, "finish")]


def test_first_copies_used_by_ingest(spark, sf0001):
    raw = read_from(spark, sf0001, "track_events")
    assert ingest.valid_events(raw).count() == first_copies(raw.filter(ingest.rejection_reason().isNull())).count()


def test_profile_batch_replay_and_differing_copies(spark, tmp_path):
    from tests.fixtures import event_row, frame

    # Made-up rows: event 1 has two copies that differ in name and time; the copy that
    # arrived first (a start) must be the one counted.  Event 2 repeats in batch 1.
    first = frame(
        spark,
        [
            event_row(1, "a", None, 50, "answer", received_delay=9.0),
            event_row(1, "a", None, 10, "start", received_delay=1.0),
            event_row(2, "a", None, 20, "answer"),
        ],
    )
    second = frame(spark, [event_row(2, "a", None, 20, "answer"), event_row(3, "a", None, 30, "finish")])
    root = str(tmp_path / "profile")
    stream_profile.apply_profile_batch(spark, root, first, 0)
    stream_profile.apply_profile_batch(spark, root, second, 1)
    stream_profile.apply_profile_batch(spark, root, second, 1)  # a replayed batch changes nothing
    got = stream_profile.current_profile(spark, root).collect()
    want = profile.visitor_profile(first.unionByName(second))
    assert sorted_rows(stream_profile.current_profile(spark, root)) == sorted_rows(want)
    assert len(got) == 1 and got[0].event_count == 3 and got[0].start_count == 1 and got[0].answer_count == 1

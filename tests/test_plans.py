"""The physical plans have the shape the operators promise."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stepwise import session
from stepwise.operators import attempts, cleaning, paths
from stepwise.operators.events import first_copies
from stepwise.plans import jobs, report
from stepwise.sources.tables import read_from

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_dropped_before_the_shuffle(spark, sf001):
    text = plan(first_copies(read_from(spark, sf001, "track_events")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_clean_events_need_one_copy_of_the_log_and_no_python(spark, sf001):
    text = plan(cleaning.clean_events(read_from(spark, sf001, "track_events")))
    assert not any(node in text for node in PYTHON_NODES), text
    moved = {line.split("Exchange", 1)[1] for line in text.splitlines() if "Exchange hashpartitioning(event_id" in line}
    assert len({re.sub(r"#\d+L?|plan_id=\d+", "", m) for m in moved}) == 1


def test_abandoned_events_come_from_one_copy_of_the_log(spark, sf001):
    read = re.findall(r"FileScan parquet \[(.*?)\]", plan(jobs.abandoned_events(spark, sf001)))
    assert len({re.sub(r"#\d+L?", "", columns) for columns in read}) == 1


def test_visitor_summary_pre_aggregates_before_its_shuffle(spark, sf001):
    text = plan(cleaning.clean_summary(read_from(spark, sf001, "track_events")))
    assert "partial_count" in text or "partial_min_by" in text


def test_window_match_equals_a_pairwise_check(spark):
    import datetime as dt
    import random

    from stepwise.functions.frames import flag_match_within

    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    span = dt.timedelta(hours=2)
    # Made-up points and event times, with times placed exactly on window edges and
    # bucket boundaries, a hot key, NULL keys and NULL times.
    points, others = [], []
    for i in range(300):
        key = rng.choice([None, 1, 2, 3, 3, 3])
        start = None if rng.random() < 0.05 else base + dt.timedelta(minutes=rng.randrange(0, 2000))
        points.append((i, key, start))
    for j in range(400):
        key = rng.choice([None, 1, 2, 3, 3, 3, 3])
        ref = rng.choice(points)[2] or base
        offset = rng.choice([dt.timedelta(0), span, -dt.timedelta(microseconds=1), span + dt.timedelta(microseconds=1)])
        t = ref + offset if rng.random() < 0.5 else base + dt.timedelta(seconds=rng.randrange(0, 130000))
        others.append((key, None if rng.random() < 0.05 else t))
    p = spark.createDataFrame(points, "id int, k int, s timestamp")
    o = spark.createDataFrame(others, "ok int, t timestamp")
    for include_start in (True, False):
        got = {
            r.id: r.hit
            for r in flag_match_within(p, "k", F.col("s"), span, o, "ok", "t", "hit", include_start).collect()
        }
        want = {}
        for i, key, start in points:
            hit = False
            if key is not None and start is not None:
                for ok, t in others:
                    if ok == key and t is not None and (t >= start if include_start else t > start) and t <= start + span:
                        hit = True
                        break
            want[i] = hit
        assert any(want.values()) and not all(want.values())
        assert got == want


def test_exact_median_equals_percentile(spark):
    import random

    from stepwise.functions.frames import exact_median

    rng = random.Random(11)
    # Made-up values: a hot group, heavy ties on one value, NULL values, a NULL
    # group, and groups of one and two values.
    rows = [("hot", float(rng.choice([5, 5, 5, 7, rng.randrange(0, 50)]))) for _ in range(3000)]
    rows += [("wide", rng.uniform(-100, 100)) for _ in range(501)]
    rows += [("even", float(i)) for i in range(10)]
    rows += [("one", 3.5), ("two", 1.0), ("two", 4.0), ("nulls", None), ("nulls", 2.0), (None, 9.0), (None, 1.0)]
    rows += [("only_null", None), ("edge", float("inf")), ("edge", 1e300), ("edge", float("nan")), ("apart", 0.0), ("apart", 1e9)]
    df = spark.createDataFrame(rows, "g string, v double")
    want = {r.g: r.m for r in df.groupBy("g").agg(F.percentile("v", 0.5).alias("m")).collect() if r.m is not None}
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    assert got == pytest.approx(want)


def test_numbering_partitions_follow_the_input(spark, sf001, monkeypatch):
    from stepwise.operators import sequence

    log = spark.read.parquet(f"{sf001}/track_events.parquet").select("event_id").distinct()
    assert sequence.range_partitions(log) == 4
    monkeypatch.setattr(sequence, "PARTITION_BYTES", 10_000)
    assert sequence.range_partitions(log) > 4


def test_shuffle_partitions_follow_the_size_of_the_log(spark, tmp_path, monkeypatch):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    path = str(tmp_path / "track_events.parquet")
    spark.range(20_000).write.parquet(path)
    session.prepare(spark, path)
    assert int(spark.conf.get(key)) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(session, "PARTITION_BYTES", 1000)
    session.prepare(spark, path + "*")
    partitions = int(spark.conf.get(key))
    spark.conf.unset(key)
    assert partitions == -(-session.stored_bytes(spark, path) // 1000) > 20


def merged_bytes(spark) -> int:
    return int(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))


@pytest.mark.parametrize("job", [jobs.dropoff_patterns, jobs.abandoned_events])
def test_jobs_that_sort_events_repeatedly_merge_less_into_a_task(spark, sf0001, job):
    job(spark, sf0001)
    assert merged_bytes(spark) == session.SORTED_BYTES < session.MERGED_BYTES
    session.prepare(spark)
    assert merged_bytes(spark) == session.MERGED_BYTES


def test_analyses_of_stored_events_leave_them_in_place(spark, sf001, tmp_path):
    raw = read_from(spark, sf001, "track_events")
    for name in ("stored_once", "stored_again"):  # a later run replaces the files of an earlier one
        events = report.store_events(spark, cleaning.judged_events(raw), str(tmp_path / "events"), name)
    log = events.filter("clean").drop("clean")
    assert log.count() == cleaning.clean_log(raw).count()
    for df in (attempts.visitor_sessions(log), attempts.test_attempts(log), paths.step_transitions(log)):
        assert "Exchange hashpartitioning(anonymous_id, _piece" not in re.sub(r"#\d+L?", "", plan(df))
    for name in ("stored_once", "stored_again"):
        spark.sql(f"DROP TABLE {name}")

"""Hand-checked answers on the edge log."""

from __future__ import annotations

from pyspark.sql import functions as F

from stepwise.operators import cleaning, engagement, paths, profile, resumption, segments
from tests.fixtures import NAMES, edge_log, event_row, frame


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_resumers(spark):
    status = profile.attempt_status(cleaning.clean_summary(edge_log(spark)))
    assert one(resumption.resumed_finished(status)) == (1, 1, 1, 1)
    assert one(resumption.resumed_unfinished(status)) == (1, 0, 1, 0)


def test_answer_buckets(spark):
    summary = cleaning.clean_summary(edge_log(spark))
    assert one(engagement.answer_buckets(summary, 1)) == (1, 0, 0)
    assert one(engagement.answer_buckets(summary, 0)) == (3, 0, 0)


def test_answer_bucket_edges(spark):
    rows, eid = [], 0
    for n, visitor in [(9, "a"), (10, "b"), (28, "c"), (29, "d"), (54, "e"), (55, "f")]:
        eid += 1
        rows.append(event_row(eid, visitor, None, 0, "start"))
        for i in range(n):
            eid += 1
            rows.append(event_row(eid, visitor, None, 1 + i, "answer"))
        eid += 1
        rows.append(event_row(eid, visitor, None, 100, "finish"))
    summary = cleaning.clean_summary(frame(spark, rows))
    assert one(engagement.answer_buckets(summary, 1)) == (1, 2, 2)
    detail = engagement.answer_depth_detail(summary).collect()
    assert [r.answer_count for r in detail] == [54, 29, 28, 10, 9]


def test_bounces(spark):
    summary = cleaning.clean_summary(edge_log(spark))
    got = sorted(tuple(r) for r in engagement.bounce_visitors(summary).collect())
    assert got == [("v6", 1), ("v7", 2)]
    hist = sorted(tuple(r) for r in engagement.bounce_histogram(engagement.bounce_visitors(summary)).collect())
    assert hist == [(1, 1), (2, 1)]


def test_device_accounts(spark):
    log = cleaning.clean_log(edge_log(spark))
    got = {r.device_type: r.accounts for r in segments.device_accounts(log).collect()}
    assert got == {"smart_phone": 2, "tablet/smallpc": 2, "pc": 2, None: 0}


def test_journeys_read_raw(spark):
    rows = {r.anonymous_id: r for r in paths.user_journeys(edge_log(spark)).collect()}
    assert len(rows) == 11
    land, start, answer = "viewed_test_landing_page", "attempted_starting_test", "attempted_question"
    assert rows["v3"].journey == f"{land} → {start} → {answer}"
    assert rows["v9"].journey == f"{answer} → {land}"
    assert rows[None].event_count == 0


def test_step_transitions_law(spark):
    log = cleaning.clean_events(edge_log(spark))
    total = paths.step_transitions(log).agg(F.sum("transitions")).first()[0]
    assert total == log.count() - log.select("anonymous_id").distinct().count()


def test_step_transitions_cross_pieces_and_keep_events_without_a_name(spark):
    # Made-up rows: the third event comes an hour after the second, which has no name.
    rows = [event_row(1, "x", None, 0, "land"), event_row(2, "x", None, 5, None), event_row(3, "x", None, 3605, "start")]
    got = {(r.from_event, r.to_event, r.transitions) for r in paths.step_transitions(cleaning.clean_events(frame(spark, rows))).collect()}
    assert got == {(NAMES["land"], None, 1), (None, NAMES["start"], 1)}


def test_resume_gap_bands(spark):
    got = {r.anonymous_id: (r.gap_seconds, r.gap_band) for r in resumption.resume_gap(cleaning.clean_log(edge_log(spark))).collect()}
    assert got == {"v5": (100, "[0,3600)"), "v6": (5, "[0,3600)")}
    # Made-up raw rows: a resume as first event, a resume after an untimed event,
    # and a second resume that must not replace the first.
    rows = [
        event_row(1, "r1", None, 0, "resume"),
        event_row(2, "r2", None, None, "land"),
        event_row(3, "r2", None, 10, "resume"),
        event_row(4, "r3", None, 0, "land"),
        event_row(5, "r3", None, 90000, "resume"),
        event_row(6, "r3", None, 90001, "resume"),
    ]
    got = {r.anonymous_id: (r.gap_seconds, r.gap_band) for r in resumption.resume_gap(frame(spark, rows)).collect()}
    assert got == {"r1": (None, "none"), "r2": (None, "unknown"), "r3": (90000, "[86400,604800)")}


def test_locale_parts(spark):
    from stepwise.functions.columns import locale_parts

    values = ["en_in", " EN-us ", "fr", "", None, "12-x"]
    df = spark.createDataFrame([(v,) for v in values], "loc string")
    lang, region = locale_parts("loc")
    got = [tuple(r) for r in df.select(lang, region).collect()]
    unknown = "unknown"
    assert got == [("en", "IN"), ("en", "US"), ("fr", unknown), (unknown, unknown), (unknown, unknown), (unknown, unknown)]


def test_section_break_counts_only_starters(spark):
    questions = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 2), (4, 3)], "question_sequence int, section int"
    )
    # Made-up rows: a answers through the first break and stops; b crosses both
    # breaks; c answers question 2 without ever starting.
    rows = [event_row(1, "a", None, 0, "start")]
    rows += [event_row(1 + i, "a", None, i, "answer", question_sequence=q) for i, q in [(1, 1), (2, 2)]]
    rows += [event_row(10, "b", None, 0, "start")]
    rows += [event_row(10 + i, "b", None, i, "answer", question_sequence=q) for i, q in [(1, 2), (2, 3), (3, 4)]]
    rows += [event_row(20, "c", None, 0, "land"), event_row(21, "c", None, 1, "answer", question_sequence=2)]
    log = cleaning.clean_log(frame(spark, rows))
    out = engagement.section_break_dropoff(log, cleaning.clean_summary(frame(spark, rows)), questions)
    got = {r.section: (r.last_question, r.next_question, r.starters, r.reached, r.left) for r in out.collect()}
    assert got == {1: (2, 3, 2, 2, 1), 2: (3, 4, 2, 1, 0)}


def test_answer_gaps_pair_each_answer_with_the_previous_one(spark):
    # Made-up rows: x answers three questions, the middle one without a time; y one.
    rows = [event_row(1, "x", None, 0, "start")]
    rows += [
        event_row(2, "x", None, 10, "answer", question_sequence=1),
        event_row(3, "x", None, None, "answer", question_sequence=2),
        event_row(4, "x", None, 25, "answer", question_sequence=3),
        event_row(5, "x", None, 31, "answer", question_sequence=2),
        event_row(6, "y", None, 3, "answer", question_sequence=1),
    ]
    gaps = {r.event_id: r.gap_seconds for r in engagement.answer_gaps(frame(spark, rows), partitions=3).collect()}
    # The untimed answer sorts first in x's history, so it precedes question 1.
    assert gaps == {2: None, 4: 15, 5: 6}

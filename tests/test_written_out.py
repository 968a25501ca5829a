"""Every expected row written out, for one small log with four visitors.

All rows, accounts, reminders and bookings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from stepwise.config import DEFAULT_ROLES as R
from stepwise.config import PC, PHONE, TABLET
from stepwise.operators import activity, cleaning, cohorts, engagement, profile, resumption, schedules, segments
from stepwise.plans import report
from stepwise.sources.ingest import load_reminders
from stepwise.sources.tables import REMINDERS, SCHEMAS
from tests.fixtures import BASE, event_row, frame

DAY = 86400
SUNDAY = BASE.date()


def answer(number, kind, seconds, retry):
    return {"question_sequence": number, "question_type": kind, "time_taken": seconds, "is_retrying": retry}


def source(domain, reason):
    return {"context_page_initial_referring_domain": domain, "candidate_reason_to_join": reason}


# a finishes on a phone and returns on a computer; b stops after an answer; c stops at once;
# d, on b's account, finishes after an hour.
ROWS = [
    event_row(1, "a", 1, 0, "start", 360, **source("WWW.Searchly.Test", "\tNew  JOB ")),
    event_row(2, "a", 1, 10, "answer", 360, **answer(1, "likert_5", 4.0, False)),
    event_row(3, "a", 1, 20, "answer", 360, **answer(2, "likert_5", 6.0, True)),
    event_row(4, "a", 1, 100, "finish", 360),
    event_row(5, "a", 1, 110, "report", 360),
    event_row(6, "a", 1, 2 * DAY, "land", 1920),
    event_row(7, "b", 2, 0, "start", 360, **source("searchly.test.", "new job")),
    event_row(8, "b", 2, 5, "answer", 360, **answer(1, "likert_5", 9.0, None)),
    event_row(9, "b", 2, 7, "answer", 360, **answer(3, "ranking", -1.0, False)),
    event_row(10, "c", None, 50, "start", None, **source("$direct", "Other: moving away")),
    event_row(11, "d", 2, 0, "start", 800),
    event_row(12, "d", 2, 3600, "resume", 800),
    event_row(13, "d", 2, 3600, "finish", 800),
]


@pytest.fixture(scope="module")
def clean(spark):
    log, summary = cleaning.clean_tables(frame(spark, ROWS))
    return log.cache(), summary.cache()


@pytest.fixture(scope="module")
def questions(spark):
    return spark.createDataFrame(
        [(1, 1, "likert_5"), (2, 1, "likert_5"), (3, 2, "ranking"), (4, 2, "ranking")],
        "question_sequence int, section int, question_type string",
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, expected):
    assert rows(df) == sorted(expected, key=repr)


@pytest.mark.parametrize("grain, cohort, later", [("day", SUNDAY, 2), ("week", SUNDAY - dt.timedelta(days=6), 1), ("month", SUNDAY, None)])
def test_start_cohorts(clean, grain, cohort, later):
    log, summary = clean
    members = cohorts.action_cohorts(summary, grain=grain)
    same(members.select("anonymous_id", "cohort"), [(v, cohort) for v in "abcd"])
    expected = [(cohort, 0, 4, 4, 1.0)] + ([(cohort, later, 4, 1, 0.25)] if later else [])
    same(cohorts.cohort_retention(log, members, grain), expected)


def test_progress_of_starters(clean, questions):
    log, summary = clean
    same(engagement.milestone_completion(log, summary, (1, 2, 3)), [(1, 2, 0.5), (2, 2, 0.5), (3, 0, 0.0)])
    same(engagement.section_completion(log, summary, questions), [(1, 2, 4, 1, 0.25), (2, 2, 4, 0, 0.0)])


def test_questions(clean, questions):
    log, summary = clean
    same(engagement.question_timing(log, questions), [
        (1, "likert_5", 2, 6.5, 0.0), (2, "likert_5", 1, 6.0, 1.0), (3, "ranking", 1, None, 0.0), (4, "ranking", 0, None, None),
    ])
    same(engagement.question_dropoff(summary, questions), [(3, 2, 1, 0.5), (None, None, 1, 0.5)])
    same(engagement.question_abandon_rate(log, summary, questions), [(1, 1, 2, 0, 0.0), (2, 1, 1, 0, 0.0), (3, 2, 1, 1, 1.0), (4, 2, 0, 0, None)])


def test_interactions_and_actors(clean):
    log, summary = clean
    same(engagement.interaction_rates(log), [
        (R.start, None, 4, 4, 1.0), (R.answer, "likert_5", 3, 2, 0.5), (R.answer, "ranking", 1, 1, 0.25), (R.finish, None, 2, 2, 0.5),
        (R.report, None, 1, 1, 0.25), (R.land, None, 1, 1, 0.25), (R.resume, None, 1, 1, 0.25),
    ])
    same(profile.step_actors(summary), [*[(R.start, v) for v in "abcd"], (R.report, "a")])
    same(resumption.resumption_rate(profile.attempt_status(summary)), [(3, 1, 1, 1 / 3, 1.0)])


def test_daily_activity_counts_messages_without_visitor(spark):
    raw = frame(spark, [*ROWS[:2], ROWS[0], ROWS[5], event_row(14, None, None, 0, "start"), event_row(15, "e", None, None, "start")])
    same(activity.daily_step_activity(raw), [
        (SUNDAY, R.start, 2, 1), (SUNDAY, R.answer, 1, 1), (SUNDAY + dt.timedelta(days=2), R.land, 1, 1),
    ])


def test_reminders(spark, clean):
    def reminder(number, account, variant, channel, hours):
        return number, account, None, variant, channel, "answer", "sent", BASE + dt.timedelta(hours=hours), None

    # d resumes one hour after BASE: after reminder 1, at the instant of reminder 3.
    sent = [reminder(1, 2, "generic", " Email", 0), reminder(2, 1, "generic", "email", 0), reminder(3, 2, "control", "SMS", 1)]
    reminders = spark.createDataFrame([*sent, sent[0]], REMINDERS)
    same(load_reminders(reminders).select("reminder_id", "channel"), [(1, "email"), (2, "email"), (3, "sms")])
    same(resumption.reminder_effect(reminders, clean[0]), [("generic", "email", 2, 1, 0.5), ("control", "sms", 1, 0, 0.0)])


def test_schedule_attendance(spark):
    def booking(number, account, hours, phone, status="scheduled"):
        values = {"schedule_id": number, "version": 1, "op": "insert", "user_id": account, "phone_reminder": phone,
                  "scheduled_for": BASE + dt.timedelta(hours=hours), "status": status, "updated_at": BASE}
        return tuple(values.get(f) for f in SCHEMAS["test_schedules"].fieldNames())

    # d's resume lies exactly one hour before the slot of booking 1; nobody is near the others.
    bookings = spark.createDataFrame(
        [booking(1, 2, 2, True), booking(2, 1, 5, True), booking(3, 2, 9, False), booking(4, 2, 2, False, "cancelled")],
        SCHEMAS["test_schedules"],
    )
    same(schedules.schedule_attendance(bookings, frame(spark, ROWS)), [(True, 2, 1, 0.5), (False, 1, 0, 0.0)])


def test_event_detail_is_sorted_by_visitor_and_time(spark):
    detail = cleaning.event_detail(cleaning.clean_events(frame(spark, [*ROWS[6:9], ROWS[2], ROWS[0]]))).collect()
    at = lambda s: BASE.replace(tzinfo=None) + dt.timedelta(seconds=s)
    nothing, size = (None,) * 7, lambda width, n: (None, width, None, n)
    assert [tuple(r) for r in detail] == [
        ("a", at(0), R.start, "\tNew  JOB ", *nothing[:4], *size(360, 1)),
        ("a", at(20), R.answer, None, True, 2, 6.0, "likert_5", *size(360, 2)),
        ("b", at(0), R.start, "new job", *nothing[:4], *size(360, 1)),
        ("b", at(5), R.answer, None, None, 1, 9.0, "likert_5", *size(360, 2)),
        ("b", at(7), R.answer, None, False, 3, -1.0, "ranking", *size(360, 3)),
    ]


def test_who_to_remind_now(clean):
    at = lambda s: BASE.replace(tzinfo=None) + dt.timedelta(seconds=s)
    audience = lambda seconds: resumption.reengagement_audience(clean[0], BASE + dt.timedelta(seconds=seconds), idle_hours=24)
    # c stopped 50 s after BASE, b already after 7 s; a and d have finished.
    same(audience(DAY + 7), [("b", 2, "finish", at(7))])
    same(audience(DAY + 50), [("b", 2, "finish", at(7)), ("c", None, "answer", at(50))])
    # Before d's finish only their start is known.
    same(audience(DAY + 6), [])


def test_answers_and_landings(clean, questions):
    log, summary = clean
    same(profile.answer_counts(summary), [("a", 2), ("b", 2)])
    same(profile.landing_counts(summary), [("a", 1)])
    same(engagement.answer_buckets(summary, 1, low=1, high=1), [(0, 0, 1)])
    same(engagement.answer_buckets(summary, 0, low=2, high=3), [(0, 1, 0)])
    same(engagement.answer_depth_mean(engagement.answer_depth_population(summary)), [(2, 2.0)])
    same(engagement.time_between_questions(log, questions), [(1, 1, 0, None, None), (2, 1, 1, 10.0, 10.0), (3, 2, 1, 2.0, 2.0), (4, 2, 0, None, None)])
    same(segments.device_accounts_single(log), [(PHONE, 2)])


def test_monthly_report_stores_every_result(spark, questions, tmp_path):
    listing = report.behaviour_report(spark, frame(spark, ROWS), questions, str(tmp_path)).collect()
    stored = {r.result: spark.read.parquet(r.path) for r in listing}
    assert len(stored) == len(listing) == 44
    same(stored["funnel_totals"], [(4, 4, 2, 2, 0, 1)])
    same(stored["clean_events"].select("event_id", "event_order").filter("anonymous_id = 'd'"), [(11, 1), (12, 2), (13, 3)])
    same(stored["funnel_trend"].select("grain", "total_users", "completion_rate"), [("week", 4, 0.5), ("week", 0, None), ("month", 4, 0.5)][::2])
    same(stored["resume_gap"].select("anonymous_id", "gap_seconds", "gap_band"), [("d", 3600, "[3600,86400)")])
    same(stored["section_break_dropoff"], [(1, 2, 3, 4, 1, 1, 0.25, 1.0)])
    same(stored["test_attempts"].select("anonymous_id", "attempt_no", "answers", "seconds_to_finish"), [("a", 1, 2, 100), ("b", 1, 2, None), ("c", 1, 0, None), ("d", 1, 0, 3600)])

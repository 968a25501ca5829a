"""Hand-checked answers of the trend, cohort, reminder and campaign analyses.

All rows, reminders and page addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stepwise.operators import attribution, cleaning, cohorts, resumption
from stepwise.sources.tables import REMINDERS
from tests.fixtures import BASE, event_row, frame

DAY = 86400
HOUR = dt.timedelta(hours=1)


def day(text):
    return dt.date.fromisoformat(text)


# BASE is Sunday, 1 March 2026: a starts then and finishes on Monday, 2 March; b does both
# in April, after landing in March.
TWO_VISITORS = [
    event_row(1, "a", None, 0, "start"),
    event_row(2, "a", None, DAY, "land"),
    event_row(3, "a", None, DAY + 5, "finish"),
    event_row(4, "b", None, 30 * DAY, "land"),
    event_row(5, "b", None, 31 * DAY, "start"),
    event_row(6, "b", None, 31 * DAY + 9, "finish"),
]


def test_a_period_is_cut_before_events_are_numbered(spark):
    period = (BASE + dt.timedelta(days=30), BASE + dt.timedelta(days=31))
    rows = cleaning.clean_events(frame(spark, TWO_VISITORS), period=period).collect()
    assert [(r.event_id, r.event_order) for r in rows] == [(4, 1)]


def test_cohort_completion_sums_up_finishers(spark):
    log, summary = cleaning.clean_tables(frame(spark, TWO_VISITORS))
    got = {(r.grain, r.cohort, r.period_no): (r.cohort_size, r.active, r.finished, r.active_rate, r.completion_rate)
           for r in cohorts.cohort_completion(log, summary).collect()}
    assert got == {
        ("week", day("2026-02-23"), 0): (1, 1, 0, 1.0, 0.0),
        ("week", day("2026-02-23"), 1): (1, 1, 1, 1.0, 1.0),
        ("week", day("2026-03-30"), 0): (1, 1, 1, 1.0, 1.0),
        ("month", day("2026-03-01"), 0): (1, 1, 1, 1.0, 1.0),
        ("month", day("2026-04-01"), 0): (1, 1, 1, 1.0, 1.0),
    }


def test_reminder_lift_against_held_out_accounts(spark):
    def reminder(number, account, variant, channel, stage, hours):
        return number, account, None, variant, channel, stage, "sent", BASE + hours * HOUR, None

    reminders = spark.createDataFrame([
        reminder(1, 1, "personal", " Email", "answer", 0),
        reminder(1, 1, "personal", " Email", "answer", 0),
        reminder(2, 1, "control", "sms", "answer", 1),
        reminder(3, 2, "plain", "email", "answer", 0),
        reminder(4, 3, "control", "email", "answer", 0),
        reminder(5, 4, "plain", "email", "finish", 0),
    ], REMINDERS)
    log = frame(spark, [
        event_row(1, "a", 1, 48 * 3600, "resume"),      # just in time
        event_row(2, "b", 2, 48 * 3600 + 1, "resume"),  # too late
        event_row(3, "c", 3, 0, "resume"),              # not after the reminder
    ])
    got = {(r.channel, r.dropoff_stage): tuple(r)[2:] for r in resumption.reminder_channel_lift(reminders, log).collect()}
    assert got.keys() == {("email", "answer"), ("email", "finish"), ("email", None)}
    assert got["email", "answer"] == (2, 1, 0.5, 0.0, 0.5, pytest.approx(0.125**0.5))
    assert got["email", "finish"] == (1, 0, 0.0, None, None, None)
    assert got["email", None] == (3, 1, pytest.approx(1 / 3), 0.0, pytest.approx(1 / 3), pytest.approx((2 / 27) ** 0.5))


def test_url_parameter_takes_the_first_exact_name(spark):
    cases = {
        "https://x.test/?utm_source=AdS&utm_source=b": "ads",
        "https://x.test/?a=1&utm_source=b%20c#utm_source=d": "b%20c",
        "https://x.test/#?utm_source=d": "none",
        "https://x.test/?utm_source=&utm_source=b": "none",
        "https://x.test/?my_utm_source=b": "none",
        "https://x.test/?utm_source=a=b?c": "a=b?c",
        "https://x.test/": "none",
        None: "none",
    }
    rows = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r.url: r.v for r in rows.select("url", attribution.url_parameter(F.col("url"), "utm_source").alias("v")).collect()}
    assert got == cases


def test_campaigns_share_the_credit_of_a_start(spark):
    def land(number, visitor, seconds, source):
        return event_row(number, visitor, None, seconds, "land", context_page_url=f"https://x.test/?utm_source={source}&utm_campaign=c")

    rows = [
        land(1, "a", 0, "mail"), land(2, "a", 1, "ads"), land(3, "a", 2, "ads"), land(4, "a", 3, "mail"),
        event_row(5, "a", None, 3, "start"), land(6, "a", 4, "late"), event_row(7, "a", None, 9, "finish"),
        event_row(8, "b", None, 0, "start"), land(9, "c", 0, "mail"),
        land(10, "d", 0, "ads"), event_row(11, "d", None, 1, "start"),
    ]
    out = attribution.campaign_attribution(*cleaning.clean_tables(frame(spark, rows)))
    got = {(r.source, r.campaign): tuple(r)[2:] for r in out.collect()}
    assert got == {("mail", "c"): (1, 1, 0.5, 0.5), ("ads", "c"): (1, 1, 1.5, 0.5), ("none", "none"): (1, 1, 1.0, 0.0)}

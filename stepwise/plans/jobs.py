"""One job per analysis, each taking a session and the folder that holds the tables.

A folder holds one ``<table>.parquet`` per input table (``track_events``,
``reminders``, ``test_schedules``, ``questions``).  Each job returns its result as a
DataFrame; jobs whose purpose is to store a table also write it under the session's
shared folder (see :func:`stepwise.session.table_path`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stepwise.operators.events import CORE_COLUMNS
from stepwise.operators import (
    activity,
    attempts,
    attribution,
    cleaning,
    cohorts,
    conversion,
    engagement,
    funnels,
    lift,
    paths,
    patterns,
    people,
    profile,
    profile_upsert,
    propensity,
    reach,
    resumption,
    schedules,
    segments,
    timing,
)
from stepwise.plans import report
from stepwise.session import merge_less, prepare, table_path
from stepwise.streaming import alerts as stream_alerts
from stepwise.streaming import hourly as stream_hourly
from stepwise.streaming import ingest as stream_ingest
from stepwise.streaming import profile as stream_profile
from stepwise.sources import ingest
from stepwise.sources.tables import SCHEMAS, read_from, table_file

# The audience is computed as of this instant (UTC) unless a caller passes another.
AUDIENCE_AS_OF = dt.datetime(2026, 3, 31, 0, 0, tzinfo=dt.timezone.utc)
# The observed month, its end excluded.
OBSERVED = (dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_from(prepare(spark, table_file(folder, "track_events")), folder, "track_events")


def _summary(spark: SparkSession, folder: str, *labels: str) -> DataFrame:
    """Clean visitor summaries; ``labels`` are the columns behind the visitor labels that a query reads."""
    return cleaning.clean_summary(_events(spark, folder), columns=CORE_COLUMNS + list(labels))


def _log(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The clean log restricted to ``columns`` (besides the visitor columns) so scans are pruned."""
    return cleaning.clean_log(_events(spark, folder), columns=CORE_COLUMNS + list(columns))


def _clean(spark: SparkSession, folder: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Clean log and clean summaries sharing one de-duplication of the raw log."""
    return cleaning.clean_tables(_events(spark, folder), columns=CORE_COLUMNS + list(columns))


# Cleaning.
def entry_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.entry_cohort(_events(spark, folder))


def carryover_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.carryover_visitors(_events(spark, folder))


def event_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.event_sequence(_events(spark, folder))


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build the numbered clean log and store it as the table the analyses read."""
    path = table_path(spark, "clean_events", folder)
    cleaning.clean_events(_events(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def event_detail(spark: SparkSession, folder: str) -> DataFrame:
    columns = [c for c in cleaning.EVENT_DETAIL_COLUMNS if c != "event_order"]
    return cleaning.event_detail(cleaning.clean_events(_events(spark, folder), columns=columns))


# Visitor facts.
def visitor_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-visitor profile of the whole log and store it."""
    path = table_path(spark, "visitor_profile", folder)
    profile.visitor_profile(_events(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stage_flags(spark: SparkSession, folder: str) -> DataFrame:
    return profile.stage_flags(_summary(spark, folder))


def attempt_status(spark: SparkSession, folder: str) -> DataFrame:
    return profile.attempt_status(_summary(spark, folder))


def answer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.answer_counts(_summary(spark, folder))


def landing_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.landing_counts(_summary(spark, folder))


def step_actors(spark: SparkSession, folder: str) -> DataFrame:
    return profile.step_actors(_summary(spark, folder))


def _stored(spark: SparkSession, folder: str, name: str, table: DataFrame) -> DataFrame:
    """Write ``table`` under ``name`` and read it back."""
    path = table_path(spark, name, folder)
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def person_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Store one row per person, joined across devices and late sign-ins."""
    return _stored(spark, folder, "person_profile", people.person_profile(_events(spark, folder)))


def test_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Store one row per test attempt, from each start to the visitor's next."""
    return _stored(spark, folder, "test_attempts", attempts.test_attempts(_log(spark, folder, "question_sequence")))


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Store one row per sitting, split at pauses of half an hour."""
    return _stored(spark, folder, "visitor_sessions", attempts.visitor_sessions(_log(spark, folder)))


# Funnels.
def funnel_totals(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.funnel_totals(profile.stage_flags(_summary(spark, folder)))


def funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.funnel_conversion(profile.stage_flags(_summary(spark, folder)))


def dropoff_stage(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.dropoff_stage(profile.stage_flags(_summary(spark, folder)))


def funnel_by_referrer(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.funnel_by_referrer(_summary(spark, folder, "context_page_initial_referring_domain"))


def funnel_by_user_agent(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.funnel_by_user_agent(_summary(spark, folder, "context_user_agent"))


def funnel_by_join_reason(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.funnel_by_join_reason(_summary(spark, folder, "candidate_reason_to_join"))


def funnel_by_locale(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.funnel_by_locale(_summary(spark, folder, "context_locale"))


def funnel_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Completion from week to week and month to month."""
    return funnels.funnel_trend(_events(spark, folder))


def ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors who pass the stages in order within an hour, a day and a week."""
    return conversion.ordered_funnel(_log(spark, folder), limit_hours=(1, 24, 168))


def completion_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which the share of starters who finish within a day changed."""
    start, end = OBSERVED
    # Starters of the last day can't be watched for a day.
    return conversion.completion_changes(*_clean(spark, folder), start.date(), (end - dt.timedelta(days=2)).date())


def account_funnel_totals(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.account_funnel_totals(_log(spark, folder))


def funnel_excluding_segment(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.funnel_excluding_segment(_log(spark, folder, "context_screen_width"))


def funnel_within_segment(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.funnel_within_segment(_log(spark, folder, "context_screen_width"))


def funnel_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.funnel_by_device(_log(spark, folder, "context_screen_width"))


# Timing.
def time_to_start(spark: SparkSession, folder: str) -> DataFrame:
    return timing.time_to_start(_summary(spark, folder))


def abandoned_events(spark: SparkSession, folder: str) -> DataFrame:
    events = _events(spark, folder)
    merge_less(spark)
    log = cleaning.clean_events(events)
    return timing.abandoned_events(log, cleaning.visitor_summary(log))


def abandon_duration(spark: SparkSession, folder: str) -> DataFrame:
    return timing.abandon_duration(_summary(spark, folder))


def abandon_duration_mean(spark: SparkSession, folder: str) -> DataFrame:
    return timing.abandon_duration_mean(timing.abandon_duration(_summary(spark, folder), sort=False))


def abandon_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return timing.abandon_histogram(timing.abandon_duration(_summary(spark, folder), sort=False), 60)


def completion_delay(spark: SparkSession, folder: str) -> DataFrame:
    return timing.completion_delay(*_clean(spark, folder))


def finish_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the month's starters who finish within any given time."""
    return conversion.finish_curve(*_clean(spark, folder), *OBSERVED)


def approx_time_to_start_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return timing.approx_time_to_start_quantiles(_summary(spark, folder))


# Engagement.
def answer_buckets_finishers(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.answer_buckets(_summary(spark, folder), finished=1, low=10, high=28, cap=55)


def answer_buckets_nonfinishers(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.answer_buckets(_summary(spark, folder), finished=0, low=10, high=28, cap=55)


def answer_depth_detail(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.answer_depth_detail(_summary(spark, folder), cap=55)


def answer_depth_mean(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.answer_depth_mean(engagement.answer_depth_population(_summary(spark, folder), 1, 55))


def bounce_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.bounce_visitors(_summary(spark, folder))


def bounce_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.bounce_histogram(engagement.bounce_visitors(_summary(spark, folder)))


def milestone_completion(spark: SparkSession, folder: str) -> DataFrame:
    log, summary = _clean(spark, folder, "question_sequence")
    return engagement.milestone_completion(log, summary, milestones=(1, 14, 28, 42, 56))


def section_completion(spark: SparkSession, folder: str) -> DataFrame:
    questions = read_from(spark, folder, "questions")
    return engagement.section_completion(*_clean(spark, folder, "question_sequence"), questions)


def interaction_rates(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.interaction_rates(_log(spark, folder, "question_type"))


def question_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.question_dropoff(_summary(spark, folder, "question_sequence"), read_from(spark, folder, "questions"))


def question_timing(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.question_timing(_log(spark, folder, "question_sequence", "time_taken", "is_retrying"), read_from(spark, folder, "questions"))


def time_between_questions(spark: SparkSession, folder: str) -> DataFrame:
    questions = read_from(spark, folder, "questions")
    return engagement.time_between_questions(_log(spark, folder, "question_sequence"), questions)


def question_abandon_rate(spark: SparkSession, folder: str) -> DataFrame:
    questions = read_from(spark, folder, "questions")
    return engagement.question_abandon_rate(*_clean(spark, folder, "question_sequence"), questions)


def section_break_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    questions = read_from(spark, folder, "questions")
    return engagement.section_break_dropoff(*_clean(spark, folder, "question_sequence"), questions)


# Devices.
def device_class(spark: SparkSession, folder: str) -> DataFrame:
    return segments.device_class(_log(spark, folder, "context_screen_width"))


def segment_members(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_members(_log(spark, folder, "context_screen_width"), "pc")


def device_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return segments.device_accounts(_log(spark, folder, "context_screen_width"))


def device_accounts_single(spark: SparkSession, folder: str) -> DataFrame:
    return segments.device_accounts_single(_log(spark, folder, "context_screen_width"), "smart_phone")


def approx_device_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return segments.approx_device_accounts(_log(spark, folder, "context_screen_width"))


def cross_device_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return segments.cross_device_accounts(_log(spark, folder, "context_screen_width"))


# Cohorts and activity.
def action_cohorts(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    return cohorts.action_cohorts(_summary(spark, folder), grain=grain)


def cohort_retention(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    log, summary = _clean(spark, folder)
    return cohorts.cohort_retention(log, cohorts.action_cohorts(summary, grain=grain), grain)


def cohort_completion(spark: SparkSession, folder: str) -> DataFrame:
    """How long weekly and monthly start cohorts stay active, and how many finish."""
    return cohorts.cohort_completion(*_clean(spark, folder))


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Starts and finishes credited to marketing campaigns."""
    return attribution.campaign_attribution(*_clean(spark, folder, "context_page_url"))


def daily_step_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_step_activity(_events(spark, folder))


def approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return activity.approx_daily_visitors(_events(spark, folder))


def rolling_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary of each day; weekly and monthly reach come from these alone."""
    return reach.rolling_reach(_stored(spark, folder, "daily_reach", reach.daily_reach(_events(spark, folder))), windows=(7, 28))


# Resumption.
def resumed_finished(spark: SparkSession, folder: str) -> DataFrame:
    return resumption.resumed_finished(profile.attempt_status(_summary(spark, folder)))


def resumed_unfinished(spark: SparkSession, folder: str) -> DataFrame:
    return resumption.resumed_unfinished(profile.attempt_status(_summary(spark, folder)))


def resumption_rate(spark: SparkSession, folder: str) -> DataFrame:
    return resumption.resumption_rate(profile.attempt_status(_summary(spark, folder)))


def resume_gap(spark: SparkSession, folder: str) -> DataFrame:
    return resumption.resume_gap(_log(spark, folder))


def reminder_effect(spark: SparkSession, folder: str) -> DataFrame:
    reminders = read_from(spark, folder, "reminders")
    return resumption.reminder_effect(reminders, _log(spark, folder), horizon_hours=48)


def reminder_channel_lift(spark: SparkSession, folder: str) -> DataFrame:
    """What reminders add to the resume rate, per channel and drop-off stage."""
    return resumption.reminder_channel_lift(read_from(spark, folder, "reminders"), _log(spark, folder), horizon_hours=48)


def reminder_variant_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Reminder variants compared by resumed and finished tests, with intervals."""
    return lift.reminder_variant_lift(read_from(spark, folder, "reminders"), _log(spark, folder), horizon_hours=48)


def reengagement_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Compute who to remind now and store the audience for the messaging team."""
    path = table_path(spark, "reengagement_audience", folder)
    audience = resumption.reengagement_audience(_log(spark, folder), AUDIENCE_AS_OF, idle_hours=24)
    audience.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Paths.
def user_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return paths.user_journeys(_events(spark, folder))


def top_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return paths.top_journeys(_log(spark, folder), 20)


def dropoff_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of steps that are common before people leave the test."""
    log = _log(spark, folder, "action")
    merge_less(spark)
    return patterns.dropoff_patterns(log, support=0.05)


def step_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return paths.step_transitions(cleaning.clean_steps(_events(spark, folder)))


def finish_probability_by_step(spark: SparkSession, folder: str) -> DataFrame:
    return paths.finish_probability_by_step(cleaning.clean_steps(_events(spark, folder)))


# Loading and merging.
def ingest_track_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw tracking file into the partitioned event table (and quarantine)."""
    raw = _events(spark, folder)
    return ingest.ingest_track_events(
        spark, raw, table_path(spark, "track_events_ingested", folder), table_path(spark, "track_events_quarantine", folder)
    )


def quarantine_invalid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return every raw row that fails validation, with its reason."""
    path = table_path(spark, "quarantine_invalid_events", folder)
    ingest.quarantine_rows(_events(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.schema(ingest.QUARANTINE_SCHEMA).parquet(path)


def load_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Store the reminder log as one clean row per message."""
    path = table_path(spark, "reminders", folder)
    ingest.load_reminders(read_from(spark, folder, "reminders")).write.mode("overwrite").parquet(path)
    return spark.read.schema(SCHEMAS["reminders"]).parquet(path)


def upsert_test_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the booking change log into the stored booking state; return live bookings."""
    path = table_path(spark, "test_schedules_versions", folder)
    return schedules.apply_changes(spark, path, read_from(spark, folder, "test_schedules"))


def schedule_attendance(spark: SparkSession, folder: str) -> DataFrame:
    bookings = schedules.current_bookings(schedules.merge_bookings(None, read_from(spark, folder, "test_schedules")))
    return schedules.schedule_attendance(bookings, _events(spark, folder))


# Incremental and streaming maintenance.
def visitor_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the log day by day of arrival into the stored profile; replays change nothing."""
    root = table_path(spark, "visitor_profile_upsert", folder)
    return profile_upsert.upsert_by_arrival_day(spark, _events(spark, folder), root)


def stream_ingest_track_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the tracking log as a stream into the event and quarantine tables."""
    prepare(spark, table_file(folder, "track_events*"))
    root = table_path(spark, "stream_ingest", folder)
    return stream_ingest.stream_ingest(spark, folder, f"{root}/events", f"{root}/quarantine", f"{root}/checkpoint")


def stream_visitor_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the visitor profile from the event stream; return it after all input."""
    prepare(spark, table_file(folder, "track_events*"))
    root = table_path(spark, "stream_visitor_profile", folder)
    stream_profile.run_profile_stream(spark, folder, root)
    return stream_profile.current_profile(spark, root)


def stream_funnel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the funnel totals current from the event stream; return the latest totals."""
    prepare(spark, table_file(folder, "track_events*"))
    root = table_path(spark, "stream_funnel_totals", folder)
    stream_profile.run_profile_stream(spark, folder, root, publish_totals=True)
    return stream_profile.published_totals(spark, root)


def stream_hourly_step_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts per event name from the stream, closing each hour two hours after it ends."""
    prepare(spark, table_file(folder, "track_events*"))
    root = table_path(spark, "stream_hourly_step_counts", folder)
    return stream_hourly.run_hourly_counts(spark, folder, root)


def stream_reengagement_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert once an unfinished test taker has been idle for a day (event time)."""
    prepare(spark, table_file(folder, "track_events*"))
    root = table_path(spark, "stream_reengagement_alerts", folder)
    return stream_alerts.run_alerts(spark, folder, root)


# Scoring.
PROPENSITY_SPLIT = dt.datetime(2026, 3, 21, 0, 0, tzinfo=dt.timezone.utc)


def finish_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Train on starters before the split day, score those entering from it on."""
    log, summary = _clean(spark, folder, "question_sequence", "time_taken", "is_retrying", "action", "context_screen_width")
    return propensity.finish_propensity(log, summary, PROPENSITY_SPLIT)


def behaviour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly run: store the clean log and every funnel, timing, depth, bounce and device result."""
    out = table_path(spark, "behaviour_report", folder)
    return report.behaviour_report(spark, _events(spark, folder), read_from(spark, folder, "questions"), out)

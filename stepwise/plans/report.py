"""The monthly end-to-end run: clean the raw extract once, then write every result.

The events, split into the clean log and the rest, and the visitor summary are stored
first, so the one de-duplication and the one history sort are paid once; every analysis
then reads the stored tables, where Parquet column pruning and filter push-down apply.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepwise import config as C
from stepwise.operators import (
    attempts,
    cleaning,
    cohorts,
    conversion,
    engagement,
    funnels,
    paths,
    patterns,
    profile,
    resumption,
    segments,
    timing,
)
from stepwise.operators.history import PIECE


def store_events(spark: SparkSession, events: DataFrame, path: str, name: str) -> DataFrame:
    """Store judged events in buckets that hold whole pieces of visitors' histories, and read them back.

    Analyses that work through a history then find its pieces in place and don't move the log.
    Spark knows buckets of tables only, so the files at ``path`` get a name in the session's catalog.
    """
    least = spark.conf.get("spark.sql.shuffle.partitions")
    buckets = int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", least))
    writer = events.write.mode("overwrite").partitionBy("clean").bucketBy(buckets, C.VISITOR, PIECE)
    writer.option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def behaviour_report(spark: SparkSession, raw: DataFrame, questions: DataFrame, out: str) -> DataFrame:
    """Write the clean log and all standard results under ``out``; return what was written."""
    events_path = os.path.join(out, "events")
    name = f"events_{uuid.uuid4().hex}"
    events = store_events(spark, cleaning.judged_events(raw), events_path, name)
    clean_path, log = os.path.join(events_path, "clean=true"), events.filter("clean").drop("clean")
    summary_path = os.path.join(out, "visitor_summary")
    cleaning.visitor_summary(log).write.mode("overwrite").parquet(summary_path)
    summary = spark.read.parquet(summary_path)

    flags = profile.stage_flags(summary)
    status = profile.attempt_status(summary)
    durations = timing.abandon_duration(summary, sort=False)
    bounces = engagement.bounce_visitors(summary)
    results: dict[str, DataFrame] = {
        "funnel_totals": funnels.funnel_totals(flags),
        "funnel_conversion": funnels.funnel_conversion(flags),
        "dropoff_stage": funnels.dropoff_stage(flags),
        "account_funnel_totals": funnels.account_funnel_totals(log),
        "funnel_excluding_segment": funnels.funnel_excluding_segment(log),
        "funnel_within_segment": funnels.funnel_within_segment(log),
        "funnel_by_device": funnels.funnel_by_device(log),
        "funnel_by_referrer": funnels.funnel_by_referrer(summary),
        "funnel_by_user_agent": funnels.funnel_by_user_agent(summary),
        "funnel_by_join_reason": funnels.funnel_by_join_reason(summary),
        "funnel_by_locale": funnels.funnel_by_locale(summary),
        "funnel_trend": funnels.period_funnels(events),
        "ordered_funnel": conversion.ordered_funnel(log),
        "resumed_finished": resumption.resumed_finished(status),
        "resumed_unfinished": resumption.resumed_unfinished(status),
        "resumption_rate": resumption.resumption_rate(status),
        "resume_gap": resumption.resume_gap(log),
        "test_attempts": attempts.test_attempts(log),
        "visitor_sessions": attempts.visitor_sessions(log),
        "time_to_start": timing.time_to_start(summary),
        "abandon_duration": durations,
        "abandon_duration_mean": timing.abandon_duration_mean(durations),
        "abandon_histogram": timing.abandon_histogram(durations),
        "completion_delay": timing.completion_delay(log, summary),
        "answer_buckets_finishers": engagement.answer_buckets(summary, 1),
        "answer_buckets_nonfinishers": engagement.answer_buckets(summary, 0),
        "answer_depth_detail": engagement.answer_depth_detail(summary),
        "answer_depth_mean": engagement.answer_depth_mean(engagement.answer_depth_population(summary, 1, 55)),
        "milestone_completion": engagement.milestone_completion(log, summary),
        "section_completion": engagement.section_completion(log, summary, questions),
        "section_break_dropoff": engagement.section_break_dropoff(log, summary, questions),
        "question_timing": engagement.question_timing(log, questions),
        "time_between_questions": engagement.time_between_questions(log, questions),
        "question_dropoff": engagement.question_dropoff(summary, questions),
        "bounce_visitors": bounces,
        "bounce_histogram": engagement.bounce_histogram(bounces),
        "device_accounts": segments.device_accounts(log),
        "cross_device_accounts": segments.cross_device_accounts(log),
        "cohort_retention": cohorts.cohort_retention(log, cohorts.action_cohorts(summary)),
        "step_transitions": paths.step_transitions(log),
        "top_journeys": paths.top_journeys(log),
        "dropoff_patterns": patterns.dropoff_patterns(log),
    }
    written = []
    for result, df in results.items():
        path = os.path.join(out, result)
        df.write.mode("overwrite").parquet(path)
        written.append((result, path))
    spark.sql(f"DROP TABLE {name}")  # only the name: the files stay
    written = [("clean_events", clean_path), ("visitor_summary", summary_path), *written]
    schema = T.StructType([T.StructField("result", T.StringType()), T.StructField("path", T.StringType())])
    listing = spark.createDataFrame(written, schema)
    return listing.withColumn("written_at", F.current_timestamp())

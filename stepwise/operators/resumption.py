"""Resumption: who comes back after stopping, reminder effect, and who to remind now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.functions.columns import order_key, ratio, seconds_between
from stepwise.functions.frames import flag_match_within
from stepwise.sources.ingest import load_reminders


def _lifecycle_totals(status: DataFrame) -> DataFrame:
    return status.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum("started").alias("started_count"),
        F.sum("resumed").alias("resumed_count"),
        F.sum("finished").alias("finished_count"),
    )


def resumed_finished(status: DataFrame) -> DataFrame:
    """Totals over visitors who resumed and finished."""
    return _lifecycle_totals(status.filter((F.col("resumed") == 1) & (F.col("finished") == 1)))


def resumed_unfinished(status: DataFrame) -> DataFrame:
    """Totals over visitors who resumed but never finished."""
    return _lifecycle_totals(status.filter((F.col("resumed") == 1) & (F.col("finished") == 0)))


def resumption_rate(status: DataFrame) -> DataFrame:
    """Interrupted takers, how many came back, and how many of those finished."""
    interrupted = (F.col("started") == 1) & ((F.col("resumed") == 1) | (F.col("finished") == 0))
    row = status.agg(
        F.count_if(interrupted).alias("interrupted"),
        F.count_if(interrupted & (F.col("resumed") == 1)).alias("resumed"),
        F.count_if(interrupted & (F.col("resumed") == 1) & (F.col("finished") == 1)).alias("recovered"),
    )
    return row.select(
        "interrupted",
        "resumed",
        "recovered",
        ratio("resumed", "interrupted").alias("resume_rate"),
        ratio("recovered", "resumed").alias("recovery_rate"),
    )


def _with_followed(reminders: DataFrame, log: DataFrame, horizon_hours: int, roles: Roles) -> DataFrame:
    """``reminders`` plus ``_followed``: did the account resume within the horizon after it?"""
    resumes = log.filter(
        (F.col(C.STEP) == roles.resume) & F.col(C.ACCOUNT).isNotNull() & F.col(C.TS).isNotNull()
    ).select(F.col(C.ACCOUNT).alias("_acct"), C.TS)
    return flag_match_within(
        reminders, C.ACCOUNT, F.col("sent_at"), dt.timedelta(hours=horizon_hours), resumes, "_acct", C.TS,
        "_followed", include_start=False,
    )


def reminder_effect(
    reminders: DataFrame, log: DataFrame, horizon_hours: int = 48, roles: Roles = DEFAULT_ROLES
) -> DataFrame:
    """Share of reminded accounts that resume within the horizon after a reminder.

    Whether a reminder is followed is an exact bucketed range check
    (``flag_match_within``): resume times are reduced to their earliest and latest
    per (account, horizon-wide bucket) before the join, so an account with many
    resumes and many reminders never pairs them all.
    """
    rem = load_reminders(reminders).select("reminder_id", C.ACCOUNT, "variant", "channel", "sent_at")
    return (
        _with_followed(rem, log, horizon_hours, roles)
        .groupBy("variant", "channel")
        .agg(
            F.count_distinct(C.ACCOUNT).alias("exposed"),
            F.count_distinct(F.when(F.col("_followed"), F.col(C.ACCOUNT))).alias("resumed"),
        )
        .withColumn("resume_rate", ratio("resumed", "exposed"))
    )


def reminder_channel_lift(
    reminders: DataFrame, log: DataFrame, horizon_hours: int = 48, roles: Roles = DEFAULT_ROLES
) -> DataFrame:
    """What a reminder adds per channel: resume rate of reminded accounts less that of accounts
    whose message was held out (variant ``control``).

    Each account counts once, by its earliest reminder.  A row covers one drop-off stage of a
    channel, or all of them where ``dropoff_stage`` is NULL.
    """
    picked = F.min_by(F.struct("variant", "channel", "dropoff_stage", "sent_at"), F.struct("sent_at", "reminder_id"))
    first = load_reminders(reminders).groupBy(C.ACCOUNT).agg(picked.alias("r")).select(C.ACCOUNT, "r.*")
    stages = F.array_distinct(F.array(F.col("dropoff_stage"), F.lit(None).cast("string")))
    held_out, followed = F.col("variant") == "control", F.col("_followed")
    counts = (
        _with_followed(first, log, horizon_hours, roles)
        .withColumn("dropoff_stage", F.explode(stages))
        .groupBy("channel", "dropoff_stage")
        .agg(
            F.count_if(~held_out).alias("reminded"),
            F.count_if(held_out).alias("control"),
            F.count_if(~held_out & followed).alias("_r"),
            F.count_if(held_out & followed).alias("_c"),
        )
    )
    r, c = F.col("reminded_rate"), F.col("control_rate")
    variance = F.try_divide(r * (1 - r), F.col("reminded")) + F.try_divide(c * (1 - c), F.col("control"))
    return (
        counts.withColumns({"reminded_rate": ratio("_r", "reminded"), "control_rate": ratio("_c", "control")})
        .drop("_r", "_c")
        .withColumns({"lift": r - c, "std_error": F.sqrt(variance)})
    )


def reengagement_audience(
    log: DataFrame,
    as_of: dt.datetime,
    idle_hours: int = 24,
    roles: Roles = DEFAULT_ROLES,
) -> DataFrame:
    """Unfinished takers idle for at least ``idle_hours`` at ``as_of``, with their stop stage."""
    ev = F.col(C.STEP)
    seen = log.filter(F.col(C.TS) <= F.lit(as_of))
    per = seen.groupBy(C.VISITOR).agg(
        F.count_if(ev == roles.start).alias("starts"),
        F.count_if(ev == roles.resume).alias("resumes"),
        F.count_if(ev == roles.answer).alias("answers"),
        F.count_if(ev == roles.finish).alias("finishes"),
        F.max(C.TS).alias("last_seen"),
        F.max_by(C.ACCOUNT, F.when(F.col(C.ACCOUNT).isNotNull(), order_key())).alias(C.ACCOUNT),
    )
    cutoff = F.lit(as_of) - F.make_dt_interval(hours=F.lit(idle_hours))
    stage = (
        F.when(F.col("starts") == 0, F.lit("start"))
        .when(F.col("answers") == 0, F.lit("answer"))
        .otherwise(F.lit("finish"))
    )
    return per.filter(
        ((F.col("starts") > 0) | (F.col("resumes") > 0)) & (F.col("finishes") == 0) & (F.col("last_seen") <= cutoff)
    ).select(C.VISITOR, C.ACCOUNT, stage.alias("dropoff_stage"), "last_seen")


def resume_gap(log: DataFrame, edges: tuple[int, ...] = (3600, 86400, 604800), roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per resumer: how long they were away before their first resume.

    The first resume is the earliest in history order; the gap runs from the event
    just before it to the resume, in whole seconds, and is banded by ``edges``
    (``none`` when the resume is the visitor's first event, ``unknown`` when either
    time is missing).  The first-resume key is one row per resumer, joined back to
    the visitor's events; the previous event is a ``max_by`` that Spark
    pre-aggregates on the map side, so a visitor with a long history adds rows to
    many tasks rather than one.
    """
    key = order_key()
    first = (
        log.filter(F.col(C.STEP) == roles.resume)
        .groupBy(C.VISITOR)
        .agg(F.min(key).alias("_first"))
    )
    before = (
        log.select(C.VISITOR, key.alias("_key"))
        .join(first, C.VISITOR)
        .filter(F.col("_key") < F.col("_first"))
        .groupBy(C.VISITOR)
        .agg(F.max("_key").alias("_prev"))
    )
    gaps = first.join(before, C.VISITOR, "left").select(
        C.VISITOR,
        F.col("_first.time").alias("resume_time"),
        F.col("_prev.time").alias("previous_time"),
        F.col("_prev").isNotNull().alias("_has_prev"),
    )
    gap = seconds_between("previous_time", "resume_time")
    band = F.when(~F.col("_has_prev"), F.lit("none")).when(gap.isNull(), F.lit("unknown"))
    for lo, hi in zip([0, *edges], edges):
        band = band.when(gap < F.lit(hi), F.lit(f"[{lo},{hi})"))
    band = band.otherwise(F.lit(f"[{edges[-1]},inf)"))
    return gaps.select(C.VISITOR, "resume_time", "previous_time", gap.alias("gap_seconds"), band.alias("gap_band"))


# Reference SQL (DuckDB).
LOAD_REMINDERS_SQL = """
SELECT reminder_id, user_id, anonymous_id, variant, lower(trim(channel)) AS channel, dropoff_stage,
  status, sent_at, delivered_at
FROM (SELECT DISTINCT * FROM reminders)"""

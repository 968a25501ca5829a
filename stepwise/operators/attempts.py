"""Histories cut at starts and at pauses: one row per test attempt, one row per sitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.functions.columns import flag, order_key, seconds_between
from stepwise.operators.history import PIECE, along, carried, earlier, in_pieces, inside

QUESTIONS = 56


def test_attempts(log: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """One row per start event of the clean log: what happened until the visitor's next start.

    A start opens an attempt that holds the visitor's following events; events before the first
    start belong to none.  ``questions_answered`` counts different catalogue questions;
    ``seconds_to_finish`` runs to the attempt's first finish and is NULL without one.
    """
    step = F.col(C.STEP)
    starts = F.count_if(step == roles.start)
    events = carried(in_pieces(log), {"starts": starts}, {"_starts": F.coalesce(F.sum("starts").over(earlier(along())), F.lit(0))})
    number = (F.col("_starts") + F.count_if(step == roles.start).over(inside().rowsBetween(Window.unboundedPreceding, 0))).cast("long")
    answered, question = step == roles.answer, F.col("question_sequence")
    question_bit = F.when(answered & question.between(1, QUESTIONS), F.call_function("shiftleft", F.lit(1).cast("long"), question))
    attempts = events.withColumn("attempt_no", number).filter("attempt_no > 0").groupBy(C.VISITOR, "attempt_no").agg(
        F.min_by(C.ACCOUNT, F.when(F.col(C.ACCOUNT).isNotNull(), order_key())).alias(C.ACCOUNT),
        F.max(F.when(step == roles.start, F.col(C.TS))).alias("started_at"),
        F.count_if(step == roles.resume).alias("resumes"),
        F.count_if(answered).alias("answers"),
        F.coalesce(F.bit_count(F.bit_or(question_bit)), F.lit(0)).cast("long").alias("questions_answered"),
        flag(F.count_if(step == roles.finish) > 0).alias("finished"),
        F.min_by(C.TS, F.when(step == roles.finish, order_key())).alias("_finished_at"),
    )
    return attempts.withColumn("seconds_to_finish", seconds_between("started_at", "_finished_at")).drop("_finished_at")


def visitor_sessions(log: DataFrame, pause_seconds: int = 1800, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """One row per sitting: a visitor's timed clean events without a pause of ``pause_seconds``.

    Events closer than half a pause are gathered first, so only the gaps between those pieces
    can split a visitor's history and no task orders single events.
    """
    step, time = F.col(C.STEP), F.col(C.TS)
    events = in_pieces(log.filter(time.isNotNull()), pause_seconds // 2)
    counts = {"event_count": F.count(F.lit(1)), "answers": F.count_if(step == roles.answer)}
    done = {"started": roles.start, "resumed": roles.resume, "finished": roles.finish}
    pieces = events.groupBy(C.VISITOR, PIECE).agg(
        F.min(time).alias("first"), F.max(time).alias("last"),
        F.min_by(step, order_key()).alias("entry_event"), F.max_by(step, order_key()).alias("exit_event"),
        *[c.alias(n) for n, c in counts.items()], *[flag(F.count_if(step == name) > 0).alias(n) for n, name in done.items()],
    )
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(along()))
    opens = flag(pause.isNull() | (pause >= pause_seconds * 1_000_000))
    numbered = pieces.withColumn("_opens", opens).withColumn("session_no", F.sum("_opens").over(along().rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(C.VISITOR, "session_no").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), seconds_between(F.min("first"), F.max("last")).alias("duration_seconds"),
        F.min_by("entry_event", PIECE).alias("entry_event"), F.max_by("exit_event", PIECE).alias("exit_event"),
        *[F.sum(n).alias(n) for n in counts], *[F.max(n).alias(n) for n in done],
    )

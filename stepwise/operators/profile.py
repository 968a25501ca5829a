"""Per-visitor facts read from the visitor summary: stages, lifecycle, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.functions.columns import flag
from stepwise.operators.cleaning import visitor_summary
from stepwise.operators.events import CORE_COLUMNS, first_copies, first_copies_sql, narrowed

PROFILE_COLUMNS = ["anonymous_id", "first_event", "first_time", "event_count"] + [
    f"{role}_{part}"
    for role in ["land", "start", "resume", "answer", "finish", "overview", "report"]
    for part in ["count", "first", "last"]
]

_STAGE_ROLES = ["start", "answer", "finish", "overview", "report"]
_STAGE_FLAGS = ["started", "attempted_questions", "finished", "viewed_overview", "viewed_full_report"]


def visitor_profile(raw: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """The stored per-visitor summary: first event, and count/first/last time per role."""
    return visitor_summary(first_copies(narrowed(raw, CORE_COLUMNS)), roles).select(*PROFILE_COLUMNS)


def stage_flags(summary: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """0/1 stage flags for clean visitors with at least one stage event.

    ``keep`` names further summary columns to carry along (segment labels).
    """
    has_stage = sum((F.col(f"{r}_count") for r in _STAGE_ROLES[1:]), F.col("start_count")) > 0
    return summary.filter(has_stage).select(
        C.VISITOR, *keep, *[flag(F.col(f"{r}_count") > 0).alias(f) for r, f in zip(_STAGE_ROLES, _STAGE_FLAGS)]
    )


def attempt_status(summary: DataFrame) -> DataFrame:
    """Start/resume/finish flags for clean visitors with at least one lifecycle event."""
    lifecycle = (F.col("start_count") + F.col("resume_count") + F.col("finish_count")) > 0
    return summary.filter(lifecycle).select(
        C.VISITOR,
        flag(F.col("start_count") > 0).alias("started"),
        flag(F.col("resume_count") > 0).alias("resumed"),
        flag(F.col("finish_count") > 0).alias("finished"),
    )


def answer_counts(summary: DataFrame) -> DataFrame:
    """Answer events per clean visitor, repeats included; visitors without answers are absent."""
    return summary.filter(F.col("answer_count") > 0).select(C.VISITOR, "answer_count")


def landing_counts(summary: DataFrame) -> DataFrame:
    """Landing-page views per clean visitor (a view, not a session)."""
    return summary.filter(F.col("land_count") > 0).select(C.VISITOR, F.col("land_count").alias("visit_count"))


def step_actors(summary: DataFrame, roles: Roles = DEFAULT_ROLES, steps: tuple[str, ...] = ("start", "report")) -> DataFrame:
    """(step, visitor) for every clean visitor who did each of ``steps`` at least once."""
    pairs = F.array(*[F.when(F.col(f"{r}_count") > 0, F.lit(roles.name_of(r))) for r in steps])
    return (
        summary.select(C.VISITOR, F.explode(pairs).alias("step"))
        .filter(F.col("step").isNotNull())
        .select("step", C.VISITOR)
    )


# Reference SQL (DuckDB).
_ROLE_NAMES = {
    "land": "viewed_test_landing_page",
    "start": "attempted_starting_test",
    "resume": "attempted_resuming_test",
    "answer": "attempted_question",
    "finish": "attempted_finishing_test",
    "overview": "viewed_report_overview_slide",
    "report": "viewed_full_report",
}

VISITOR_PROFILE_SQL = (
    """
WITH ev AS (SELECT * FROM ("""
    + first_copies_sql()
    + """) WHERE anonymous_id IS NOT NULL),
firsts AS (
  SELECT anonymous_id, event AS first_event, original_timestamp AS first_time FROM (
    SELECT *, row_number() OVER (PARTITION BY anonymous_id
                                 ORDER BY original_timestamp ASC NULLS FIRST, event_id) AS k FROM ev)
  WHERE k = 1
),
agg AS (
  SELECT anonymous_id, count(*) AS event_count,
"""
    + ",\n".join(
        f"    CAST(count(*) FILTER (WHERE event = '{n}') AS BIGINT) AS {r}_count,"
        f" min(original_timestamp) FILTER (WHERE event = '{n}') AS {r}_first,"
        f" max(original_timestamp) FILTER (WHERE event = '{n}') AS {r}_last"
        for r, n in _ROLE_NAMES.items()
    )
    + """
  FROM ev GROUP BY anonymous_id
)
SELECT f.anonymous_id, f.first_event, f.first_time, a.* EXCLUDE (anonymous_id)
FROM firsts f JOIN agg a USING (anonymous_id)
"""
)

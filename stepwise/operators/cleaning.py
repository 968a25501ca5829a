"""Cleaning: keep the visitors whose history starts inside the extract.

A visitor is new to the extract when their first event (by time, NULL times first,
then event id) is a landing-page view or a test start, and they are not a
carry-over: someone who finishes the test here without ever starting it here.

Membership is decided from one aggregate per visitor (the visitor summary), which
Spark pre-aggregates on the map side, so a visitor with a huge history costs no
more than any other.  The surviving events are then selected with a semi join,
which adaptive execution can split when one visitor dominates a partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.functions.columns import order_key, sort_columns
from stepwise.operators.events import CORE_COLUMNS, first_copies, first_copies_in_pieces, narrowed, with_visitor
from stepwise.operators.history import PIECE, along, earlier, inside
from stepwise.operators.sequence import number_rows

LOG_COLUMNS = [
    "event_id",
    "anonymous_id",
    "user_id",
    "event",
    "original_timestamp",
    "received_at",
    "candidate_reason_to_join",
    "is_retrying",
    "question_sequence",
    "time_taken",
    "question_type",
    "action",
    "context_screen_width",
    "context_screen_height",
    "context_page_initial_referring_domain",
    "context_user_agent",
    "context_locale",
    "context_page_url",
]


def _first_where(value: Column, cond: Column) -> Column:
    """Value of the earliest event (history order) among those meeting ``cond``."""
    return F.min_by(value, F.when(cond, order_key()))


def _last_where(value: Column, cond: Column) -> Column:
    """Value of the latest event (history order) among those meeting ``cond``."""
    return F.max_by(value, F.when(cond, order_key()))


def visitor_summary(events: DataFrame, roles: Roles = DEFAULT_ROLES, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per visitor: first event, and count, first and last time of each role.

    ``by`` names columns that split a visitor's events into separate histories.

    ``events`` holds one row per event id.  Beyond the stored profile columns the
    summary carries a few first/last values that several analyses read; Catalyst
    drops the ones a query does not use.
    """
    ev = F.col(C.STEP)
    ts = F.col(C.TS)
    aggs = [
        F.min_by(F.struct(ev.alias("event"), ts.alias("time")), order_key()).alias("_first"),
        F.count(F.lit(1)).alias("event_count"),
    ]
    for role, name in roles.items():
        is_role = ev == F.lit(name)
        aggs += [
            F.count(F.when(is_role, F.lit(1))).alias(f"{role}_count"),
            F.min(F.when(is_role, ts)).alias(f"{role}_first"),
            F.max(F.when(is_role, ts)).alias(f"{role}_last"),
        ]
    aggs += [
        F.count(ev).alias("named_events"),
        F.count(F.when((ev == F.lit(roles.land)) & ts.isNotNull(), F.lit(1))).alias("timed_landings"),
    ]
    # Labels are summarised only when the input carries their columns.
    present = set(events.columns)
    if "context_page_initial_referring_domain" in present:
        ref = F.col("context_page_initial_referring_domain")
        aggs.append(_first_where(ref, ref.isNotNull()).alias("first_referrer"))
    if "context_user_agent" in present:
        agent = F.col("context_user_agent")
        aggs.append(_first_where(agent, agent.isNotNull()).alias("first_agent"))
    if "context_locale" in present:
        loc = F.col("context_locale")
        aggs.append(_first_where(loc, loc.isNotNull()).alias("first_locale"))
    if "candidate_reason_to_join" in present:
        reason = F.col("candidate_reason_to_join")
        aggs.append(_first_where(reason, (ev == F.lit(roles.start)) & reason.isNotNull()).alias("first_reason"))
    if "question_sequence" in present:
        aggs.append(_last_where(F.col("question_sequence"), ev == F.lit(roles.answer)).alias("last_question"))
    return (
        with_visitor(events)
        .groupBy(C.VISITOR, *by)
        .agg(*aggs)
        .withColumn("first_event", F.col("_first.event"))
        .withColumn("first_time", F.col("_first.time"))
        .drop("_first")
    )


def is_new_visitor(roles: Roles = DEFAULT_ROLES) -> Column:
    """Cleaning rule on a visitor summary row."""
    entered = F.col("first_event").isin(*roles.entry)
    carried_over = (F.col("finish_count") > 0) & (F.col("start_count") == 0)
    return entered & ~carried_over


# Columns behind the per-visitor labels (first referrer, agent, locale, reason; last question).
LABEL_COLUMNS = [
    "candidate_reason_to_join",
    "question_sequence",
    "context_page_initial_referring_domain",
    "context_user_agent",
    "context_locale",
]


def clean_summary(raw: DataFrame, roles: Roles = DEFAULT_ROLES, columns: list[str] | None = None) -> DataFrame:
    """Visitor summaries of the visitors kept by cleaning.

    ``columns`` are the raw columns summarised (``CORE_COLUMNS`` plus
    ``LABEL_COLUMNS`` by default); pass ``CORE_COLUMNS`` alone when the per-visitor
    labels are not needed, so the scan skips the wide text columns.
    """
    columns = columns if columns is not None else CORE_COLUMNS + LABEL_COLUMNS
    return visitor_summary(first_copies_in_pieces(narrowed(raw, columns)), roles).filter(is_new_visitor(roles))


def entry_cohort(raw: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Visitors whose very first event is a landing-page view or a test start."""
    summary = visitor_summary(first_copies(narrowed(raw, CORE_COLUMNS)), roles)
    return summary.filter(F.col("first_event").isin(*roles.entry)).select(C.VISITOR)


def carryover_visitors(raw: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Visitors with a finish but no start anywhere in the input, whatever the order."""
    summary = visitor_summary(first_copies(narrowed(raw, CORE_COLUMNS)), roles)
    return summary.filter((F.col("finish_count") > 0) & (F.col("start_count") == 0)).select(C.VISITOR)


Period = tuple[dt.datetime, dt.datetime]


def within(events: DataFrame, period: Period | None) -> DataFrame:
    """Events from the period's start up to, but not at, its end; every event without a period."""
    if period is None:
        return events
    start, end = period
    return events.filter((F.col(C.TS) >= F.lit(start)) & (F.col(C.TS) < F.lit(end)))


def clean_tables(
    raw: DataFrame, roles: Roles = DEFAULT_ROLES, columns: list[str] | None = None, period: Period | None = None
) -> tuple[DataFrame, DataFrame]:
    """The clean log and the clean visitor summaries, from one de-duplication of ``raw``.

    Both come from the same de-duplicated events, so a query that reads both
    shuffles the raw log once (the plan reuses that exchange).  ``columns`` limits
    the raw columns read (all by default); a ``period`` is cleaned as an extract of its own.
    """
    events = with_visitor(within(first_copies_in_pieces(narrowed(raw, columns) if columns else raw), period)).drop(PIECE)
    summary = visitor_summary(events, roles).filter(is_new_visitor(roles))
    return events.join(summary.select(C.VISITOR), C.VISITOR, "left_semi"), summary


def clean_log(raw: DataFrame, roles: Roles = DEFAULT_ROLES, columns: list[str] | None = None) -> DataFrame:
    """Every event of the kept visitors, one row per event id, without numbering.

    ``columns`` limits the raw columns read (all by default).
    """
    return clean_tables(raw, roles, columns)[0]


def clean_events(
    raw: DataFrame, roles: Roles = DEFAULT_ROLES, period: Period | None = None, columns: list[str] | None = None
) -> DataFrame:
    """The clean log with ``event_order``, each visitor's events numbered in time order.

    ``period`` (start, end; the end excluded) cuts the log before visitors are judged and
    events numbered; ``columns`` limits the columns read and returned (all by default).  The raw
    log is de-duplicated once.  One small row per visitor and quarter hour tells both whether the
    visitor stays and how many events came before, so busy visitors are spread over tasks.
    """
    columns = columns or LOG_COLUMNS
    events = with_visitor(within(first_copies_in_pieces(narrowed(raw, columns)), period))
    return _numbered(events, _judged_pieces(events, roles).filter("clean")).select(*columns, "event_order")


def judged_events(raw: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """All visitors' events, numbered like ``clean_events`` and with their piece; ``clean`` tells whether they belong to it."""
    events = with_visitor(first_copies_in_pieces(narrowed(raw, LOG_COLUMNS)))
    return _numbered(events, _judged_pieces(events, roles)).select(*LOG_COLUMNS, "event_order", PIECE, "clean")


def _judged_pieces(events: DataFrame, roles: Roles) -> DataFrame:
    """Per visitor and piece: how many events came before, and whether cleaning keeps the visitor."""
    step, visitor = F.col(C.STEP), Window.partitionBy(C.VISITOR)
    pieces = events.groupBy(C.VISITOR, PIECE).agg(
        F.count(F.lit(1)).alias("n"), F.min_by(step, order_key()).alias("opens"),
        F.max(step == roles.start).alias("starts"), F.max(step == roles.finish).alias("finishes"),
    )
    whole = along().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    judged = pieces.select(
        C.VISITOR, PIECE, F.coalesce(F.sum("n").over(earlier(along())), F.lit(0)).alias("_before"),
        F.first("opens").over(whole).isin(*roles.entry).alias("entered"),
        (F.coalesce(F.max("finishes").over(visitor), F.lit(False)) & ~F.coalesce(F.max("starts").over(visitor), F.lit(False))).alias("carried_over"),
    )
    clean = F.coalesce(F.col("entered") & ~F.col("carried_over"), F.lit(False))
    return judged.select(C.VISITOR, PIECE, "_before", clean.alias("clean"))


def _numbered(events: DataFrame, judged: DataFrame) -> DataFrame:
    order = (F.row_number().over(inside()) + F.col("_before")).cast("long")
    return events.join(judged, [C.VISITOR, PIECE]).withColumn("event_order", order)


def clean_steps(raw: DataFrame, roles: Roles = DEFAULT_ROLES, period: Period | None = None) -> DataFrame:
    """Id, visitor, name and time of every clean event with its ``event_order``."""
    return clean_events(raw, roles, period, [C.EVENT_ID, C.VISITOR, C.STEP, C.TS])


def event_sequence(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every event (one per event id) numbered within its visitor; NULL visitors form one group."""
    events = first_copies(narrowed(raw, CORE_COLUMNS)).select(C.EVENT_ID, C.VISITOR, C.STEP, C.TS)
    return number_rows(events, C.VISITOR, sort_columns(), "event_order", partitions)


EVENT_DETAIL_COLUMNS = [
    "anonymous_id",
    "original_timestamp",
    "event",
    "candidate_reason_to_join",
    "is_retrying",
    "question_sequence",
    "time_taken",
    "question_type",
    "action",
    "context_screen_width",
    "context_screen_height",
    "event_order",
]


def event_detail(numbered_log: DataFrame) -> DataFrame:
    """Analysis columns of the numbered clean log, sorted by visitor and time."""
    return numbered_log.select(*EVENT_DETAIL_COLUMNS).orderBy(
        F.col(C.VISITOR).asc_nulls_first(), F.col(C.TS).asc_nulls_first(), F.col("event_order")
    )

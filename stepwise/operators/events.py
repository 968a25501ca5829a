"""Event-level preparation: one row per event id and the visitor filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.operators.history import PIECE, in_pieces
from stepwise.session import shared_dir


# Tie-break among copies that arrived at the same instant but differ in content:
# every other column of the log in table order, ascending with NULLs first.  A query
# only has to read the prefix up to the last column it uses (see ``narrowed``); the
# wide text columns come last.
COPY_TIEBREAK = [
    "anonymous_id",
    "user_id",
    "event",
    "original_timestamp",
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

# The columns every visitor-level analysis reads.
CORE_COLUMNS = [C.VISITOR, C.ACCOUNT, C.STEP, C.TS]


def narrowed(raw: DataFrame, needed: list[str]) -> DataFrame:
    """The columns a query needs, plus the tie-break prefix that decides its copies.

    Among copies that tie on arrival, the full tie-break and its prefix up to the
    last needed column pick copies that agree on every needed column, so results are
    the same while the scan skips the remaining (often wide) columns.
    """
    last = max((COPY_TIEBREAK.index(c) for c in needed if c in COPY_TIEBREAK), default=-1)
    extra = [c for c in needed if c not in COPY_TIEBREAK]
    cols = [C.EVENT_ID, C.RECEIVED, *COPY_TIEBREAK[: last + 1], *extra]
    return raw.select(*dict.fromkeys(cols))


def first_copies(raw: DataFrame, key: str = C.EVENT_ID, arrival: str = C.RECEIVED, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``key`` (and values of ``within``): the copy that arrived first.

    Collector retries deliver an event again with a later arrival time, and a
    re-loaded block repeats rows.  Copies that arrived at the same instant but
    differ are resolved by ``COPY_TIEBREAK`` so every analysis sees the same copy.
    The plan is a hash shuffle on the event id with a partial top-1
    (``WindowGroupLimit``) on the map side, so repeated copies are dropped before
    they cross the network.
    """
    tiebreak = [F.col(c).asc_nulls_first() for c in COPY_TIEBREAK if c in raw.columns and c != key]
    w = Window.partitionBy(*within, key).orderBy(F.col(arrival).asc_nulls_last(), *tiebreak)
    return raw.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


# Event ids (8 bytes each) that are sent to every task at most; more are joined by a shuffle.
SENT_IDS = 1_000_000


def first_copies_in_pieces(raw: DataFrame) -> DataFrame:
    """The rows of ``first_copies``, with their piece, each piece of a visitor's history in one place.

    Copies of an event nearly always agree on visitor and time, so they meet where the
    visitor's history is put together, and the log moves once for both.  Events whose copies
    lie in different pieces are found from ids alone and reduced to one copy beforehand.
    What follows per visitor finds neighbouring events together, so it moves little.
    """
    spark, rows = raw.sparkSession, in_pieces(raw)
    place = F.xxhash64(C.VISITOR, PIECE)
    places = rows.groupBy(C.EVENT_ID).agg(F.min(place).alias("low"), F.max(place).alias("high"))
    shared_dir(spark)  # checkpoints go to the session's shared folder
    apart = places.filter("low != high").select(F.col(C.EVENT_ID).alias("_apart")).checkpoint()
    apart = F.broadcast(apart) if apart.count() <= SENT_IDS else apart
    same = F.col(C.EVENT_ID).eqNullSafe(F.col("_apart"))
    rows = rows.join(apart, same, "left_anti").unionByName(first_copies(rows.join(apart, same, "left_semi")))
    return first_copies(rows.repartition(C.VISITOR, PIECE), within=(C.VISITOR, PIECE))


def with_visitor(events: DataFrame) -> DataFrame:
    """Events that belong to a visitor; server-side messages without one are dropped."""
    return events.filter(F.col(C.VISITOR).isNotNull())


def first_copies_sql(table: str = "track_events") -> str:
    """DuckDB query for the same one-copy-per-event rule over ``table``."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in COPY_TIEBREAK)
    return (
        f"SELECT * EXCLUDE (_copy) FROM (SELECT *, row_number() OVER (PARTITION BY event_id "
        f"ORDER BY received_at ASC NULLS LAST, {order}) AS _copy FROM {table}) WHERE _copy = 1"
    )

"""Small hand-made event logs with known answers.

All rows here are made up for the tests; they mimic the shape of tracking data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stepwise.config import DEFAULT_ROLES as R
from stepwise.sources.tables import TRACK_EVENTS

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
NAMES = {
    "land": R.land,
    "start": R.start,
    "resume": R.resume,
    "answer": R.answer,
    "finish": R.finish,
    "overview": R.overview,
    "report": R.report,
}

# (event_id, visitor, account, seconds after BASE, role, screen width).  Made-up rows:
# visitor 1 walks the whole path with a 0.2 s step across a second boundary;
# 2 has both durations negative; 3 has ids out of time order; 4 has no account;
# 5 finishes without answers; 6 resumes without starting; 7 only lands (no width);
# 8 is a carry-over; 9 ties two events at one instant; 10 opens the report
# without starting; the last row has no visitor.
EDGE_ROWS = [
    (1, "v1", 10, 0.9, "land", 768),
    (2, "v1", 10, 1.1, "start", 768),
    (3, "v1", 10, 5, "answer", 768),
    (4, "v1", 10, 9, "answer", 768),
    (5, "v1", 10, 12, "finish", 768),
    (6, "v1", 10, 13, "overview", 768),
    (7, "v1", 10, 14, "report", 768),
    (8, "v2", 20, 0, "start", 1025),
    (9, "v2", 20, 10, "answer", 1025),
    (10, "v2", 20, 20, "start", 1025),
    (11, "v2", 20, 30, "land", 1025),
    (12, "v3", 30, 7, "answer", 769),
    (13, "v3", 30, 4, "start", 769),
    (14, "v3", 30, 0, "land", 769),
    (15, "v4", None, 0, "start", 360),
    (16, "v5", 20, 0, "start", 360),
    (17, "v5", 20, 100, "resume", 360),
    (18, "v5", 20, 110, "finish", 360),
    (19, "v6", 60, 0, "land", 1024),
    (20, "v6", 60, 5, "resume", 1024),
    (21, "v6", 60, 6, "answer", 1024),
    (22, "v7", None, 0, "land", None),
    (23, "v7", None, 50, "land", None),
    (24, "v8", 80, 0, "land", 1920),
    (25, "v8", 80, 1, "resume", 1920),
    (26, "v8", 80, 2, "finish", 1920),
    (27, "v9", 90, 0, "answer", 360),
    (28, "v9", 90, 0, "land", 360),
    (29, "v10", 100, 0, "land", 1920),
    (30, "v10", 100, 3, "report", 1920),
    (31, None, None, 0, "land", 360),
]


def event_row(event_id, visitor, account, seconds, event, width=None, received_delay=1.0, **extra):
    """A full track_events row; ``event`` is a role name or a literal event name."""
    ts = None if seconds is None else BASE + dt.timedelta(seconds=seconds)
    received = (ts or BASE) + dt.timedelta(seconds=received_delay)
    row = {f.name: None for f in TRACK_EVENTS.fields}
    row.update(
        event_id=event_id,
        anonymous_id=visitor,
        user_id=account,
        event=NAMES.get(event, event),
        original_timestamp=ts,
        received_at=received,
        context_screen_width=width,
    )
    row.update(extra)
    return tuple(row[f.name] for f in TRACK_EVENTS.fields)


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TRACK_EVENTS)


def edge_log(spark: SparkSession) -> DataFrame:
    return frame(spark, [event_row(*r) for r in EDGE_ROWS])

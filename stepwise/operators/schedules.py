"""Test bookings: merging the change log into current bookings, and attendance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.functions.columns import ratio
from stepwise.functions.frames import flag_match_within
from stepwise.session import file_system
from stepwise.operators.events import CORE_COLUMNS, first_copies, first_copies_sql, narrowed

SCHEDULE_COLUMNS = [
    "schedule_id",
    "version",
    "op",
    "user_id",
    "anonymous_id",
    "scheduled_for",
    "user_timezone",
    "phone_reminder",
    "status",
    "updated_at",
]


def latest_versions(changes: DataFrame) -> DataFrame:
    """The highest version of each booking, deletions included (they mark the end).

    Repeated rows of a version are identical, so any one of them is kept.  Taking
    the maximum version is commutative and associative, so merging batches in any
    split and order gives the same state, and stale or replayed versions change
    nothing.
    """
    w = Window.partitionBy("schedule_id").orderBy(F.col("version").desc(), F.col("updated_at").desc())
    return changes.withColumn("_v", F.row_number().over(w)).filter(F.col("_v") == 1).select(*SCHEDULE_COLUMNS)


def merge_bookings(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """New booking state after applying ``batch`` to ``state`` (both keep deletions)."""
    rows = batch.select(*SCHEDULE_COLUMNS)
    return latest_versions(rows if state is None else state.select(*SCHEDULE_COLUMNS).unionByName(rows))


def current_bookings(state: DataFrame) -> DataFrame:
    """Live bookings: the latest version of each booking unless it is a deletion."""
    return state.filter(F.col("op") != "delete")


def apply_changes(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into the booking state stored under ``root``; return live bookings.

    Every merge writes a new version folder, so a failed one leaves the last state as it was.
    """
    path, fs = file_system(spark, root)
    written = [s.getPath() for s in fs.listStatus(path)] if fs.exists(path) else []
    done = [int(p.getName().removeprefix("v=")) for p in written if fs.exists(file_system(spark, f"{p}/_SUCCESS")[0])]
    state = spark.read.schema(changes.schema).parquet(f"{root}/v={max(done)}") if done else None
    target = f"{root}/v={max(done, default=0) + 1}"
    merge_bookings(state, changes).write.mode("overwrite").parquet(target)
    return current_bookings(spark.read.schema(changes.schema).parquet(target))


def schedule_attendance(bookings: DataFrame, raw: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Share of non-cancelled bookings where the account started or resumed near the slot.

    A booking is attended with a start or resume from one hour before the slot to
    two hours after it.  The check is an exact bucketed range match
    (``flag_match_within``), so an account with many events and many bookings is
    reduced to two rows per three-hour bucket rather than paired event by booking.
    """
    live = bookings.filter(F.col("status") != "cancelled").select(
        "schedule_id", C.ACCOUNT, "scheduled_for", "phone_reminder"
    )
    events = first_copies(narrowed(raw, CORE_COLUMNS)).filter(
        F.col(C.STEP).isin(roles.start, roles.resume) & F.col(C.ACCOUNT).isNotNull() & F.col(C.TS).isNotNull()
    ).select(F.col(C.ACCOUNT).alias("_acct"), C.TS)
    opens = F.col("scheduled_for") - F.make_dt_interval(hours=F.lit(1))
    marked = flag_match_within(
        live, C.ACCOUNT, opens, dt.timedelta(hours=3), events, "_acct", C.TS, "_attended", include_start=True
    )
    return (
        marked.groupBy("phone_reminder")
        .agg(F.count(F.lit(1)).alias("bookings"), F.count_if("_attended").alias("attended"))
        .withColumn("attendance_rate", ratio("attended", "bookings"))
    )


# Reference SQL (DuckDB).
_LATEST_SQL = """
SELECT * EXCLUDE (_v) FROM (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY version DESC, updated_at DESC) AS _v
  FROM test_schedules) WHERE _v = 1 AND op <> 'delete'"""

UPSERT_TEST_SCHEDULES_SQL = _LATEST_SQL

SCHEDULE_ATTENDANCE_SQL = f"""
WITH b AS ({_LATEST_SQL}),
ev AS ({first_copies_sql()})
SELECT phone_reminder, count(*) AS bookings,
  count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM ev WHERE ev.user_id = b.user_id
      AND ev.event IN ('attempted_starting_test', 'attempted_resuming_test')
      AND ev.original_timestamp BETWEEN b.scheduled_for - INTERVAL 1 HOUR AND b.scheduled_for + INTERVAL 2 HOUR)) AS attended,
  count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM ev WHERE ev.user_id = b.user_id
      AND ev.event IN ('attempted_starting_test', 'attempted_resuming_test')
      AND ev.original_timestamp BETWEEN b.scheduled_for - INTERVAL 1 HOUR AND b.scheduled_for + INTERVAL 2 HOUR))
    / count(*) AS attendance_rate
FROM b WHERE status <> 'cancelled'
GROUP BY phone_reminder"""

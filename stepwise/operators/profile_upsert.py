"""Keep the stored visitor profile current by merging batches of arrivals.

Layout under the profile folder:

* ``state/v=<n>``: the merged state of the last batches up to the ``n``-th, as many as the
  largest power of two that divides ``n``;
* ``ids/batch=<key>``: the event ids each batch applied;
* ``commits/<key>@<n>``: one empty marker per committed batch, naming its state version;
* ``arrivals-<id>``: new events by day, only while a run applies several days.

So each batch is merged with the latest few, not with the whole history, and the profile is
the merge of at most one state per binary digit of the number of batches.

A batch is applied at most once: a replayed batch finds its marker and changes
nothing.  An event id already applied by an earlier batch is skipped, so a late
copy counts once.  The marker is written last, so a batch that failed half-way is
simply applied again.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.operators.events import CORE_COLUMNS, first_copies, narrowed
from stepwise.operators.profile import VISITOR_PROFILE_SQL
from stepwise.operators.profile_state import merge_states, partial_state, state_to_profile


# The columns of an event that its visitor's state and the applied ids come from.
STATE_COLUMNS = [C.EVENT_ID, C.VISITOR, C.STEP, C.TS]
# Days of arrival that are searched for new events together.
DAYS_AT_ONCE = 7


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _commits(spark: SparkSession, root: str) -> dict[str, int]:
    """Committed batch keys and the state version each produced (marker ``<key>@<version>``)."""
    p, fs = _fs(spark, os.path.join(root, "commits"))
    if not fs.exists(p):
        return {}
    out = {}
    for status in fs.listStatus(p):
        key, _, version = status.getPath().getName().rpartition("@")
        out[key] = int(version)
    return out


def _write_marker(spark: SparkSession, root: str, key: str, version: int) -> None:
    p, fs = _fs(spark, os.path.join(root, "commits", f"{key}@{version}"))
    fs.create(p, True).close()


def state_versions(version: int) -> list[int]:
    """The versions whose states together hold every batch up to ``version`` once."""
    versions = []
    while version:
        versions.append(version)
        version &= version - 1  # without its lowest binary digit
    return versions


def _states(spark: SparkSession, root: str, versions: list[int]) -> DataFrame:
    return spark.read.parquet(*[os.path.join(root, "state", f"v={v}") for v in versions])


def current_state(spark: SparkSession, root: str, roles: Roles = DEFAULT_ROLES) -> DataFrame | None:
    """The latest committed state, or None before the first batch."""
    commits = _commits(spark, root)
    if not commits:
        return None
    latest, *older = state_versions(max(commits.values()))
    state = _states(spark, root, [latest])
    return merge_states(state, _states(spark, root, older), roles) if older else state


def new_events(spark: SparkSession, root: str, arrivals: DataFrame) -> DataFrame:
    """The events among raw ``arrivals`` that no batch has applied, each as its first-arrived copy."""
    fresh = first_copies(narrowed(arrivals, CORE_COLUMNS))
    if _commits(spark, root):
        applied = spark.read.parquet(os.path.join(root, "ids")).select(C.EVENT_ID)
        fresh = fresh.join(applied, C.EVENT_ID, "left_anti")
    return fresh


def apply_batch(
    spark: SparkSession, root: str, key: str, batch: DataFrame, roles: Roles = DEFAULT_ROLES, searched: bool = False
) -> bool:
    """Merge one batch of raw arrivals into the profile at ``root``; False if already applied.

    ``searched`` tells that ``batch`` holds stored ``new_events``, in no other batch, instead of raw arrivals.
    """
    commits = _commits(spark, root)
    if key in commits:
        return False
    version = max(commits.values(), default=0) + 1
    fresh = batch if searched else new_events(spark, root, batch).select(*STATE_COLUMNS).checkpoint(eager=True)
    update = partial_state(fresh, roles)
    absorbed = [v for v in state_versions(version - 1) if v not in state_versions(version)]
    merged = merge_states(_states(spark, root, absorbed), update, roles) if absorbed else update
    merged.write.mode("overwrite").parquet(os.path.join(root, "state", f"v={version}"))
    fresh.select(C.EVENT_ID).write.mode("overwrite").parquet(os.path.join(root, "ids", f"batch={key}"))
    _write_marker(spark, root, key, version)
    return True


def upsert_by_arrival_day(spark: SparkSession, raw: DataFrame, root: str, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Apply ``raw`` as daily batches of arrival (UTC date of received_at), in date order.

    An event belongs to the day on which its first copy arrived.  So the new events of a week are
    found together and stored by day: the log and the applied ids are read once a week, not once a
    day, and at most a week of events takes extra space.
    Only the list of arrival days (one per day of the extract) reaches the driver.
    """
    day = F.to_date(C.RECEIVED)
    days = [r[0] for r in raw.select(day.alias("d")).distinct().orderBy("d").collect()]
    commits = _commits(spark, root)
    waiting = [d for d in days if d.isoformat() not in commits]
    for first in range(0, len(waiting), DAYS_AT_ONCE):
        _apply_days(spark, root, raw, waiting[first : first + DAYS_AT_ONCE], roles)
    return stored_profile(spark, root, roles)


def _apply_days(spark: SparkSession, root: str, raw: DataFrame, days: list[dt.date], roles: Roles) -> None:
    """Apply the arrivals of ``days``, in date order."""
    day = F.to_date(C.RECEIVED)
    start, end = F.lit(days[0]).cast("timestamp"), F.lit(days[-1]).cast("timestamp")
    within = (F.col(C.RECEIVED) >= start) & (F.col(C.RECEIVED) < end + F.make_dt_interval(days=F.lit(1)))
    arrivals = os.path.join(root, f"arrivals-{uuid.uuid4().hex}")
    try:
        events = new_events(spark, root, raw.filter(within & day.isin(days))).select(*STATE_COLUMNS, day.alias("day"))
        events.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(arrivals)
        stored = spark.read.schema(events.schema).parquet(arrivals)
        for d in days:
            apply_batch(spark, root, d.isoformat(), stored.filter(F.col("day") == d), roles, searched=True)
    finally:
        path, fs = _fs(spark, arrivals)
        fs.delete(path, True)


def stored_profile(spark: SparkSession, root: str, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    state = current_state(spark, root, roles)
    if state is None:
        raise ValueError(f"no committed batch under {root}")
    return state_to_profile(state)


# Reference SQL (DuckDB): after all batches the stored profile equals the full profile.
VISITOR_PROFILE_UPSERT_SQL = VISITOR_PROFILE_SQL

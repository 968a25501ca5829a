"""Live visitor profile and live funnel totals from the event stream.

An event is its first-arrived copy over all batches so far (``streaming.copies``).  Each
micro-batch recomputes the state of the visitors it touches, those of any copy of its
event ids included, and appends it to a change log, ``changes/batch_id=<n>``.  So the
profile equals the batch query whatever order and batch sizes the log arrives in, and a
replayed batch writes the same rows again.  The current profile is the latest row of each
visitor in the change log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.operators.cleaning import is_new_visitor
from stepwise.operators.funnels import funnel_totals
from stepwise.operators.profile import VISITOR_PROFILE_SQL, stage_flags
from stepwise.operators.profile_state import partial_state, state_to_profile
from stepwise.streaming.copies import store_copies, touched_events
from stepwise.streaming.source import event_stream, run_until_done


def latest_state(spark: SparkSession, changes: str, before: int | None = None) -> DataFrame:
    """Latest state row of each visitor in the change log, from batches before ``before``."""
    log = spark.read.parquet(changes)
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    w = Window.partitionBy(C.VISITOR).orderBy(F.col("batch_id").desc())
    return log.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") == 1).drop("_k", "batch_id")


def apply_profile_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, roles: Roles = DEFAULT_ROLES) -> None:
    """Merge one micro-batch of raw arrivals into the change log under ``root``."""
    copies = store_copies(root, batch, batch_id)
    visitors, events = touched_events(copies, batch_id)
    # A visitor whose only events turned out to be another's stays in the log with none.
    update = visitors.join(partial_state(events, roles), C.VISITOR, "left").fillna(0, ["event_count"])
    update.write.mode("overwrite").parquet(os.path.join(root, "changes", f"batch_id={batch_id}"))


def current_profile(spark: SparkSession, root: str) -> DataFrame:
    return state_to_profile(latest_state(spark, os.path.join(root, "changes")).filter("event_count > 0"))


def live_funnel_totals(profile: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Funnel totals read from a profile: cleaning rule, stage flags, then the totals row."""
    return funnel_totals(stage_flags(profile.filter(is_new_visitor(roles))))


def run_profile_stream(
    spark: SparkSession,
    folder: str,
    root: str,
    files_per_batch: int | None = None,
    publish_totals: bool = False,
    roles: Roles = DEFAULT_ROLES,
) -> None:
    """Process all input available now into the profile change log under ``root``.

    With ``publish_totals`` every batch also writes the funnel totals of the
    profile as it stands after that batch to ``totals/batch_id=<n>``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        apply_profile_batch(spark, root, batch, batch_id, roles)
        if publish_totals:
            totals = live_funnel_totals(current_profile(spark, root), roles)
            totals.write.mode("overwrite").parquet(os.path.join(root, "totals", f"batch_id={batch_id}"))

    stream = event_stream(spark, folder, files_per_batch=files_per_batch)
    run_until_done(stream.writeStream.foreachBatch(write_batch), os.path.join(root, "checkpoint"))


def published_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals published after the latest batch."""
    totals = spark.read.parquet(os.path.join(root, "totals"))
    last = totals.select(F.max("batch_id")).scalar()
    return totals.filter(F.col("batch_id") == last).drop("batch_id")


# Reference SQL (DuckDB): after all input the results equal the batch computations.
STREAM_VISITOR_PROFILE_SQL = VISITOR_PROFILE_SQL

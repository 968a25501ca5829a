"""Re-engagement alerts: flag an unfinished test taker once they have been idle a day.

Each micro-batch refreshes the state of the visitors it touches: what they have done, when
they were last seen, and their latest account.  The clock is the latest arrival so far.  A
visitor who started or resumed, has not finished, and was last seen ``idle_hours`` before
the clock gets one alert for that idle spell.  No row is ever too late to count: a finish
that arrives before the alert is due prevents it, however old it is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.streaming.copies import store_copies, touched_events
from stepwise.streaming.profile import latest_state
from stepwise.streaming.source import event_stream, run_until_done

ALERT_COLUMNS = ["anonymous_id", "user_id", "dropoff_stage", "last_seen", "alert_at"]


def visitor_state(events: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per visitor: steps done, last time seen and the account of the latest signed-in event."""
    done = lambda name: F.coalesce(F.bool_or(F.col(C.STEP) == name), F.lit(False))
    signed_in = F.when(F.col(C.ACCOUNT).isNotNull(), F.struct(C.TS, C.EVENT_ID))
    return events.filter(F.col(C.TS).isNotNull()).groupBy(C.VISITOR).agg(
        done(roles.start).alias("started"), done(roles.resume).alias("resumed"), done(roles.answer).alias("answered"),
        done(roles.finish).alias("finished"), F.max(C.TS).alias("last_seen"), F.max_by(C.ACCOUNT, signed_in).alias("user_id"),
    )


def due_alerts(state: DataFrame, clock, idle_hours: int) -> DataFrame:
    """Alerts for the unfinished visitors who have been idle long enough by ``clock``."""
    due = F.col("last_seen") + F.make_dt_interval(hours=F.lit(idle_hours))
    idle = state.filter((F.col("started") | F.col("resumed")) & ~F.col("finished") & (due <= F.lit(clock)))
    stage = F.when(~F.col("started"), "start").when(~F.col("answered"), "answer").otherwise("finish")
    return idle.select(F.col(C.VISITOR).alias("anonymous_id"), "user_id", stage.alias("dropoff_stage"), "last_seen", due.alias("alert_at"))


def apply_alert_batch(root: str, batch: DataFrame, batch_id: int, idle_hours: int = 24, roles: Roles = DEFAULT_ROLES) -> None:
    """Refresh the state under ``root`` with one micro-batch and store the alerts now due."""
    spark, states, alerts = batch.sparkSession, os.path.join(root, "state"), os.path.join(root, "alerts")
    copies = store_copies(root, batch, batch_id)
    changed = visitor_state(touched_events(copies, batch_id)[1], roles)
    changed.write.mode("overwrite").parquet(os.path.join(states, f"batch_id={batch_id}"))
    clock = copies.select(F.max(C.RECEIVED)).scalar()
    due = due_alerts(latest_state(spark, states, before=batch_id + 1), clock, idle_hours)
    if batch_id:
        # Late events can move ``last_seen`` inside a spell that was already alerted.
        earlier = spark.read.parquet(alerts).filter(F.col("batch_id") < batch_id).groupBy("anonymous_id").agg(F.max("alert_at").alias("_alerted"))
        due = due.join(earlier, "anonymous_id", "left").filter(F.col("_alerted").isNull() | (F.col("last_seen") > F.col("_alerted")))
    due.select(ALERT_COLUMNS).write.mode("overwrite").parquet(os.path.join(alerts, f"batch_id={batch_id}"))


def run_alerts(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None, idle_hours: int = 24) -> DataFrame:
    """Process all input available now; alerts are kept under ``root/alerts``."""
    stream = event_stream(spark, folder, files_per_batch=files_per_batch)
    run_until_done(
        stream.writeStream.foreachBatch(lambda batch, number: apply_alert_batch(root, batch, number, idle_hours)),
        os.path.join(root, "checkpoint"),
    )
    return spark.read.parquet(os.path.join(root, "alerts")).drop("batch_id")

"""Hourly event counts per event name from the live stream.

An event is its first-arrived copy (the batch rule of ``first_copies``).  It
belongs to the UTC hour of that copy's timestamp and counts only if that copy
arrived by two hours after the hour ends.

Each micro-batch (``foreachBatch``) stores the first-arrived copy of every event id
it carries under ``copies/batch_id=<n>``.  The event's copy is then the first
arrived over all batches so far, whatever order the copies came in, and the days
whose counts that can change (the hours of any copy of an id in the batch) are
recounted and rewritten under ``hourly/``.  An hour is published once the
arrivals have moved past its closing time; at the end of a run every hour is
published.  Replaying a batch rewrites the same folders with the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.operators.events import first_copies, first_copies_in_pieces, first_copies_sql, narrowed
from stepwise.operators.history import PIECE
from stepwise.streaming.source import event_stream, run_until_done


def accepted_rows(events: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Events (one row per event id) with a time that arrived in time for their hour."""
    start = F.date_trunc("hour", C.TS)
    close = start + F.make_dt_interval(hours=F.lit(1 + lateness_hours))
    timed = events.filter(F.col(C.TS).isNotNull()).withColumn("window_start", start).withColumn("_close", close)
    return timed.filter(F.col(C.RECEIVED) <= F.col("_close")).select(
        C.EVENT_ID, "window_start", "_close", C.STEP, C.VISITOR, C.RECEIVED
    )


def hourly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", C.STEP).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(C.VISITOR).alias("visitors")
    )


def _write_days(rows: DataFrame, out: str, only_days: bool = True) -> None:
    """Write the counts of ``rows`` by day; ``only_days`` replaces just the days present."""
    spark = rows.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic" if only_days else "static")
    try:
        hourly_counts(rows).withColumn("window_day", F.to_date("window_start")).write.mode("overwrite").partitionBy(
            "window_day"
        ).parquet(out)
    finally:
        spark.conf.set(key, old)


def run_hourly_counts(
    spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None, lateness_hours: int = 2
) -> DataFrame:
    """Process all input available now, publish closed hours per batch, then the rest."""
    copies_dir = os.path.join(root, "copies")
    out = os.path.join(root, "hourly")

    def events_up_to(batch_id: int) -> DataFrame:
        stored = spark.read.parquet(copies_dir).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        # The first batch holds one copy of each event already.
        return first_copies(stored) if batch_id else stored

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first_copies_in_pieces(narrowed(batch, [C.VISITOR, C.STEP, C.TS])).drop(PIECE).write.mode("overwrite").parquet(
            os.path.join(copies_dir, f"batch_id={batch_id}")
        )
        stored = spark.read.parquet(copies_dir).filter(F.col("batch_id") <= batch_id)
        mine = stored.filter(F.col("batch_id") == batch_id).select(C.EVENT_ID)
        touched = (
            stored.join(mine, C.EVENT_ID, "left_semi")
            .filter(F.col(C.TS).isNotNull())
            .select(F.to_date(F.date_trunc("hour", C.TS)).alias("d"))
            .distinct()
        )
        latest = stored.agg(F.max(C.RECEIVED).alias("now"), F.max(F.when(F.col("batch_id") < batch_id, F.col(C.RECEIVED))).alias("before")).first()
        accepted = accepted_rows(events_up_to(batch_id), lateness_hours).filter(F.col("_close") <= F.lit(latest["now"]))
        # Hours that closed since the last batch are due even if this one holds none of their events.
        due = accepted if latest["before"] is None else accepted.filter(F.col("_close") > F.lit(latest["before"]))
        days = touched.union(due.select(F.to_date("window_start").alias("d"))).distinct()
        closed = accepted.join(days, F.to_date("window_start") == F.col("d"), "left_semi")
        _write_days(closed, out)

    run_until_done(
        event_stream(spark, folder, files_per_batch=files_per_batch).writeStream.foreachBatch(write_batch),
        os.path.join(root, "checkpoint"),
    )
    # End of the available input: publish every hour, open ones included.
    every = spark.read.parquet(copies_dir).drop("batch_id")
    _write_days(accepted_rows(first_copies_in_pieces(every), lateness_hours), out, only_days=False)
    return spark.read.parquet(out).select("window_start", C.STEP, "events", "visitors")


# Reference SQL (DuckDB).
STREAM_HOURLY_STEP_COUNTS_SQL = f"""
SELECT window_start, event, count(*) AS events, count(DISTINCT anonymous_id) AS visitors
FROM (
  SELECT *, date_trunc('hour', original_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start
  FROM ({first_copies_sql()}) WHERE original_timestamp IS NOT NULL)
WHERE received_at <= window_start + INTERVAL 3 HOUR
GROUP BY window_start, event"""

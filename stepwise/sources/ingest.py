"""Loading raw deliveries into stored tables: validation, quarantine, de-duplication.

Writes are idempotent.  The event table is partitioned by event date and only the
dates that a run touches are replaced (dynamic partition overwrite); the rows of a
replaced date are the union of what was stored and what arrived, reduced to one
row per event id, so re-running a load, or loading input that is already stored,
adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepwise import config as C
from stepwise.functions.columns import utc_date
from stepwise.operators.events import first_copies, first_copies_in_pieces, first_copies_sql
from stepwise.operators.history import PIECE

# Validation window: an event may be stamped at most this long before its arrival...
MAX_AGE_DAYS = 7
# ...and at most this long after it (client clocks run ahead).
MAX_LEAD_DAYS = 1


def rejection_reason(max_age_days: int = MAX_AGE_DAYS, max_lead_days: int = MAX_LEAD_DAYS) -> Column:
    """The first failed check of a raw row, or NULL for a valid row."""
    ts, rcv = F.col(C.TS), F.col(C.RECEIVED)
    too_old = ts < rcv - F.make_dt_interval(days=F.lit(max_age_days))
    too_new = ts > rcv + F.make_dt_interval(days=F.lit(max_lead_days))
    return (
        F.when(F.col(C.VISITOR).isNull(), F.lit("missing_anonymous_id"))
        .when(F.col(C.STEP).isNull(), F.lit("missing_event"))
        .when(ts.isNull(), F.lit("missing_timestamp"))
        .when(too_old | too_new, F.lit("clock_skew"))
    )


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("anonymous_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("original_timestamp", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Every rejected raw row (repeats stay repeated) with the reason it failed."""
    return (
        raw.withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .select(C.EVENT_ID, C.VISITOR, C.STEP, C.TS, C.RECEIVED, "reason")
    )


def valid_events(raw: DataFrame) -> DataFrame:
    """Valid rows reduced to one per event id, with the UTC event date."""
    valid = raw.filter(rejection_reason().isNull())
    return first_copies_in_pieces(valid).drop(PIECE).withColumn("event_date", utc_date(C.TS))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def merge_partitions(spark: SparkSession, incoming: DataFrame, table: str, partition: str, key: str, dedup) -> None:
    """Merge ``incoming`` into ``table``, replacing only the partitions that it touches.

    These are the partitions of the incoming rows and those that already hold a copy of
    an incoming ``key``, as copies can differ in partition.  The merged rows are staged
    first (a table cannot be overwritten while it is being read); a new table is written
    at once.  Rows are rebalanced by partition before they are written, so files follow
    the data's size.
    """
    if not _exists(spark, table):
        incoming.hint("rebalance", F.col(partition)).write.partitionBy(partition).parquet(table)
        return
    stored = spark.read.schema(incoming.schema).parquet(table)
    held = stored.select(key, partition).join(incoming.select(key), key, "left_semi")
    touched = incoming.select(partition).union(held.select(partition)).distinct()
    current = stored.join(touched, partition, "left_semi").select(*incoming.columns)
    merged = dedup(incoming.unionByName(current))
    touched = [row[0] for row in touched.collect()]  # one value per partition
    staging = f"{table.rstrip('/')}_staging_{uuid.uuid4().hex}"
    merged.hint("rebalance", F.col(partition)).write.partitionBy(partition).parquet(staging)
    staged = spark.read.schema(incoming.schema).parquet(staging).select(*incoming.columns)
    with _dynamic_overwrite(spark):
        staged.write.mode("overwrite").partitionBy(partition).parquet(table)
    # A partition whose last row moved elsewhere has nothing to overwrite it with.
    filled = {row[0] for row in staged.select(partition).distinct().collect()}
    for value in set(touched) - filled:
        staged.drop(partition).limit(0).write.mode("overwrite").parquet(f"{table}/{partition}={value}")
    _remove(spark, staging)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created itself (the staging copy)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


class _dynamic_overwrite:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.key = "spark.sql.sources.partitionOverwriteMode"

    def __enter__(self):
        self.old = self.spark.conf.get(self.key, "static")
        self.spark.conf.set(self.key, "dynamic")

    def __exit__(self, *exc):
        self.spark.conf.set(self.key, self.old)


def ingest_track_events(spark: SparkSession, raw: DataFrame, event_table: str, quarantine_table: str) -> DataFrame:
    """Validate, quarantine, de-duplicate and store raw tracking rows; safe to re-run.

    Returns the stored event table.
    """
    rejected = quarantine_rows(raw)
    # A delivery is named by what it holds: a repeat overwrites itself, never another one.
    content = F.sum(F.xxhash64(*rejected.columns).cast("decimal(38,0)")).cast("string")
    delivery = rejected.agg(F.coalesce(content, F.lit("0"))).first()[0]
    rejected = rejected.withColumn("delivery", F.lit(f"d{delivery}")).withColumn("received_date", utc_date(C.RECEIVED))
    with _dynamic_overwrite(spark):
        rejected.write.mode("overwrite").partitionBy("received_date", "delivery").parquet(quarantine_table)
    valid = valid_events(raw)
    merge_partitions(spark, valid, event_table, "event_date", C.EVENT_ID, first_copies)
    return spark.read.schema(valid.schema).parquet(event_table)


def load_reminders(reminders: DataFrame) -> DataFrame:
    """One row per reminder id (repeats are identical), channel trimmed and lower-cased."""
    return reminders.dropDuplicates(["reminder_id"]).withColumn("channel", F.lower(F.trim("channel")))


# Reference SQL (DuckDB).
_REASON_SQL = """CASE WHEN anonymous_id IS NULL THEN 'missing_anonymous_id'
     WHEN event IS NULL THEN 'missing_event'
     WHEN original_timestamp IS NULL THEN 'missing_timestamp'
     WHEN original_timestamp < received_at - INTERVAL 7 DAY
       OR original_timestamp > received_at + INTERVAL 1 DAY THEN 'clock_skew' END"""

QUARANTINE_INVALID_EVENTS_SQL = f"""
SELECT event_id, anonymous_id, event, original_timestamp, received_at, reason
FROM (SELECT *, {_REASON_SQL} AS reason FROM track_events) WHERE reason IS NOT NULL"""

INGEST_TRACK_EVENTS_SQL = f"""
SELECT *, CAST(original_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM ({first_copies_sql("(SELECT * FROM track_events WHERE " + _REASON_SQL + " IS NULL)")})"""

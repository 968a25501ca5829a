"""Continuous ingest: validate, quarantine and de-duplicate tracking messages.

Each micro-batch (``foreachBatch``) splits its rows into valid and rejected ones.
Valid rows are reduced to one per event id (the copy that arrived first within the
batch), ids already stored by earlier batches are skipped, and the rest is written
to ``events/batch_id=<n>/event_date=<d>``; rejected rows go to
``quarantine/batch_id=<n>``.  A batch always rewrites its own folders, so a batch
replayed after a stop writes the same rows again and nothing is lost or doubled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.session import file_system
from stepwise.sources.ingest import (
    INGEST_TRACK_EVENTS_SQL,
    QUARANTINE_INVALID_EVENTS_SQL,
    QUARANTINE_SCHEMA,
    quarantine_rows,
    valid_events,
)
from stepwise.sources.tables import TRACK_EVENTS
from stepwise.streaming.source import event_stream, run_until_done


def ingest_batch(batch: DataFrame, batch_id: int, event_table: str, quarantine_table: str) -> None:
    """Store one micro-batch: new valid events and all rejected rows."""
    spark = batch.sparkSession
    fresh = valid_events(batch)
    path, files = file_system(spark, event_table)
    if files.exists(path):
        # Copies of an event can differ in date, so ids are looked up in all of them.
        earlier = spark.read.parquet(event_table).filter(F.col("batch_id") < batch_id)
        fresh = fresh.join(earlier.select(C.EVENT_ID), C.EVENT_ID, "left_anti")
    fresh.write.mode("overwrite").partitionBy("event_date").parquet(os.path.join(event_table, f"batch_id={batch_id}"))
    quarantine_rows(batch).write.mode("overwrite").parquet(os.path.join(quarantine_table, f"batch_id={batch_id}"))


def stream_ingest(
    spark: SparkSession,
    folder: str,
    event_table: str,
    quarantine_table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the ingest over all input available now and return the event table."""
    events = event_stream(spark, folder, files_per_batch=files_per_batch)
    run_until_done(
        events.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, event_table, quarantine_table)),
        checkpoint,
    )
    return read_events(spark, event_table)


def read_events(spark: SparkSession, event_table: str) -> DataFrame:
    """The ingested events: every input column plus the event date."""
    return spark.read.parquet(event_table).select(*TRACK_EVENTS.fieldNames(), "event_date")


def read_quarantine(spark: SparkSession, quarantine_table: str) -> DataFrame:
    return spark.read.parquet(quarantine_table).select(*QUARANTINE_SCHEMA.fieldNames())


# Reference SQL (DuckDB): after all input the table equals a one-shot ingest.
STREAM_INGEST_TRACK_EVENTS_SQL = INGEST_TRACK_EVENTS_SQL
STREAM_QUARANTINE_SQL = QUARANTINE_INVALID_EVENTS_SQL

"""Declared schemas of the input tables and readers that apply them.

Reading with a declared schema means a file with a missing or retyped column fails
loudly instead of silently changing every result downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRACK_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("anonymous_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("original_timestamp", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("candidate_reason_to_join", T.StringType()),
        T.StructField("is_retrying", T.BooleanType()),
        T.StructField("question_sequence", T.IntegerType()),
        T.StructField("time_taken", T.DoubleType()),
        T.StructField("question_type", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("context_screen_width", T.IntegerType()),
        T.StructField("context_screen_height", T.IntegerType()),
        T.StructField("context_page_initial_referring_domain", T.StringType()),
        T.StructField("context_user_agent", T.StringType()),
        T.StructField("context_locale", T.StringType()),
        T.StructField("context_page_url", T.StringType()),
    ]
)

REMINDERS = T.StructType(
    [
        T.StructField("reminder_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("anonymous_id", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("dropoff_stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

TEST_SCHEDULES = T.StructType(
    [
        T.StructField("schedule_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("op", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("anonymous_id", T.StringType()),
        T.StructField("scheduled_for", T.TimestampType()),
        T.StructField("user_timezone", T.StringType()),
        T.StructField("phone_reminder", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

QUESTIONS = T.StructType(
    [
        T.StructField("question_sequence", T.IntegerType()),
        T.StructField("section", T.IntegerType()),
        T.StructField("question_type", T.StringType()),
        T.StructField("trait", T.StringType()),
        T.StructField("prompt", T.StringType()),
        T.StructField("is_scored", T.BooleanType()),
    ]
)

SCHEMAS = {
    "track_events": TRACK_EVENTS,
    "reminders": REMINDERS,
    "test_schedules": TEST_SCHEDULES,
    "questions": QUESTIONS,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored at ``path`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def table_file(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_from(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, table_file(folder, name), name)

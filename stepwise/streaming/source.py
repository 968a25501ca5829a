"""The tracking log read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepwise.sources.tables import TRACK_EVENTS


def event_stream(
    spark: SparkSession, folder: str, pattern: str = "track_events*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet tables in ``folder`` matching ``pattern`` with the declared schema.

    A table may be one file, several files, or a folder of part files.
    ``files_per_batch`` caps how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(TRACK_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{pattern}")


def run_until_done(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress stays in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

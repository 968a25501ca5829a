"""Event copies kept by streams, so that results never depend on the order of arrival.

Each micro-batch stores the first-arrived copy of every event id it carries under
``copies/batch_id=<n>``.  An event is then the first-arrived copy over all batches so far.
A replayed batch overwrites its own folder with the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.operators.events import CORE_COLUMNS, first_copies, first_copies_in_pieces, narrowed
from stepwise.operators.history import PIECE


def store_copies(root: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Store the batch's copies; return all copies up to and including this batch."""
    folder = os.path.join(root, "copies")
    first_copies_in_pieces(narrowed(batch, CORE_COLUMNS)).drop(PIECE).write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))
    return batch.sparkSession.read.parquet(folder).filter(F.col("batch_id") <= batch_id)


def touched_visitors(copies: DataFrame, batch_id: int) -> DataFrame:
    """Visitors whose events the batch can change: those of any copy of its event ids."""
    ids = copies.filter(F.col("batch_id") == batch_id).select(C.EVENT_ID)
    return copies.join(ids, C.EVENT_ID, "left_semi").filter(F.col(C.VISITOR).isNotNull()).select(C.VISITOR).distinct()


def touched_events(copies: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The visitors whose events the batch can change, and all their events, one row each."""
    if batch_id == 0:
        # Nothing came before, so the batch's own copies are the events.
        events = copies.filter(F.col(C.VISITOR).isNotNull()).drop("batch_id")
        return events.select(C.VISITOR).distinct(), events
    visitors = touched_visitors(copies, batch_id)
    return visitors, events_of(copies, visitors)


def events_of(copies: DataFrame, visitors: DataFrame) -> DataFrame:
    """The events of these visitors, each as its first-arrived copy."""
    ids = copies.join(visitors, C.VISITOR, "left_semi").select(C.EVENT_ID).distinct()
    held = copies.join(ids, C.EVENT_ID, "left_semi").drop("batch_id")
    return first_copies(held).join(visitors, C.VISITOR, "left_semi")

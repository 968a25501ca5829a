"""Visitor histories in pieces, so that no task has to order a busy visitor's events.

A history is cut into pieces of a quarter hour.  Events are ordered inside their piece; what a
later piece must know of the earlier ones (how many events, the last account, ...) is computed
from one small row per piece.  A shared device with a tenth of the log is thus spread over as
many tasks as it has pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.functions.columns import floor_div, sort_columns

PIECE = "_piece"
PIECE_SECONDS = 900


def in_pieces(events: DataFrame, seconds: int = PIECE_SECONDS) -> DataFrame:
    """``events`` with the number of the piece they fall in; untimed events come first.

    A log that is stored with its pieces keeps them, so Spark sees that they lie together.
    """
    if PIECE in events.columns and seconds == PIECE_SECONDS:
        return events
    return events.withColumn(PIECE, F.coalesce(floor_div(F.unix_micros(C.TS), seconds * 1_000_000), F.lit(-(2**63))))


def inside() -> WindowSpec:
    """The events of one piece, in history order."""
    return Window.partitionBy(C.VISITOR, PIECE).orderBy(*sort_columns())


def along() -> WindowSpec:
    """The pieces of one visitor, in time order."""
    return Window.partitionBy(C.VISITOR).orderBy(PIECE)


def earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def later(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(1, Window.unboundedFollowing)


def carried(events: DataFrame, summary: dict[str, Column], values: dict[str, Column]) -> DataFrame:
    """``events`` (in pieces) with ``values`` that other pieces hand to theirs.

    ``summary`` are aggregates over a piece; ``values`` are window expressions over those.
    """
    pieces = events.groupBy(C.VISITOR, PIECE).agg(*[c.alias(n) for n, c in summary.items()])
    return events.join(pieces.select(C.VISITOR, PIECE, *[c.alias(n) for n, c in values.items()]), [C.VISITOR, PIECE])

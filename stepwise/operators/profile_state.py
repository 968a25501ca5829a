"""The visitor profile as a mergeable state.

Every profile column is a count, a minimum or a maximum, and the first event is the
minimum of (has time, time, event id, name); so profiles of two disjoint sets of
events merge by adding counts and taking minima and maxima.  That makes the profile
maintainable batch by batch, or from a stream, instead of recomputing the month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.operators.profile import PROFILE_COLUMNS


def _first_struct() -> Column:
    ts = F.col(C.TS)
    return F.struct(
        ts.isNotNull().alias("timed"), ts.alias("time"), F.col(C.EVENT_ID).alias("id"), F.col(C.STEP).alias("event")
    )


def state_aggregates(roles: Roles = DEFAULT_ROLES) -> list[Column]:
    """Aggregates that build the mergeable profile state from one row per event."""
    ev, ts = F.col(C.STEP), F.col(C.TS)
    aggs = [F.min(_first_struct()).alias("first"), F.count(F.lit(1)).alias("event_count")]
    for role, name in roles.items():
        hit = ev == F.lit(name)
        aggs += [
            F.count(F.when(hit, F.lit(1))).alias(f"{role}_count"),
            F.min(F.when(hit, ts)).alias(f"{role}_first"),
            F.max(F.when(hit, ts)).alias(f"{role}_last"),
        ]
    return aggs


def partial_state(events: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """State of the visitors in ``events`` (one row per event id, visitor not NULL)."""
    return events.filter(F.col(C.VISITOR).isNotNull()).groupBy(C.VISITOR).agg(*state_aggregates(roles))


def merge_states(current: DataFrame, update: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """State over the union of the events behind ``current`` and ``update`` (disjoint)."""
    aggs = [F.min("first").alias("first"), F.sum("event_count").alias("event_count")]
    for role, _ in roles.items():
        aggs += [
            F.sum(f"{role}_count").alias(f"{role}_count"),
            F.min(f"{role}_first").alias(f"{role}_first"),
            F.max(f"{role}_last").alias(f"{role}_last"),
        ]
    return current.unionByName(update).groupBy(C.VISITOR).agg(*aggs)


def state_to_profile(state: DataFrame) -> DataFrame:
    """The stored profile columns of a state."""
    out = state.withColumn("first_event", F.col("first.event")).withColumn("first_time", F.col("first.time"))
    return out.select(*[F.col(c).cast("long") if c.endswith("_count") else F.col(c) for c in PROFILE_COLUMNS])

"""Visitors reached in any range of days, from one small stored summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.functions.columns import utc_date
from stepwise.operators.events import CORE_COLUMNS, first_copies, narrowed, with_visitor

# Binary digits of the values that a day's sketch of a set keeps; 14 give an error of about 1 %.
SKETCH_DIGITS = 14
SETS = ["visitors", "starters", "finishers"]


def daily_reach(raw: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """One row per UTC date: the number of events, and sketches of the sets of visitors with any
    event, a start and a finish.  Sketches of several days can be united and intersected."""
    events = with_visitor(first_copies(narrowed(raw, CORE_COLUMNS))).filter(F.col(C.TS).isNotNull())
    step, visitor = F.col(C.STEP), F.col(C.VISITOR)
    members = [visitor, F.when(step == roles.start, visitor), F.when(step == roles.finish, visitor)]
    return events.groupBy(utc_date(C.TS).alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), *[F.theta_sketch_agg(m, SKETCH_DIGITS).alias(s) for m, s in zip(members, SETS, strict=True)])


def rolling_reach(daily: DataFrame, windows: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Reach of the days up to each date, for windows of so many days.

    ``returning`` estimates the visitors of a window who also came in the equally long window
    just before it.  Only the stored summaries are read, two rows of windows per day and date.
    """
    spans = F.array(*[F.struct(F.lit(w).alias("window_days"), F.sequence(F.lit(0), F.lit(2 * w - 1)).alias("ago")) for w in windows])
    placed = (
        daily.select("*", F.inline(spans)).select("*", F.explode("ago").alias("days_ago"))
        .withColumnsRenamed({"event_date": "_day"}).withColumn("event_date", F.date_add("_day", F.col("days_ago")))
        .join(daily.select("event_date"), "event_date", "left_semi")
    )
    now = F.col("days_ago") < F.col("window_days")
    unions = placed.groupBy("event_date", "window_days").agg(
        F.sum(F.when(now, F.col("events"))).alias("events"),
        *[F.theta_union_agg(F.when(now, F.col(s)), SKETCH_DIGITS).alias(s) for s in SETS],
        F.theta_union_agg(F.when(~now, F.col("visitors")), SKETCH_DIGITS).alias("before"),
    )
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    return unions.select("event_date", "window_days", "events", *[size(s).alias(s) for s in SETS], size(F.theta_intersection("visitors", "before")).alias("returning"))

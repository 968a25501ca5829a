"""Conversion in time: stages passed in order within a limit, the share finished after any time,
and the days on which completion changed."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.functions.columns import floor_div, ratio
from stepwise.functions.frames import exact_median
from stepwise.operators.cohorts import action_cohorts
from stepwise.operators.history import PIECE, along, earlier, in_pieces, inside

STAGES = ["start", "answer", "finish", "overview", "report"]


def shortest_chains(log: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per visitor with a stage event: ``span_k``, the shortest time in microseconds in which
    they passed the stages 1 to k in history order, gaps allowed; NULL if they never did.

    Each piece of a history is reduced to what other pieces need of it: the latest start of a
    chain inside it, and when the stages after any stage i are first passed there.  The pieces
    of a visitor are then joined in order.
    """
    step, time, stage = F.col(C.STEP), F.unix_micros(C.TS), F.col("_stage")
    names = [roles.name_of(s) for s in STAGES]
    number = F.coalesce(*[F.when(step == name, F.lit(k)) for k, name in enumerate(names, 1)])
    events = in_pieces(log.filter(step.isin(names))).withColumns({"_stage": F.when(time.isNotNull(), number), "_time": time})
    last = len(STAGES)

    # inside_i_k, for the events before one: have the stages after i up to k been passed in
    # order in this piece?  For i = 0 it is the latest start of such a chain, else 1.
    def passed(i: int, k: int):
        return (F.col("_time") if i == 0 else F.lit(1)) if i == k else F.col(f"inside_{i}_{k}")

    for k in range(1, last):
        reached = {f"inside_{i}_{k}": F.max(F.when(stage == k, passed(i, k - 1))).over(earlier(inside())) for i in range(k)}
        events = events.withColumns(reached)
    facts = []
    for k in range(1, last + 1):
        at = stage == k
        facts += [F.max(F.when(at, passed(0, k - 1))).alias(f"starts_{k}"), F.min(F.when(at, F.col("_time") - passed(0, k - 1))).alias(f"within_{k}")]
        facts += [F.min(F.when(at & passed(i, k - 1).isNotNull(), F.col("_time"))).alias(f"ends_{i}_{k}") for i in range(1, k)]
    pieces = events.groupBy(C.VISITOR, PIECE).agg(*facts)
    # since_k: the latest start of a chain to stage k that ended before this piece.
    for k in range(1, last):
        through = [F.when(F.col(f"ends_{i}_{k}").isNotNull(), F.col(f"since_{i}")) for i in range(1, k)]
        latest = F.greatest(F.col(f"starts_{k}"), *through) if through else F.col(f"starts_{k}")
        pieces = pieces.withColumn(f"since_{k}", F.max(latest).over(earlier(along())))
    spans = []
    for k in range(1, last + 1):
        across = [F.col(f"ends_{i}_{k}") - F.col(f"since_{i}") for i in range(1, k)]
        spans.append(F.min(F.least(F.col(f"within_{k}"), *across) if across else F.col(f"within_{k}")).alias(f"span_{k}"))
    return pieces.groupBy(C.VISITOR).agg(*spans)


def ordered_funnel(log: DataFrame, limit_hours: tuple[int, ...] = (1, 24, 168), roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Visitors who pass the stages in order and within each limit, from stage to stage.

    ``median_seconds`` is the median of these visitors' shortest times.
    """
    spans = shortest_chains(log, roles)
    cells = [(hours, k) for hours in limit_hours for k in range(1, len(STAGES) + 1)]
    inside_limit = {(h, k): F.col(f"span_{k}") <= h * 3_600_000_000 for h, k in cells}
    counts = spans.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(c).alias(f"n_{h}_{k}") for (h, k), c in inside_limit.items()])
    rows = F.array(*[
        F.struct(F.lit(h).alias("limit_hours"), F.lit(k).alias("stage_no"), F.lit(STAGES[k - 1]).alias("stage"),
                 F.col(f"n_{h}_{k}").alias("visitors"), F.col("n" if k == 1 else f"n_{h}_{k - 1}").alias("base"))
        for h, k in cells
    ])
    timed = F.array(*[F.struct(F.lit(h).alias("limit_hours"), F.lit(k).alias("stage_no"), F.when(c, F.col(f"span_{k}") / 1e6).alias("seconds")) for (h, k), c in inside_limit.items()])
    medians = exact_median(spans.select(F.inline(timed)), ["limit_hours", "stage_no"], "seconds")
    return counts.select(F.inline(rows)).join(medians, ["limit_hours", "stage_no"], "left").select(
        "limit_hours", "stage_no", "stage", "visitors", ratio("visitors", "base").alias("conversion_rate"), F.col("median").alias("median_seconds"))


def _finishes_after_start(log: DataFrame, starters: DataFrame, before, roles: Roles) -> DataFrame:
    """``starters`` with ``finished_at``: their first finish from their start up to ``before``."""
    finishes = log.filter((F.col(C.STEP) == roles.finish) & F.col(C.TS).isNotNull()).select(C.VISITOR, C.TS)
    first = (
        finishes.join(starters, C.VISITOR).filter((F.col(C.TS) >= F.col("entered_at")) & before)
        .groupBy(C.VISITOR).agg(F.min(C.TS).alias("finished_at"))
    )
    return starters.join(first, C.VISITOR, "left")


def finish_curve(log: DataFrame, summary: DataFrame, start: dt.datetime, end: dt.datetime, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Share of starters who finish within so many minutes of starting (Kaplan-Meier estimate).

    Whoever hasn't finished by ``end`` counts as watched until then, not as a dropout, so recent
    starters don't pull the curve down.  One row per minute in which someone finishes, with the
    standard error by Greenwood's formula.
    """
    entered = F.col("entered_at")
    starters = action_cohorts(summary).filter((entered >= F.lit(start)) & (entered < F.lit(end))).select(C.VISITOR, "entered_at")
    watched = _finishes_after_start(log, starters, F.col(C.TS) < F.lit(end), roles)
    until = F.unix_micros(F.coalesce("finished_at", F.lit(end))) - F.unix_micros(entered)
    # One row per minute of the observed time at most, so the running totals fit one task.
    minutes = watched.groupBy(floor_div(until, 60_000_000).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.count("finished_at").alias("finished"))
    onward = Window.orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    risk = minutes.withColumn("at_risk", F.sum("n").over(onward)).filter("finished > 0")
    left = F.product(1 - F.col("finished") / F.col("at_risk")).over(so_far)
    spread = F.sum(F.try_divide(F.col("finished"), F.col("at_risk") * (F.col("at_risk") - F.col("finished")))).over(so_far)
    error = F.when(F.col("at_risk") > F.col("finished"), left * F.sqrt(spread))
    return risk.select("minute", "at_risk", "finished", (1 - left).alias("finished_share"), error.alias("std_error"))


def steady_periods(starters: list[int], completed: list[int]) -> list[int]:
    """First days of the periods that split the days at the lowest total cost.

    A period costs its lack of fit under one completion rate plus twice the logarithm of all
    starters.  Equal costs go to fewer periods, then to earlier changes.
    """
    days, penalty = len(starters), 2 * math.log(max(1, sum(starters)))
    part = lambda k, n: k * math.log(k / n) if k else 0.0
    best: list[tuple[float, int, int]] = [(0.0, 0, days)] * (days + 1)
    for first in range(days - 1, -1, -1):
        options, n, k = [], 0, 0
        for after in range(first + 1, days + 1):
            n, k = n + starters[after - 1], k + completed[after - 1]
            cost, periods, _ = best[after]
            options.append((round(penalty - 2 * (part(k, n) + part(n - k, n)) + cost, 9), periods + 1, after))
        best[first] = min(options)
    firsts, at = [], 0
    while at < days:
        firsts.append(at)
        at = best[at][2]
    return firsts


def completion_changes(log: DataFrame, summary: DataFrame, first_day: dt.date, last_day: dt.date, hours: int = 24, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Periods of days with one completion rate, split where the rate really changed.

    A starter completed if they finish within ``hours`` of starting.  The periods are found from
    one row per day, which is all that reaches a single task.
    """
    starters = action_cohorts(summary).filter(F.col("cohort").between(F.lit(first_day), F.lit(last_day)))
    soon = F.col(C.TS) <= F.col("entered_at") + F.expr(f"INTERVAL {hours} HOURS")
    days = _finishes_after_start(log, starters, soon, roles).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("starters"), F.count("finished_at").alias("completed"))

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cohort", ignore_index=True)
        firsts = steady_periods(rows["starters"].tolist(), rows["completed"].tolist())
        number = pd.Series(range(len(rows))).isin(firsts).cumsum()
        periods = rows.groupby(number).agg(first_day=("cohort", "min"), last_day=("cohort", "max"), starters=("starters", "sum"), completed=("completed", "sum"))
        periods["completion_rate"] = periods["completed"] / periods["starters"]
        periods["change"] = periods["completion_rate"].diff().astype(object).where(lambda x: x.notna(), None)
        return periods.rename_axis("period_no").reset_index()

    schema = "period_no int, first_day date, last_day date, starters long, completed long, completion_rate double, change double"
    return days.groupBy().applyInPandas(split, schema)

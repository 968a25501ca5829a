"""Start cohorts and their activity by day, week or month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.functions.columns import ratio, utc_date


def _period_number(grain: str, day: Column) -> Column:
    """Running number of the day, week (from Monday) or month that holds ``day``."""
    if grain == "day":
        return F.datediff(day, F.lit("1970-01-01").cast("date"))
    if grain == "week":
        return (F.datediff(F.trunc(day, "week"), F.lit("1970-01-05").cast("date")) / 7).cast("int")
    return F.year(day) * 12 + F.month(day)


def action_cohorts(summary: DataFrame, role: str = "start", grain: str = "day") -> DataFrame:
    """Each clean visitor with a timed ``role`` event joins the UTC period of the first one.

    ``grain`` is day, week or month; a cohort is named by the first day of its period.
    """
    first = F.col(f"{role}_first")
    day = utc_date(first)
    return summary.filter(first.isNotNull()).select(
        C.VISITOR, (day if grain == "day" else F.trunc(day, grain)).alias("cohort"), first.alias("entered_at")
    )


def cohort_retention(log: DataFrame, cohorts: DataFrame, grain: str = "day") -> DataFrame:
    """Share of each cohort with any clean event n periods after entering, n from 0.

    ``cohorts`` must have the same ``grain``.  Activity is reduced to distinct (visitor,
    period) before joining the cohorts, so a visitor with thousands of events contributes
    at most one row per period.
    """
    periods = log.filter(F.col(C.TS).isNotNull()).select(C.VISITOR, _period_number(grain, utc_date(C.TS)).alias("period")).distinct()
    active = (
        periods.join(cohorts.select(C.VISITOR, "cohort"), C.VISITOR)
        .withColumn("period_no", F.col("period") - _period_number(grain, F.col("cohort")))
        .filter(F.col("period_no") >= 0)
        .groupBy("cohort", "period_no")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort").select(
        "cohort",
        F.col("period_no").cast("int"),
        F.col("cohort_size").cast("long"),
        F.col("active").cast("long"),
        ratio("active", "cohort_size").alias("rate"),
    )


def cohort_completion(log: DataFrame, summary: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Weekly and monthly start cohorts: members active in each later period, and finished by then.

    Someone's first finish is an activity of its period, so new finishers are counted among the
    active and summed up over the cohort's few periods.
    """
    timed = log.filter(F.col(C.TS).isNotNull())
    members = action_cohorts(summary).select(C.VISITOR, "entered_at")
    finishes = (
        timed.filter(F.col(C.STEP) == roles.finish).select(C.VISITOR, C.TS).join(members, C.VISITOR)
        .filter(F.col(C.TS) >= F.col("entered_at")).groupBy(C.VISITOR).agg(utc_date(F.min(C.TS)).alias("finished_on"))
    )
    days = timed.select(C.VISITOR, utc_date(C.TS).alias("day")).distinct()
    entered = utc_date("entered_at")
    spans = F.array(*[
        F.struct(
            F.lit(g).alias("grain"), F.trunc(entered, g).alias("cohort"),
            (_period_number(g, F.col("day")) - _period_number(g, entered)).alias("period_no"),
            (_period_number(g, F.col("finished_on")) - _period_number(g, entered)).alias("finish_no"),
        )
        for g in ("week", "month")
    ])
    active = days.join(members.join(finishes, C.VISITOR, "left"), C.VISITOR).select(C.VISITOR, F.inline(spans)).filter("period_no >= 0").distinct()
    counts = active.groupBy("grain", "cohort", "period_no").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("finish_no") == F.col("period_no")).alias("_new")
    )
    cohort = Window.partitionBy("grain", "cohort")
    so_far = cohort.orderBy("period_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Every member is active in period 0, by their start.
    return counts.select(
        "grain", "cohort", "period_no", F.max(F.when(F.col("period_no") == 0, F.col("active"))).over(cohort).alias("cohort_size"),
        "active", F.sum("_new").over(so_far).alias("finished"),
    ).withColumns({"active_rate": ratio("active", "cohort_size"), "completion_rate": ratio("finished", "cohort_size")})

"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.functions.columns import floor_div

def flag_match_within(
    points: DataFrame,
    key: str,
    start: Column,
    span: dt.timedelta,
    others: DataFrame,
    other_key: str,
    other_time: str,
    out: str,
    include_start: bool = True,
) -> DataFrame:
    """``points`` plus a boolean ``out``: does ``others`` hold a row with the same key
    and a time in the window from ``start`` to ``start + span``?

    The window's end is inclusive, its start only with ``include_start``.  Exact
    without pairing rows: time is cut into buckets of width ``span``, so a window
    starting in bucket b lies in buckets b and b + 1.  ``others`` is reduced to the
    earliest and latest time per (key, bucket) on the map side; a point matches if
    the latest time in its own bucket is at or after its start, or the earliest in
    the next bucket is at or before its end.  Each point joins at most one row per
    bucket, so a key with millions of rows costs two rows per bucket, not a cross
    product.
    """
    width = span // dt.timedelta(microseconds=1)
    t = F.unix_micros(F.col(other_time))
    buckets = (
        others.filter(F.col(other_key).isNotNull() & F.col(other_time).isNotNull())
        .groupBy(F.col(other_key).alias("_mk"), floor_div(t, width).alias("_mb"))
        .agg(F.min(t).alias("_lo"), F.max(t).alias("_hi"))
    )
    s = F.unix_micros(start)
    marked = points.withColumn("_ms", s).withColumn("_mb0", floor_div(F.col("_ms"), width))
    same = buckets.select(F.col("_mk").alias("_mk0"), F.col("_mb").alias("_mbs"), "_hi")
    following = buckets.select(F.col("_mk").alias("_mk1"), (F.col("_mb") - 1).alias("_mbn"), "_lo")
    joined = marked.join(
        same, (marked[key] == same["_mk0"]) & (marked["_mb0"] == same["_mbs"]), "left"
    ).join(following, (marked[key] == following["_mk1"]) & (marked["_mb0"] == following["_mbn"]), "left")
    in_same = (F.col("_hi") >= F.col("_ms")) if include_start else (F.col("_hi") > F.col("_ms"))
    in_next = F.col("_lo") <= F.col("_ms") + F.lit(width)
    flag = F.coalesce(in_same, F.lit(False)) | F.coalesce(in_next, F.lit(False))
    return joined.withColumn(out, flag).drop("_ms", "_mb0", "_mk0", "_mbs", "_hi", "_mk1", "_mbn", "_lo")


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (one copy of each key kept)."""
    tags = [f"_key{i}" for i in range(len(keys))]
    renamed = right.select(
        *[F.col(k).alias(t) for k, t in zip(keys, tags)], *[c for c in right.columns if c not in keys]
    )
    cond = [left[k].eqNullSafe(renamed[t]) for k, t in zip(keys, tags)]
    joined = left.join(renamed, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*tags)


def exact_median(values: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group (Spark's ``percentile(value, 0.5)``).

    One row per group with at least one non-NULL value: ``groups`` and ``median``.
    Equal values are counted first.  The counts of whole units tell which unit holds
    the middle ranks, and only the distinct values of that unit (or those two) are
    ranked, so a group's size never meets one task.
    """
    v = F.col("_v")
    counts = (
        values.filter(F.col(value).isNotNull())
        .groupBy(*groups, F.col(value).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
        # NaN sorts after every number, so it gets the last unit.
        .withColumn("_unit", F.when(F.isnan(v), F.lit(2**63 - 1)).otherwise(F.floor(v)))
    )
    whole = Window.partitionBy(*groups)
    units = (
        counts.groupBy(*groups, "_unit")
        .agg(F.sum("_n").alias("_in"))
        .withColumn("_before", F.sum("_in").over(whole.orderBy("_unit")) - F.col("_in"))
        .withColumn("_last", F.sum("_in").over(whole) - 1)
        .withColumn("_low", F.floor(F.col("_last") / 2))
        .withColumn("_high", F.ceil(F.col("_last") / 2))
        .filter((F.col("_before") <= F.col("_high")) & (F.col("_before") + F.col("_in") > F.col("_low")))
        .drop("_in", "_last")
    )
    running = Window.partitionBy(*groups, "_unit").orderBy("_v")
    ranked = join_on_keys(counts, units, [*groups, "_unit"]).withColumn("_end", F.col("_before") + F.sum("_n").over(running))

    def at(rank: str) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_n") <= F.col(rank)) & (F.col(rank) < F.col("_end")), v))

    return ranked.groupBy(*groups).agg((at("_low") * 0.5 + at("_high") * 0.5).alias("median"))

"""Daily activity of the whole log, the feed of the product dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.functions.columns import utc_date
from stepwise.operators.events import first_copies, first_copies_sql, narrowed


def _timed(raw: DataFrame) -> DataFrame:
    return first_copies(narrowed(raw, [C.VISITOR, C.STEP, C.TS])).filter(F.col(C.TS).isNotNull())


def daily_step_activity(raw: DataFrame) -> DataFrame:
    """Events and distinct visitors per (UTC date, event name), NULL names kept."""
    return (
        _timed(raw)
        .groupBy(utc_date(C.TS).alias("event_date"), C.STEP)
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct(C.VISITOR).alias("visitors"))
    )


def approx_daily_visitors(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``daily_step_activity`` with visitors estimated by HyperLogLog++ sketches."""
    return (
        _timed(raw)
        .groupBy(utc_date(C.TS).alias("event_date"), C.STEP)
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct(C.VISITOR, rsd).alias("visitors"))
    )


# Reference SQL (DuckDB).
DAILY_STEP_ACTIVITY_SQL = f"""
SELECT CAST(original_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, event,
  count(*) AS events, count(DISTINCT anonymous_id) AS visitors
FROM ({first_copies_sql()}) WHERE original_timestamp IS NOT NULL
GROUP BY 1, 2"""

"""Marketing attribution: which campaigns' landing-page visits led to starts and finishes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.functions.columns import order_key


def url_parameter(url: Column, name: str) -> Column:
    """Lower-cased value of a query parameter's first occurrence; ``none`` if missing or empty."""
    query = F.regexp_extract(F.substring_index(url, "#", 1), r"(?s)\?(.*)", 1)
    value = F.lower(F.regexp_extract(query, rf"(?:^|&){name}(?:=([^&]*))?(?=&|\z)", 1))
    return F.coalesce(F.nullif(value, F.lit("")), F.lit("none"))


def campaign_attribution(log: DataFrame, summary: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Starts and finishes credited to the (source, campaign) of earlier landing-page visits.

    A starter's visits up to the first start share one credit evenly (``linear_starts``, and
    ``linear_finishes`` for those who finished); ``first_touch`` and ``last_touch`` give it
    whole to the first or last visit.  A starter without visits counts for ``none``.  Visits
    are first counted per visitor and campaign, so a busy visitor moves few rows.
    """
    starters = summary.filter(F.col("start_first").isNotNull()).select(
        C.VISITOR, "start_first", (F.col("finish_count") > 0).alias("finished")
    )
    url = F.col("context_page_url")
    visits = log.filter((F.col(C.STEP) == roles.land) & F.col(C.TS).isNotNull()).select(
        C.VISITOR, C.TS, order_key().alias("key"),
        url_parameter(url, "utm_source").alias("source"), url_parameter(url, "utm_campaign").alias("campaign"),
    )
    touched = (
        visits.join(starters.select(C.VISITOR, "start_first"), C.VISITOR)
        .filter(F.col(C.TS) <= F.col("start_first"))
        .groupBy(C.VISITOR, "source", "campaign")
        .agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("first"), F.max("key").alias("last"))
    )
    totals = touched.groupBy(C.VISITOR).agg(
        F.sum("n").alias("touches"), F.min("first").alias("first_key"), F.max("last").alias("last_key")
    )
    credited = starters.join(totals, C.VISITOR, "left").join(touched, C.VISITOR, "left")
    none, sure = F.lit("none"), F.lit(True)
    share = F.coalesce(F.col("n") / F.col("touches"), F.lit(1.0))
    return credited.groupBy(F.coalesce("source", none).alias("source"), F.coalesce("campaign", none).alias("campaign")).agg(
        F.count_if(F.coalesce(F.col("first") == F.col("first_key"), sure)).alias("first_touch"),
        F.count_if(F.coalesce(F.col("last") == F.col("last_key"), sure)).alias("last_touch"),
        F.sum(share).alias("linear_starts"),
        F.sum(F.when(F.col("finished"), share).otherwise(F.lit(0.0))).alias("linear_finishes"),
    )

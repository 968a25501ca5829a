"""Reminder variants compared with each other, with the uncertainty of every difference."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.functions.columns import ratio
from stepwise.functions.frames import flag_match_within
from stepwise.sources.ingest import load_reminders

RESAMPLES = 2000
# Accounts that a variant needs for an interval.
LEAST_ACCOUNTS = 30
OUTCOMES = {"resumed": "resume", "finished": "finish"}


def poisson_weights(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each key is drawn in each resample: Poisson numbers of mean 1 that depend on
    the key alone, so that all rows of a key agree, wherever they are."""
    x = keys.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    uniform = (x ^ (x >> np.uint64(31))) / 2.0**64
    return np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)]), uniform)


def _resampled(accounts: DataFrame, resamples: int) -> DataFrame:
    """Per variant and resample: reminders and outcomes, each account's as often as it is drawn."""
    totals = ["n", *OUTCOMES]

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for variant, rows in batch.groupby("variant"):
                held = sums.setdefault(variant, np.zeros((len(totals), resamples), np.int64))
                for start in range(0, len(rows), 500):
                    part = rows[start:start + 500]
                    held += part[totals].to_numpy().T @ poisson_weights(part["key"].to_numpy(), resamples)
        for variant, held in sums.items():
            yield pd.DataFrame({"variant": variant, "resample": range(resamples)} | dict(zip(totals, held, strict=True)))

    drawn = accounts.mapInPandas(draw, "variant string, resample int, " + ", ".join(f"{t} long" for t in totals))
    return drawn.groupBy("variant", "resample").agg(*[F.sum(t).alias(t) for t in totals])


def reminder_variant_lift(
    reminders: DataFrame, log: DataFrame, horizon_hours: int = 48, resamples: int = RESAMPLES, roles: Roles = DEFAULT_ROLES
) -> DataFrame:
    """How much more often one reminder variant is followed by a resumed or finished test.

    One row per outcome and pair of variants; ``low`` and ``high`` enclose the middle 95 % of the
    lift over resamples of whole accounts (a bootstrap that weights accounts by Poisson numbers,
    so it takes one aggregate and no draw of rows).  They are NULL where a variant has fewer than
    30 accounts.
    """
    rows = load_reminders(reminders).select("reminder_id", C.ACCOUNT, "variant", "sent_at")
    for outcome, role in OUTCOMES.items():
        events = log.filter(F.col(C.STEP) == roles.name_of(role)).select(F.col(C.ACCOUNT).alias("_acct"), C.TS)
        rows = flag_match_within(rows, C.ACCOUNT, F.col("sent_at"), dt.timedelta(hours=horizon_hours), events, "_acct", C.TS, outcome, include_start=False)
    accounts = rows.groupBy(C.ACCOUNT, "variant").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(o).alias(o) for o in OUTCOMES])
    accounts = accounts.withColumn("key", F.xxhash64(C.ACCOUNT))
    totals = accounts.groupBy("variant").agg(F.count(F.lit(1)).alias("accounts"), *[F.sum(c).alias(c) for c in ("n", *OUTCOMES)])

    def pairs(counts: DataFrame, keys: list[str]) -> DataFrame:
        """Every pair of variants side by side, a row per outcome."""
        each = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("hits")) for o in OUTCOMES])
        long = counts.select("*", F.inline(each)).drop(*OUTCOMES).withColumn("rate", ratio("hits", "n")).drop("hits")
        other = long.withColumnsRenamed({c: f"baseline_{c}" for c in long.columns if c not in ("outcome", *keys)})
        return long.join(other, ["outcome", *keys]).filter("variant > baseline_variant").withColumn("lift", F.col("rate") - F.col("baseline_rate"))

    bounds = pairs(_resampled(accounts, resamples), ["resample"]).groupBy("outcome", "variant", "baseline_variant").agg(
        F.percentile("lift", F.array(F.lit(0.025), F.lit(0.975))).alias("bounds"))
    enough = F.least("accounts", "baseline_accounts") >= LEAST_ACCOUNTS
    return pairs(totals, []).join(bounds, ["outcome", "variant", "baseline_variant"], "left").select(
        "outcome", "variant", F.col("baseline_variant").alias("baseline"), F.col("n").alias("reminders"), F.col("baseline_n").alias("baseline_reminders"),
        "rate", "baseline_rate", "lift", *[F.when(enough, F.col("bounds")[i]).alias(name) for i, name in enumerate(("low", "high"))])

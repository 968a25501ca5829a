"""Every query with reference SQL gives the same rows as DuckDB over the sample tables."""

from __future__ import annotations

import inspect
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from stepwise.operators import (
    activity,
    cleaning,
    cohorts,
    engagement,
    paths,
    profile,
    profile_upsert,
    resumption,
    schedules,
    segments,
)
from stepwise.plans import jobs
from stepwise.sources import ingest
from stepwise.streaming import hourly as stream_hourly
from stepwise.streaming import ingest as stream_ingest
from stepwise.streaming import profile as stream_profile

SQL_MODULES = [
    activity, cleaning, cohorts, engagement, paths, profile, profile_upsert, resumption, schedules,
    segments, ingest, stream_hourly, stream_ingest, stream_profile,
]
TABLES = ["track_events", "reminders", "test_schedules", "questions"]


def reference_sql() -> dict[str, str]:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        for mod in SQL_MODULES:
            sql = getattr(mod, name.upper() + "_SQL", None)
            if sql:
                out[name] = sql
    return out


CASES = reference_sql()


def canon(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return "<null>"
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "<null>"
        return repr(round(float(v), 9))
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return repr([canon(x) for x in v])
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert(None) if v.tzinfo else v).isoformat()
    return str(v)


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(canon(float(v)) if isinstance(v, (int, np.integer)) and not isinstance(v, bool) else canon(v) for v in rec))
    return sorted(out)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf001, name):
    ours = getattr(jobs, name)(spark, sf001).toPandas()
    theirs = duck(os.path.abspath(sf001), CASES[name])
    assert list(ours.columns) == list(theirs.columns)
    assert rows(ours) == rows(theirs)

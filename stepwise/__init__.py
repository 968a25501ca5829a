"""stepwise: behavioural analytics on tracking-event logs, built on Spark DataFrames.

The package turns a raw log of "who did what and when" into the clean per-visitor
history of people whose journey starts inside the extract, and computes funnels,
timings, resumption, engagement depth, device and referrer segments, cohorts and
path statistics from it.  Every operator is a function from DataFrames to a
DataFrame; the jobs in :mod:`stepwise.plans.jobs` wire them to stored tables.
"""

from stepwise.config import DEFAULT_ROLES, Roles

__all__ = ["DEFAULT_ROLES", "Roles"]

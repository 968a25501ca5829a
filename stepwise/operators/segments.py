"""Device segments: the class implied by screen width, and accounts per class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.functions.columns import device_class as device_class_of


def device_class(log: DataFrame) -> DataFrame:
    """Every clean event with its account and device class (NULL width gives NULL)."""
    return log.select(C.EVENT_ID, C.ACCOUNT, device_class_of().alias("device_type"))


def segment_members(log: DataFrame, segment: str = C.PC) -> DataFrame:
    """Distinct named accounts with at least one clean event in ``segment``."""
    return (
        device_class(log)
        .filter((F.col("device_type") == segment) & F.col(C.ACCOUNT).isNotNull())
        .select(C.ACCOUNT, "device_type")
        .distinct()
    )


def device_accounts(log: DataFrame) -> DataFrame:
    """Distinct named accounts per device class, NULL class included; classes overlap."""
    return device_class(log).groupBy("device_type").agg(F.count_distinct(C.ACCOUNT).alias("accounts"))


def device_accounts_single(log: DataFrame, segment: str = C.PHONE) -> DataFrame:
    """``device_accounts`` for one class; no row if the class never occurs."""
    classes = device_class(log).filter(F.col("device_type") == segment)
    return classes.groupBy("device_type").agg(F.count_distinct(C.ACCOUNT).alias("accounts"))


def approx_device_accounts(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``device_accounts`` from HyperLogLog++ sketches: one pass, no distinct shuffle.

    ``rsd`` is the relative standard deviation of each estimate.
    """
    return device_class(log).groupBy("device_type").agg(
        F.approx_count_distinct(C.ACCOUNT, rsd).alias("accounts")
    )


def cross_device_accounts(log: DataFrame) -> DataFrame:
    """Accounts seen on two or more device classes, with the classes and devices used.

    Events are reduced to one row per account and device first, so an account shared by a busy
    kiosk costs a few rows; sets of the three classes stay small however many devices there are.
    """
    devices = log.filter(F.col(C.ACCOUNT).isNotNull()).groupBy(C.ACCOUNT, C.VISITOR).agg(F.collect_set(device_class_of()).alias("seen"))
    accounts = devices.groupBy(C.ACCOUNT).agg(F.flatten(F.collect_set("seen")).alias("seen"), F.count(C.VISITOR).alias("visitors"))
    return accounts.select(C.ACCOUNT, F.sort_array(F.array_distinct("seen")).alias("device_types"), "visitors").filter(F.size("device_types") >= 2)

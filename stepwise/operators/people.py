"""One row per person, whatever devices they used and whenever they signed in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.functions.columns import flag, order_key
from stepwise.operators.events import CORE_COLUMNS, first_copies, narrowed, with_visitor
from stepwise.operators.history import along, carried, earlier, in_pieces, inside, later


def with_person(events: DataFrame) -> DataFrame:
    """``events`` with the account they belong to in place of the one they state.

    An event without an account belongs to the device's next account in its history, else to the
    latest earlier one; it stays NULL on a device that nobody ever signs in on.
    """
    account = F.col(C.ACCOUNT)
    known = F.when(account.isNotNull(), order_key())
    events = carried(
        in_pieces(events),
        {"first": F.min_by(account, known), "last": F.max_by(account, known)},
        {"_next": F.first("first", True).over(later(along())), "_previous": F.last("last", True).over(earlier(along()))},
    )
    ahead = F.first(account, True).over(inside().rowsBetween(0, Window.unboundedFollowing))
    behind = F.last(account, True).over(inside().rowsBetween(Window.unboundedPreceding, 0))
    return events.withColumn(C.ACCOUNT, F.coalesce(ahead, "_next", behind, "_previous"))


def person_profile(raw: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Stage flags, devices and events of every person whose history starts in the log.

    A person is an account, or a device that no account used; the cleaning rule judges all of
    the person's events together.  Either ``user_id`` or ``anonymous_id`` is set.  Events are summed up per
    person and device first, so an account on many devices is no larger than one on few.
    """
    step = F.col(C.STEP)
    person = [F.col(C.ACCOUNT), F.when(F.col(C.ACCOUNT).isNull(), F.col(C.VISITOR)).alias("_alone")]
    events = with_person(with_visitor(first_copies(narrowed(raw, CORE_COLUMNS))).select(C.EVENT_ID, *CORE_COLUMNS))
    flags = [name for name, _ in roles.stages]
    devices = events.groupBy(*person, C.VISITOR).agg(
        F.count(F.lit(1)).alias("event_count"), F.min(order_key()).alias("since"), F.min_by(step, order_key()).alias("opens"),
        *[flag(F.count_if(step == event) > 0).alias(name) for name, event in roles.stages],
    )
    people = devices.groupBy(C.ACCOUNT, "_alone").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("event_count").alias("event_count"), F.min_by("opens", "since").alias("opens"),
        *[F.max(name).alias(name) for name in flags],
    )
    started, finished = flags[0], flags[2]
    kept = people.filter(F.col("opens").isin(*roles.entry) & ((F.col(finished) == 0) | (F.col(started) == 1)))
    return kept.select(C.ACCOUNT, F.col("_alone").alias(C.VISITOR), "devices", "event_count", *flags)

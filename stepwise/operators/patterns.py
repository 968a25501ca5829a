"""Sequences of steps that are common before people leave the test."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.functions.columns import order_key, ratio
from stepwise.operators.history import PIECE, along, carried, in_pieces, inside
from stepwise.operators.paths import ARROW
from stepwise.session import shared_dir


def subsequences(items: Iterable[int], size: int, allowed: set[tuple[int, int]] | None = None) -> tuple[list[int], list[tuple[int, ...]]]:
    """The items that a history needs to keep all its subsequences of up to ``size`` items, and
    the different subsequences of two items and more.

    An item adds nothing if no shorter subsequence appeared since the same item came last, so
    however long a history is, what it needs soon stops growing.  With ``allowed``, only
    subsequences whose every pair of items is among these are made.
    """
    stems: list[tuple[int, ...]] = [()]  # those that can still grow, in order of appearance
    needed, found, seen = [], [], {}
    for item in items:
        start, end = seen.get(item, 0), len(stems)
        if start == end:
            continue
        seen[item] = end
        needed.append(item)
        for stem in stems[start:end]:
            if allowed is None or all((x, item) in allowed for x in stem):
                longer = (*stem, item)
                if stem:
                    found.append(longer)
                if len(longer) < size:
                    stems.append(longer)
    return needed, found


def _steps_before_finish(log: DataFrame, facts: DataFrame, roles: Roles) -> DataFrame:
    """What every starter did before their first finish: name and action, runs of equal ones once."""
    item = F.concat(C.STEP, F.coalesce(F.concat(F.lit(":"), F.col("action")), F.lit("")))
    before = F.col("finish").isNull() | (order_key() < F.col("finish"))
    events = in_pieces(log)
    pieces = events.select(C.VISITOR, PIECE).distinct().join(facts, C.VISITOR)
    events = events.join(pieces, [C.VISITOR, PIECE]).filter(F.col(C.STEP).isNotNull() & before)
    events = events.select(C.VISITOR, PIECE, C.EVENT_ID, C.TS, item.alias("item"), F.col("finish").isNull().alias("leaver"))
    events = carried(events, {"last": F.max_by("item", order_key())}, {"_last": F.lag("last").over(along())})
    previous = F.coalesce(F.lag("item").over(inside()), "_last")
    return events.withColumn("_previous", previous).filter(F.col("_previous").isNull() | (F.col("_previous") != F.col("item")))


def _short_histories(steps: DataFrame, items: list[str], size: int) -> DataFrame:
    """``leaver`` and ``steps`` per visitor: numbers of ``items``, as few as keep all subsequences."""
    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(steps=[subsequences(s, size)[0] for s in batch["steps"]])

    numbers = steps.sparkSession.createDataFrame(list(enumerate(items)), "code int, item string")
    ordered = F.sort_array(F.collect_list(F.struct(order_key().alias("at"), "code")))
    pieces = steps.join(F.broadcast(numbers), "item").groupBy(C.VISITOR, "leaver", PIECE).agg(F.transform(ordered, lambda e: e["code"]).alias("steps"))
    pieces = pieces.mapInPandas(shorten, pieces.schema)
    joined = F.sort_array(F.collect_list(F.struct(PIECE, "steps")))
    return pieces.groupBy(C.VISITOR, "leaver").agg(F.flatten(F.transform(joined, lambda p: p["steps"])).alias("steps")).select("leaver", "steps")


def _shown(histories: DataFrame, size: int, allowed: set[tuple[int, int]] | None = None) -> DataFrame:
    """How many leavers and finishers show each pattern; added up per task before the shuffle."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for leaver, steps in zip(batch["leaver"], batch["steps"], strict=True):
                counts[leaver].update(subsequences(steps, size, allowed)[1])
        rows = [(list(p), counts[True][p], counts[False][p]) for p in counts[True]]
        rows += [(list(p), 0, n) for p, n in counts[False].items() if p not in counts[True]]
        yield pd.DataFrame(rows, columns=["codes", "leavers", "finishers"])

    return histories.mapInPandas(count, "codes array<int>, leavers long, finishers long").groupBy("codes").agg(
        F.sum("leavers").alias("leavers"), F.sum("finishers").alias("finishers"))


def dropoff_patterns(log: DataFrame, support: float = 0.05, size: int = 4, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Patterns of 2 to ``size`` steps that at least a ``support`` share of the leavers show.

    Leavers started and never finished.  A history shows a pattern if its steps occur in that
    order, with or without others between.  ``leave_rate`` is the share of leavers among all
    starters who show the pattern.

    Steps that too few leavers have are dropped first.  Pieces of a history are reduced to the
    steps that their subsequences need, so the busiest visitor's history is short when its pieces
    meet; longer patterns are only made of common pairs.
    """
    step = F.col(C.STEP)
    facts = log.groupBy(C.VISITOR).agg(
        F.min(F.when(step == roles.finish, order_key())).alias("finish"), F.count_if(step == roles.start).alias("starts"),
    ).filter("starts > 0")
    shared_dir(log.sparkSession)
    steps = _steps_before_finish(log, facts, roles).checkpoint()
    leavers = steps.filter("leaver").agg(F.count_distinct(C.VISITOR)).first()[0]  # each has a start
    least = math.ceil(Fraction(str(support)) * leavers)
    # At most 1 / support times the average number of different steps can be that common.
    holders = steps.filter("leaver").groupBy("item").agg(F.count_distinct(C.VISITOR).alias("n"))
    items = sorted(r["item"] for r in holders.filter(F.col("n") >= least).collect())
    histories = _short_histories(steps, items, size).checkpoint()
    pairs = {tuple(r["codes"]) for r in _shown(histories, 2).filter(F.col("leavers") >= least).collect()}
    names = F.array(*[F.lit(i) for i in items]).cast("array<string>")
    common = _shown(histories, size, pairs).filter((F.col("leavers") >= least) & (F.col("leavers") > 0))
    return common.select(
        F.array_join(F.transform("codes", lambda c: F.get(names, c)), ARROW).alias("pattern"), F.size("codes").alias("items"), "leavers", "finishers",
        ratio("leavers", F.lit(leavers)).alias("leaver_share"), ratio("leavers", F.col("leavers") + F.col("finishers")).alias("leave_rate"))

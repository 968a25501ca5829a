"""Paths: journeys as strings, common paths, step-to-step transitions and finish odds.

Per-visitor paths are assembled in two levels so no single task sorts a whole
busy visitor: events are first gathered per piece of the visitor's history in
parallel, each piece is ordered and, where asked, collapsed; the pieces of a visitor
(at most one per quarter hour of the extract, plus one for untimed events) are then
joined in time order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.functions.columns import order_key, ratio
from stepwise.operators.events import CORE_COLUMNS, first_copies, narrowed
from stepwise.operators.history import PIECE, along, carried, in_pieces, inside

ARROW = " → "


def _names_in_order(events: DataFrame) -> DataFrame:
    """Per (visitor, piece): event names in history order (NULL names kept) and the count."""
    item = F.struct(
        F.col(C.TS).isNotNull().alias("timed"),
        F.col(C.TS).alias("ts"),
        F.col(C.EVENT_ID).alias("id"),
        F.col(C.STEP).alias("name"),
    )
    return in_pieces(events).groupBy(C.VISITOR, PIECE).agg(
        F.transform(F.sort_array(F.collect_list(item)), lambda x: x["name"]).alias("names"),
        F.count(C.VISITOR).alias("n"),
    )


def _collapse(names: Column) -> Column:
    """Drop repeats of the previous element (consecutive duplicates).

    ``names`` must be a stored column: an expression would be evaluated for every element.
    """
    return F.filter(names, lambda x, i: (i == 0) | (x != F.element_at(names, i)))


def _join_pieces(pieces: DataFrame, value: str) -> Column:
    """Concatenate a visitor's per-piece arrays in piece order."""
    return F.flatten(
        F.transform(F.sort_array(F.collect_list(F.struct(PIECE, value))), lambda x: x[value])
    )


def user_journeys(raw: DataFrame) -> DataFrame:
    """Every visitor's event names joined with arrows in history order, from the raw log.

    One row per visitor plus one for events without a visitor; NULL names are
    skipped and a journey of only NULL names is NULL.  ``event_count`` counts events
    with a visitor (0 for the NULL group).  Sorted by ``event_count``, largest first.
    """
    events = first_copies(narrowed(raw, CORE_COLUMNS)).select(C.EVENT_ID, C.VISITOR, C.STEP, C.TS)
    pieces = _names_in_order(events).withColumn("names", F.filter("names", lambda x: x.isNotNull()))
    per_visitor = pieces.groupBy(C.VISITOR).agg(
        _join_pieces(pieces, "names").alias("names"), F.sum("n").alias("event_count")
    )
    journey = F.when(F.size("names") > 0, F.array_join("names", ARROW))
    return per_visitor.select(C.VISITOR, journey.alias("journey"), F.col("event_count").cast("long")).orderBy(
        F.col("event_count").desc()
    )


def collapsed_paths(log: DataFrame) -> DataFrame:
    """Per clean visitor with a named event: non-NULL names with consecutive repeats collapsed."""
    named = in_pieces(log.filter(F.col(C.STEP).isNotNull())).select(C.EVENT_ID, C.VISITOR, C.STEP, C.TS, PIECE)
    pieces = _names_in_order(named).withColumn("names", _collapse(F.col("names")))
    per_visitor = pieces.groupBy(C.VISITOR).agg(_join_pieces(pieces, "names").alias("names"))
    return per_visitor.select(
        C.VISITOR, F.array_join(_collapse(F.col("names")), ARROW).alias("path")
    )


def top_journeys(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most common collapsed paths, ties broken by path in binary order."""
    paths = collapsed_paths(log)
    counts = paths.groupBy("path").agg(F.count(F.lit(1)).alias("visitors"))
    with_path = counts.select(F.sum("visitors")).scalar()
    top = counts.orderBy(F.col("visitors").desc(), F.col("path").asc()).limit(k)
    # ``k`` rows at most: the rank is a window over the already-limited result.
    rank = F.row_number().over(Window.orderBy(F.col("visitors").desc(), F.col("path").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "path", "visitors", ratio(F.col("visitors"), with_path).alias("share")
    )


def _next_events(numbered_log: DataFrame) -> DataFrame:
    """Each clean event with the name of the visitor's next event (NULL after the last).

    The last event of a piece is followed by the first of the next piece, so a busy
    visitor's events spread over all partitions.
    """
    name = F.struct(C.STEP)  # tells a next event without a name from no next event
    events = carried(in_pieces(numbered_log), {"opens": F.min_by(name, order_key())}, {"_opens": F.lead("opens").over(along())})
    events = events.withColumn("_next", F.coalesce(F.lead(name).over(inside()), "_opens"))
    return events.select(
        C.VISITOR, F.col(C.STEP).alias("from_event"), F.col("_next")[C.STEP].alias("to_event"), F.col("_next").isNotNull().alias("_has_next")
    )


def step_transitions(numbered_log: DataFrame) -> DataFrame:
    """How often one event directly follows another, and for how many visitors."""
    pairs = _next_events(numbered_log).filter(F.col("_has_next"))
    return pairs.groupBy("from_event", "to_event").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct(C.VISITOR).alias("visitors")
    )


def _state(name: Column, roles: Roles) -> Column:
    expr = None
    for role, event in roles.items():
        expr = F.when(name == event, F.lit(role)) if expr is None else expr.when(name == event, F.lit(role))
    return expr.otherwise(F.lit("other"))


def transition_counts(numbered_log: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Moves between states (the seven roles, ``other``, and ``exit`` after the last event)."""
    moves = _next_events(numbered_log).select(
        _state(F.col("from_event"), roles).alias("src"),
        F.when(F.col("_has_next"), _state(F.col("to_event"), roles)).otherwise(F.lit("exit")).alias("dst"),
    )
    return moves.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("moves"))


def absorption_probability(counts: dict[tuple[str, str], int], target: str = "finish", sink: str = "exit") -> dict[str, float]:
    """Least non-negative solution of h(s) = sum_t p(s, t) h(t), h(target) = 1, h(sink) = 0."""
    states = sorted({s for s, _ in counts} | {t for _, t in counts} | {target, sink})
    out = {s: 0.0 for s in states}
    out[target] = 1.0
    # States that can reach the target through moves with positive count.
    reach = {target}
    changed = True
    while changed:
        changed = False
        for (s, t), n in counts.items():
            if n > 0 and t in reach and s not in reach and s != sink:
                reach.add(s)
                changed = True
    live = [s for s in states if s in reach and s != target]
    if not live:
        return out
    index = {s: i for i, s in enumerate(live)}
    a = np.eye(len(live))
    b = np.zeros(len(live))
    totals: dict[str, int] = {}
    for (s, _), n in counts.items():
        totals[s] = totals.get(s, 0) + n
    for (s, t), n in counts.items():
        if s not in index or totals.get(s, 0) == 0:
            continue
        p = n / totals[s]
        if t == target:
            b[index[s]] += p
        elif t in index:
            a[index[s], index[t]] -= p
    h = np.linalg.solve(a, b)
    for s, i in index.items():
        out[s] = float(min(max(h[i], 0.0), 1.0))
    return out


def finish_probability_by_step(numbered_log: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Chance of going on to finish from each state under a first-order step model.

    The move counts are aggregated on the cluster into at most 9 x 9 cells; only
    that fixed-size table reaches the driver, where the absorbing-chain system is
    solved.
    """
    counts = transition_counts(numbered_log, roles)
    cells = {(r["src"], r["dst"]): int(r["moves"]) for r in counts.collect()}
    # Moves out of the finish state are ignored: finishing is absorbing.
    h = absorption_probability({k: v for k, v in cells.items() if k[0] != "finish"})
    visits: dict[str, int] = {}
    for (s, _), n in cells.items():
        visits[s] = visits.get(s, 0) + n
    rows = [(s, visits[s], h.get(s, 0.0)) for s in sorted(visits)]
    schema = T.StructType(
        [
            T.StructField("state", T.StringType()),
            T.StructField("visits", T.LongType()),
            T.StructField("finish_probability", T.DoubleType()),
        ]
    )
    return numbered_log.sparkSession.createDataFrame(rows, schema)

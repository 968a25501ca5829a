"""Column expressions: time arithmetic, ordering keys, device classes and label clean-up.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepwise import config as C


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end`` (0.9 s to 1.1 s is 1).

    Negative when ``end`` is earlier, NULL when either side is NULL.
    """
    return (whole_seconds(end) - whole_seconds(start)).cast("long")


def whole_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch, rounded toward minus infinity, as BIGINT."""
    return floor_div(F.unix_micros(col(ts)), 1_000_000)


def floor_div(value: Column, divisor: int) -> Column:
    """``value`` divided by ``divisor``, rounded toward minus infinity, as BIGINT."""
    # (v - pmod(v, d)) is an exact multiple of d, so integral division is exact.
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def order_key(ts: str = C.TS, tiebreak: str = C.EVENT_ID) -> Column:
    """Sort key of a visitor's history: time with NULL times first, then event id.

    Comparable with ``min_by``/``max_by``; the leading flag puts NULL times first
    regardless of how the engine orders NULL struct fields.
    """
    return F.struct(
        F.col(ts).isNotNull().alias("has_time"),
        F.col(ts).alias("time"),
        F.col(tiebreak).alias("tiebreak"),
    )


def sort_columns(ts: str = C.TS, tiebreak: str = C.EVENT_ID) -> list[Column]:
    """The same history order as ``order_key`` for ``orderBy``/``sortWithinPartitions``."""
    return [F.col(ts).asc_nulls_first(), F.col(tiebreak).asc_nulls_first()]


def device_class(width: str | Column = "context_screen_width") -> Column:
    """Device class implied by screen width; NULL width gives NULL."""
    w = col(width)
    return (
        F.when(w <= C.PHONE_MAX_WIDTH, F.lit(C.PHONE))
        .when(w <= C.TABLET_MAX_WIDTH, F.lit(C.TABLET))
        .when(w > C.TABLET_MAX_WIDTH, F.lit(C.PC))
    )


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(col(ts))


def normalise_referrer(domain: str | Column) -> Column:
    """Unify spellings of a referring domain.

    Trim, lower-case, drop one trailing dot and one leading ``www.``; an empty
    value, ``$direct`` or NULL means the visitor came directly.
    """
    d = F.lower(F.trim(col(domain)))
    d = F.regexp_replace(d, r"\.$", "")
    d = F.regexp_replace(d, r"^www\.", "")
    return F.when(d.isNull() | (d == "") | (d == "$direct"), F.lit("direct")).otherwise(d)


# Browser families by the first matching user-agent fragment (case-sensitive).
BROWSER_RULES = [
    ("bot", ["HeadlessChrome", "curl/"]),
    ("edge", ["Edg/"]),
    ("firefox", ["Firefox/"]),
    ("chrome", ["Chrome/"]),
    ("safari", ["Safari/"]),
]

# Operating systems by the first matching user-agent fragment (case-sensitive).
OS_RULES = [
    ("android", ["Android"]),
    ("ios", ["iPhone", "iPad"]),
    ("windows", ["Windows"]),
    ("macos", ["Mac OS X"]),
    ("linux", ["Linux"]),
]


def classify_agent(agent: str | Column, rules: list[tuple[str, list[str]]], default: str = "other") -> Column:
    """Label of the first rule with a fragment contained in ``agent``, else ``default``."""
    a = col(agent)
    expr = None
    for label, fragments in rules:
        cond = None
        for frag in fragments:
            c = a.contains(frag)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr, F.lit(default))


def normalise_reason(reason: str | Column) -> Column:
    """Trim, lower-case and squeeze white space; free-text ``other: ...`` becomes ``other``."""
    r = F.lower(F.trim(F.regexp_replace(col(reason), r"\s+", " ")))
    return F.when(r.startswith("other:"), F.lit("other")).otherwise(r)


def locale_parts(locale: str | Column) -> tuple[Column, Column]:
    """Language and region of a browser locale such as ``en-IN``, ``en_in`` or ``EN``.

    The language is the lower-cased leading letters, the region the upper-cased
    letters after the first ``-`` or ``_``; a missing part is ``unknown``.
    """
    loc = F.trim(col(locale))
    lang = F.lower(F.regexp_extract(loc, r"^([A-Za-z]+)", 1))
    region = F.upper(F.regexp_extract(loc, r"^[A-Za-z]+[-_]([A-Za-z]+)", 1))
    unknown = F.lit("unknown")
    return (
        F.when(lang.isNull() | (lang == ""), unknown).otherwise(lang),
        F.when(region.isNull() | (region == ""), unknown).otherwise(region),
    )


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as DOUBLE, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def flag(cond: Column) -> Column:
    """1 if the condition holds, else 0, as INT."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")

"""Document fingerprints from closed syncmers, built from SQL functions alone.

A run of characters is an anchor when the smallest of its inner pieces (by hash) lies at either
end, and the hash of its first piece ends in zeros.  Both depend on the run alone, never on its
surroundings, so an edit moves no anchor outside the edit.  Runs start at every character, and
a text has about one anchor for every 20 and one at its start.  An anchor is kept with its place
and a hash of all pieces from there to the next anchor, so no character goes unseen.

Two texts are as like as the anchors that they have in common in the same order: anchors that
moved by the same distance form a block, and the heaviest chain of blocks in order counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of an inner piece, inner pieces of a run, and the bits of the first hash that must be 0.
PIECE, PIECES, ZEROS = 8, 5, 0b111
# An anchor is a number: its place, then this many bits of its hash.
HASH_BITS = 24


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def runs(text: Column | str) -> Column:
    """The anchors of a text that isn't null, by place; the first is the text's start."""
    # The last pieces are shorter, down to one character.
    pieces = F.transform(F.regexp_extract_all(as_column(text), F.lit(f"(?s)(?=(.{{1,{PIECE}}}))."), F.lit(1)), lambda p: F.xxhash64(p))

    def chosen(hashes: Column) -> Column:
        last = F.size(hashes) - (PIECE - 1) - PIECES
        starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        closed = lambda i: F.array_min(F.slice(hashes, i + 1, PIECES)).isin(F.get(hashes, i), F.get(hashes, i + PIECES - 1))
        found = F.filter(starts, lambda i: (F.get(hashes, i).bitwiseAND(F.lit(ZEROS)) == 0) & closed(i))
        upto = lambda places, j: F.coalesce(F.get(places, j + 1), F.size(hashes))
        held = lambda places: F.transform(places, lambda i, j: _anchor(i, F.xxhash64(F.slice(hashes, i + 1, upto(places, j) - i))))
        return let(F.concat(F.array(F.lit(0)), found), held)

    return let(pieces, chosen)


def anchors(text: Column | str) -> Column:
    """The fingerprint of a text, null read as empty."""
    return runs(F.coalesce(as_column(text), F.lit("")))


def spliced(text: Column | str, keep: Column | str, before: Column | str, after: Column | str) -> Column:
    """``runs`` of a text made of the first ``keep`` characters of one and the start of another.

    ``before`` and ``after`` are the runs of these two.  Anchors don't depend on what surrounds
    them, so only two stretches are read again: from the last anchor before the seam to the
    first one after it, and from the last anchor to the end.
    """
    text, keep, run = as_column(text), as_column(keep), PIECE + PIECES - 1
    taken = F.length(text) - keep
    moved = lambda found, by: let(F.shiftleft(by.cast("long"), HASH_BITS), lambda n: F.transform(found, lambda x: x + n))
    but_last = lambda found: F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0)))
    last_place = lambda found: _place(F.element_at(found, -1)).cast("int")

    def seam(first: Column, rest: Column) -> Column:
        begin, stop = last_place(first), keep + F.coalesce(_place(F.get(rest, F.lit(0))).cast("int"), taken + 1)
        read = F.filter(runs(F.substring(text, begin + 1, stop + run - begin)), lambda x: _place(x) < stop - begin)
        return moved(read, begin)

    def end(rest: Column) -> Column:
        begin = keep + last_place(rest)
        return F.when(F.size(rest) > 0, moved(runs(F.substring(text, begin + 1, F.length(text))), begin)).otherwise(F.array().cast("array<bigint>"))

    first = let(keep - run, lambda n: F.filter(as_column(before), lambda x: (_place(x) == 0) | (_place(x) <= n)))
    rest = let(taken - run, lambda n: F.filter(as_column(after), lambda x: (_place(x) > 0) & (_place(x) <= n)))
    return let(first, lambda a: let(rest, lambda b: F.concat(but_last(a), seam(a, b), moved(but_last(b), keep), end(b))))


def _anchor(place: Column, value: Column) -> Column:
    return F.shiftleft(place.cast("long"), HASH_BITS).bitwiseOR(F.shiftrightunsigned(value, 64 - HASH_BITS))


def _place(anchor: Column) -> Column:
    return F.shiftright(anchor, HASH_BITS)


def _hash(anchor: Column) -> Column:
    return anchor.bitwiseAND(F.lit(2**HASH_BITS - 1))


def as_text(found: Column | str) -> Column:
    """Anchors as text: the distance from the one before and the hash of each, in lower-case hex."""
    found = as_column(found)
    gap = lambda x, i: _place(x) - F.when(i > 0, _place(F.get(found, i - 1))).otherwise(F.lit(0))
    return F.lower(F.array_join(F.transform(found, lambda x, i: F.concat(F.hex(gap(x, i)), F.lit("."), F.lpad(F.hex(_hash(x)), HASH_BITS // 4, "0"))), " "))


def _first_places(found: Column) -> Column:
    """(hash, first place) of the different anchors, by hash."""
    by_hash = F.sort_array(F.transform(found, lambda x: F.struct(_hash(x).alias("hash"), _place(x).alias("at"))))
    return let(by_hash, lambda s: F.filter(s, lambda x, i: (i == 0) | (F.get(s, i - 1)["hash"] != x["hash"])))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of the different anchors of two texts that both have in the same order, 0 to 1.

    The chain of blocks takes time with the square of the number of blocks, which is the number
    of places where the texts' common parts were moved or changed in length.
    """
    a, b = as_column(a), as_column(b)
    tagged = lambda found, side: F.transform(_first_places(found), lambda x: F.struct(x["hash"].alias("hash"), F.lit(side).alias("side"), x["at"].alias("at")))

    def common(both: Column) -> Column:
        """(place in a, place in b) of the anchors that both have, in the order of a."""
        pair = lambda x, i: F.when(F.get(both, i + 1)["hash"] == x["hash"], F.struct(x["at"].alias("a"), F.get(both, i + 1)["at"].alias("b")))
        return F.sort_array(F.filter(F.transform(both, pair), lambda p: p.isNotNull()))

    def blocks(pairs: Column) -> Column:
        """First and last place in b, and size, of each run of anchors that moved by one distance."""
        moved = lambda p: p["b"] - p["a"]
        starts = F.filter(F.transform(pairs, lambda p, i: F.when((i == 0) | (moved(p) != moved(F.get(pairs, i - 1))), i)), lambda i: i.isNotNull())

        def block(s: Column, start: Column, j: Column) -> Column:
            after = F.coalesce(F.get(s, j + 1), F.size(pairs))
            return F.struct(F.get(pairs, start)["b"].alias("first"), F.get(pairs, after - 1)["b"].alias("last"), (after - start).alias("n"))

        return let(starts, lambda s: F.transform(s, lambda start, j: block(s, start, j)))

    def heaviest(found: Column) -> Column:
        """Most anchors in a chain of blocks that follow each other in b as well."""
        def add(done: Column, x: Column) -> Column:
            before = F.array_max(F.transform(F.filter(done, lambda d: d["last"] < x["first"]), lambda d: d["n"]))
            return F.array_append(done, F.struct(x["last"].alias("last"), (x["n"] + F.coalesce(before, F.lit(0))).alias("n")))

        chains = F.aggregate(found, F.array().cast("array<struct<last:bigint,n:int>>"), add)
        return F.coalesce(F.array_max(F.transform(chains, lambda d: d["n"])), F.lit(0))

    def share(both: Column) -> Column:
        return let(common(both), lambda pairs: let(blocks(pairs), heaviest) / (F.size(both) - F.size(pairs)))

    return let(F.sort_array(F.concat(tagged(a, 0), tagged(b, 1))), share)

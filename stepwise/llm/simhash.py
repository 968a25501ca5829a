"""SimHash near-duplicates found through a generalised pigeonhole index.

Fingerprint bits that move together share a partition.  If two fingerprints differ in at
most ``distance`` bits, then for any thresholds that sum to ``distance`` - partitions + 1
they lie within the threshold in at least one partition.  Dynamic programming picks the
thresholds with the fewest estimated candidates; a partition whose values discriminate
badly gets -1 and is not probed.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.batches import cut, map_slices, text_column
from stepwise.llm.components import components

BITS = 64
SEED = 42
# Fingerprints under one index key that are compared with each other; larger groups are
# linked through shared neighbours instead, whose number is linear in the group.
GROUP = 64


def fingerprint(text: str, words: int = 3) -> int:
    """Majority bits of the XXH64 hashes of all word shingles; 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space separates words.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    stops = ends[words - 1:] if len(tokens) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), stops.tolist(), strict=True)], "<u8")
    set_bits = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, n // 4096 + 1):
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``id`` and ``print`` (the fingerprint as a signed long) per document; null texts are empty."""
    def apply(ids, texts):
        prints = np.array([fingerprint(t, words) for t in texts], np.uint64)
        return ids, prints.view(np.int64)

    rows = docs.select(docs[id_col].cast("long").alias("id"), text_column(docs, text_col).alias("text"))
    return map_slices(rows, lambda: apply, "id long, print long")


def bit_groups(together: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Split the bits into equal partitions, strongly correlated bits side by side.

    ``together[i, j]`` counts the fingerprints that have both bits set.
    """
    rate = together.diagonal() / max(1, total)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-12))
    linked = np.abs(together / max(1, total) - np.outer(rate, rate)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        group = [free.pop(0)]
        while len(group) < (BITS - sum(map(len, groups))) // (parts - k):
            best = max(free, key=lambda b: linked[b, group].sum())
            free.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def allocate(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """Thresholds, one per partition and summing to ``total``, of least summed cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for threshold, extra in options.items():
                key, value = used + threshold, cost + extra
                if key not in reached or value < reached[key][0]:
                    reached[key] = (value, [*chosen, threshold])
        best = reached
    return best[total]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _mask(bits) -> int:
    return _signed(sum(1 << b for b in bits))


def index_plan(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Partitions (bit numbers) and thresholds for these distinct fingerprints.

    Statistics cover every fingerprint: bit pairs are counted in one pass, equal partition
    values in another.  Only those counts reach the driver.
    """
    def counted(batches):
        import pyarrow as pa

        sums = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            for part in np.array_split(values, len(values) // 65536 + 1):
                bits = np.unpackbits(part, axis=1, bitorder="little").astype(np.float32)
                sums += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(BITS * BITS), "n": sums.ravel()})

    cells = prints.select("print").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    together = np.zeros(BITS * BITS)
    for row in cells:
        together[row["cell"]] = row["n"]
    together = together.reshape(BITS, BITS)
    total = prints.count()
    layouts = {m: bit_groups(together, total, m) for m in range(2, distance + 2)}
    keyed = prints.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("m"), F.lit(i).alias("i"), F.col("print").bitwiseAND(F.lit(_mask(bits))).alias("value"))
        for m, groups in layouts.items() for i, bits in enumerate(groups)
    ])).alias("k")).groupBy("k").count()
    equal = {(r["m"], r["i"]): float(r["pairs"]) for r in keyed.groupBy("k.m", "k.i").agg(F.sum(F.pow("count", F.lit(2))).alias("pairs")).collect()}
    best = None
    for m, groups in layouts.items():
        costs = []
        for i, bits in enumerate(groups):
            options = {-1: 0.0}
            for t in range(distance + 1):
                probes = sum(comb(len(bits), r) for r in range(t + 1))
                # A value one bit away is taken to be as common as chance leaves it.
                chance = total * total * probes / 2.0 ** len(bits)
                options[t] = total * probes + equal.get((m, i), 0.0) + chance
            costs.append(options)
        cost, thresholds = allocate(costs, distance - m + 1)
        if best is None or cost < best[0]:
            best = (cost, [(bits, t) for bits, t in zip(groups, thresholds, strict=True) if t >= 0])
    return best[1]


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has distinct longs ``print``.  Every pair in reach is connected: directly,
    or through members of the same crowded index key.
    """
    plan = index_plan(prints, distance)
    own, probes = [], []
    for i, (bits, threshold) in enumerate(plan):
        value = F.col("print").bitwiseAND(F.lit(_mask(bits)))
        flips = [_mask(c) for r in range(threshold + 1) for c in combinations(bits, r)]
        own.append(F.struct(F.lit(i).alias("part"), value.alias("value")))
        probes += [F.struct(F.lit(i).alias("part"), value.bitwiseXOR(F.lit(flip)).alias("value")) for flip in flips]
    held = prints.select(F.explode(F.array(*own)).alias("key"), F.col("print").alias("a")).select("key.*", "a")
    asked = prints.select(F.explode(F.array(*probes)).alias("key"), F.col("print").alias("b")).select("key.*", "b")
    crowded = cut(held.groupBy("part", "value").count().where(F.col("count") > GROUP).select("part", "value"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    if crowded.limit(1).count() == 0:
        return held.join(asked, ["part", "value"]).where(near & (F.col("a") < F.col("b"))).select("a", "b")
    sparse = held.join(crowded, ["part", "value"], "left_anti").join(asked, ["part", "value"])
    members = asked.join(crowded, ["part", "value"], "left_semi").select(F.col("b").alias("print")).distinct()
    return sparse.where(near & (F.col("a") < F.col("b"))).select("a", "b").union(linked_by_balls(members, distance))


def linked_by_balls(prints: DataFrame, distance: int) -> DataFrame:
    """Edges that connect all fingerprints within ``distance`` bits, without comparing pairs.

    Two fingerprints are that close exactly if some value lies within half the distance
    (rounded up) of one and within the rest of the other.  A value has few fingerprints so
    close to it, whatever the size of the group, and each is linked to the smallest.
    """
    near, far = distance // 2, distance - distance // 2
    flips = [_mask(c) for r in range(far + 1) for c in combinations(range(BITS), r)]
    inner = sum(comb(BITS, r) for r in range(near + 1))
    rows = prints.select("print", F.posexplode(F.array(*map(F.lit, flips))).alias("k", "flip")).select(
        F.col("print").bitwiseXOR(F.col("flip")).alias("centre"), "print", (F.col("k") < inner).alias("close")
    )
    # With an odd distance only a fingerprint in the inner ball may tie a centre's others together.
    balls = rows.groupBy("centre").agg(F.collect_list(F.when(F.col("close"), F.col("print"))).alias("inner"), F.collect_list("print").alias("all"))
    hub = F.array_min("inner")
    linked = balls.where((F.size("all") > 1) & (F.size("inner") > 0))
    if near == far:
        return linked.select(hub.alias("a"), F.explode("all").alias("b")).where("a <> b").distinct()
    return linked.select(F.explode("inner").alias("a"), "all").select("a", F.explode("all").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, distance: int = 2, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``print`` and ``component``: the smallest id reachable through fingerprints
    that differ in at most ``distance`` bits.

    Documents without words share the zero fingerprint and are linked like any other.
    Rows without an id get their fingerprint and their group, but never name a group
    unless nobody else is in it (then the component is null).  Repeated rows give repeated
    results; an empty table gives none.
    """
    rows = cut(fingerprints(docs, id_col, text_col, words))
    grouped = _groups(rows, distance)
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component"))
    return rows.join(grouped.join(smallest, "group").select("print", "component"), "print").select("id", "print", "component")


def _groups(rows: DataFrame, distance: int) -> DataFrame:
    """``group`` and smallest id (``first``) of every different ``print``."""
    prints = cut(rows.groupBy("print").agg(F.min("id").alias("first")))
    edges = cut(close_pairs(prints.select("print"), distance))
    reached = components(edges.select(F.col("a").alias("u"), F.col("b").alias("v")))
    return prints.join(reached, prints["print"] == reached["node"], "left").select("print", "first", F.coalesce("component", "print").alias("group"))


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id at two differing bits."""
    found = near_duplicates(docs)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, distance: int = 2, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id.

    A row without an id stays only where its whole group has none.  Among rows of one id
    the smallest digest of the text decides, and of equal rows one is kept.
    """
    key = [docs[id_col].cast("long"), F.md5(text_column(docs, text_col).cast("binary"))]

    def apply(ids, digests, texts):
        return ids, digests, [_signed(fingerprint(t, words)) for t in texts]

    read = docs.select(key[0].alias("id"), key[1].alias("digest"), text_column(docs, text_col).alias("text"))
    rows = cut(map_slices(read, lambda: apply, "id long, digest string, print long"))
    order = F.struct(F.col("id").isNull().alias("last"), "id", "digest")
    best = rows.groupBy("print").agg(F.min(order).alias("best"))
    best = cut(best.join(_groups(rows, distance), "print").groupBy("group").agg(F.min("best").alias("best")).select("best.id", "best.digest"))
    copies = rows.join(best, rows["id"].eqNullSafe(best["id"]) & (rows["digest"] == best["digest"]), "left_semi").count() > best.count()
    kept = docs.join(best, key[0].eqNullSafe(best["id"]) & (key[1] == best["digest"]), "left_semi")
    if not copies:
        return kept
    names = [f"_{len(docs.columns)}_{name}" for name in ("id", "digest")]
    return kept.withColumns(dict(zip(names, key, strict=True))).dropDuplicates(names).drop(*names)

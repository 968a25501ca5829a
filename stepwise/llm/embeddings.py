"""Near-duplicate embeddings through a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order.  Vectors that
share pivots near the top are candidates: they meet in the inverted list of a pivot pair,
so any two in one list share at least two pivots.  Candidates are verified by their cosine
in double precision, inside the list; only link counts and a spanning tree leave it.
Vectors of different lengths, as different models make them, have pivots and lists of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.batches import cut
from stepwise.llm.components import components

# Nearest pivots that describe a vector, among the least number of pivots.
DEPTH = 6
LEAST_PIVOTS = 128
# Vectors of one list that are compared in one piece; longer lists are cut into blocks.
BLOCK = 1024
_LISTED = "size int, pair long, node long, copies long, top array<int>, vector array<float>"
_FOUND = "node long, links long, other long"


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of a list column as unit vectors in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in column.to_numpy(zero_copy_only=False)])
    return rows / np.sqrt((rows * rows).sum(1))[:, None]


def valid(vector) -> F.Column:
    """Whether a vector has a direction: finite components, not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def choose_pivots(unique: DataFrame, least: int = LEAST_PIVOTS, most: int = 2048) -> dict[int, np.ndarray]:
    """Reference points for each vector length: the square root of the number of such vectors,
    within bounds, picked by hash.  A length with at most ``least`` vectors needs none.
    """
    pivots = {}
    for row in unique.groupBy(F.size("vector").alias("size")).count().where(F.col("count") > least).collect():
        number = int(min(most, max(least, row["count"]**0.5)))
        picked = unique.where(F.size("vector") == row["size"]).orderBy(F.xxhash64("vector"), "node").limit(number).toArrow()
        pivots[row["size"]] = _unit(picked.column("vector").combine_chunks())
    return pivots


def nearest(unit: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Numbers of the nearest pivots of unit vectors, in ascending order.

    Among more pivots close vectors share fewer of the first, so three more are taken for
    every four doublings; that keeps the share of pairs found.
    """
    depth = min(len(points), DEPTH + max(0, ceil(0.75 * log2(len(points) / LEAST_PIVOTS))))
    return np.sort(np.argpartition(-(unit @ points.T), depth - 1, axis=1)[:, :depth], axis=1)


def inverted_lists(unique: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """A row for each vector and each pair among its nearest pivots.

    Vectors of a length without pivots all meet in one list.
    """
    shared = unique.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                piece = batch.slice(start, 4096)
                sizes = piece.column(2).value_lengths().to_numpy()
                for size in np.unique(sizes).tolist():
                    part, points = piece.filter(pa.array(sizes == size)), shared.value.get(size)
                    top = np.tile([0, 1], (part.num_rows, 1)) if points is None else nearest(_unit(part.column(2)), points)
                    choices = list(combinations(range(top.shape[1]), 2))
                    pairs = np.stack([top[:, a] * _count(points) + top[:, b] for a, b in choices], 1)
                    at = pa.array(np.repeat(np.arange(part.num_rows), len(choices)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), size, np.int32)), pa.array(pairs.ravel()), part.column(0).take(at), part.column(1).take(at),
                         pa.array(list(top.astype(np.int32)), pa.list_(pa.int32())).take(at), part.column(2).take(at)],
                        ["size", "pair", "node", "copies", "top", "vector"],
                    )

    return unique.select("node", "copies", "vector").mapInArrow(run, _LISTED)


def _count(points: np.ndarray | None) -> int:
    """Number of pivots; where there are none, two imagined ones stand for the only list."""
    return 2 if points is None else len(points)


def _first_common(a: np.ndarray, b: np.ndarray, points: int) -> np.ndarray:
    """The list in which a pair is counted: that of its two first common pivots."""
    common = (a[:, :, None] == b[:, None, :]).any(2)
    first = common.argmax(1)
    common[np.arange(len(a)), first] = False
    second = common.argmax(1)
    rows = np.arange(len(a))
    return a[rows, first] * points + a[rows, second]


def _verify(table: pa.Table, counts: dict[int, int], threshold: float) -> pa.Table:
    """Links among the vectors of one list, or between two blocks of it."""
    unit = _unit(table.column("vector").combine_chunks())
    node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
    top = np.stack(table.column("top").combine_chunks().to_numpy(zero_copy_only=False)).astype(np.int64)
    size, pair, low, high = (table.column(c)[0].as_py() for c in ("size", "pair", "low", "high"))
    close = unit @ unit.T >= threshold
    np.fill_diagonal(close, False)
    if low != high:
        block = table.column("block").to_numpy()
        close &= block[:, None] != block[None, :]
    a, b = np.nonzero(close)
    if not len(a):
        return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
    counted = _first_common(top[a], top[b], counts.get(size, _count(None))) == pair
    links = np.bincount(a[counted], copies[b[counted]], len(node)).astype(np.int64)
    root = node.copy()
    while True:  # smallest node reachable inside this list
        least = root.copy()
        np.minimum.at(least, a, root[b])
        if (least == root).all():
            break
        root = least
    kept = (links > 0) | (root != node)
    return pa.table({"node": node[kept], "links": links[kept], "other": root[kept]})


def near_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id``, ``n_links`` and ``component`` for every row.

    ``n_links`` counts the other rows found with a cosine of at least ``threshold``,
    ``component`` is the smallest id reachable through such links.  Equal vectors are
    linked as one with a count, never pair by pair.  Vectors of different lengths never
    link; those that are null, zero or hold null or non-finite components link with nothing.
    Rows without an id are counted as links but name no component; an empty table gives no
    rows.  The index may miss links between vectors that share fewer than two of their
    nearest pivots.
    """
    vector = vectors[vector_col].cast("array<float>")
    rows = cut(vectors.select(vectors[id_col].cast("long").alias("id"), F.when(valid(vector), vector).alias("vector")))
    unique = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    unique = cut(unique.withColumn("node", F.monotonically_increasing_id()))
    pivots = choose_pivots(unique)
    listed = cut(inverted_lists(unique, pivots))
    blocks = listed.groupBy("size", "pair").count().where(F.col("count") > 1).select("size", "pair", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    # Each two blocks of a long list meet in a cell of their own.
    placed = listed.join(blocks, ["size", "pair"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    cells = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("with", "blocks")
    counts = {size: len(points) for size, points in pivots.items()}
    found = cut(cells.groupBy("size", "pair", "low", "high").applyInArrow(lambda t: _verify(t, counts, threshold), _FOUND))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("node").alias("u"), F.col("other").alias("v")))
    linked = unique.join(links, "node", "left").join(reached, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = linked.groupBy("group").agg(F.min("first").alias("smallest"))
    known = linked.join(smallest, "group").select(
        F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "smallest"
    )
    return rows.join(known, rows["vector"] == known["same"], "left").select(
        "id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("smallest", "id").alias("component")
    )


def vector_report(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept (the vector names its component)."""
    found = near_vectors(vectors)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))

"""Repeated passages, found by routing word windows to buckets as super-k-mers.

Consecutive windows that share a minimiser (their smallest inner word run, by hash) travel
as one packed string to the minimiser's bucket.  Equal windows have equal minimisers, so
each bucket sorts its own windows and sees every copy of them.

A minimiser that holds an outsized share of the windows is split: its windows go to buckets
of their own, and of a window that many documents of a task share, only the smallest document's
travels.  The list of such minimisers is bounded, since only so many can hold that share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.batches import _slices, cut, map_slices, text_column

GRAM = 8
# A key is common when it holds over one part in COMMON_SHARE of all super-k-mers.
COMMON_SHARE = 100_000
COMMON_LEAST = 500
# Windows whose first holder a task remembers, at 16 bytes each.
SEEN_WINDOWS = 2**21
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STREAM = "bucket long, doc long, text_key long, first int, stop int, windows binary"
_RANGES = "doc long, text_key long, first int, stop int"


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Windows:
    """Window hashes and minimisers of a few documents, laid end to end."""

    def __init__(self, texts: list[str], words: int):
        digest = xxhash.xxh64_intdigest
        split = [t.encode().split() for t in texts]
        sizes = np.array([len(s) for s in split], np.int64)
        hashes = np.fromiter((digest(w) for s in split for w in s), np.uint64, int(sizes.sum()))
        n = len(hashes)
        rising = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, n))))
        falling = _powers(_INVERSE, n)
        runs = lambda k: _mixed((rising[k:] - rising[:-k]) * falling[: n - k + 1]) if n >= k else np.zeros(0, np.uint64)
        gram = min(GRAM, words)
        least, span, width = runs(gram), 1, words - gram + 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            span += step
        first_word = np.concatenate(([0], np.cumsum(sizes)[:-1])) if len(sizes) else np.zeros(0, np.int64)
        doc = np.repeat(np.arange(len(texts)), np.maximum(sizes - words + 1, 0))
        inside = np.arange(len(doc)) - np.repeat(np.cumsum(np.maximum(sizes - words + 1, 0)) - np.maximum(sizes - words + 1, 0), np.maximum(sizes - words + 1, 0))
        at = first_word[doc] + inside if len(doc) else np.zeros(0, np.int64)
        self.doc, self.position = doc, inside
        self.hash, self.minimiser = runs(words)[at].view(np.int64), least[at].view(np.int64)

    def stretches(self, apart: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of runs of windows in one document with one minimiser."""
        if not len(self.doc):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        new = (self.doc[1:] != self.doc[:-1]) | (self.minimiser[1:] != self.minimiser[:-1])
        if apart is not None:
            new |= apart[1:] | apart[:-1]
        starts = np.concatenate(([0], np.nonzero(new)[0] + 1))
        return starts, np.append(starts[1:], len(self.doc))


def _arrow(columns: dict, schema: str) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [pa.field(c.split()[0], kinds[c.split()[1]]) for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[n], f.type) for n, f in zip(names, fields, strict=True)], schema=pa.schema(fields))


def _lookup(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Index of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def repeated_ranges(rows: DataFrame, words: int) -> DataFrame:
    """Ranges of window starts (``first`` to ``stop``, exclusive) whose word sequence also
    starts in a document with a smaller ``doc``.  ``rows`` has doc, text_key and text."""
    spark = rows.sparkSession
    texts = rows.where("doc is not null").select("doc", "text_key", "text")

    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                windows = _Windows(part.column(2).to_pylist(), words)
                starts, _ = windows.stretches()
                keys, counts = np.unique(windows.minimiser[starts], return_counts=True)
                yield _arrow({"key": keys, "n": counts}, "key long, n long")

    counted = texts.mapInArrow(minimisers, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    # Keys that cannot be common are summed up in the row without a key.
    counted = cut(counted.groupBy(F.when(F.col("n") > COMMON_LEAST, F.col("key")).alias("key")).agg(F.sum("n").alias("n")))
    limit = max(COMMON_LEAST, (counted.agg(F.sum("n")).first()[0] or 0) // COMMON_SHARE)
    common = np.sort(np.array([r["key"] for r in counted.where((F.col("n") > limit) & F.col("key").isNotNull()).collect()], np.int64))
    split = spark.sparkContext.broadcast(common)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = _FirstHolders()
        for batch in batches:
            for part in _slices(batch):
                yield _arrow(_routed(part, words, split.value, first), _STREAM)

    packed = texts.mapInArrow(route, _STREAM)
    settled = packed.repartition("bucket").sortWithinPartitions("bucket")
    return settled.mapInArrow(_settle, _RANGES)


class _FirstHolders:
    """The smallest document that a task has seen with each window of a common minimiser.

    Any larger document that holds the window is settled on the spot, so however common a window
    is, a task sends it on for few documents.
    """

    def __init__(self):
        self.windows, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def of(self, windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Add windows with their documents; return the smallest document seen with each."""
        every, holders = np.concatenate((self.windows, windows)), np.concatenate((self.docs, docs))
        order = np.lexsort((holders, every))
        every, holders = every[order], holders[order]
        first = np.append(True, every[1:] != every[:-1])[: len(every)]
        self.windows, self.docs = every[first], holders[first]
        found = self.docs[np.searchsorted(self.windows, windows)]
        if len(self.windows) > SEEN_WINDOWS:  # what is forgotten is settled in its bucket
            self.windows, self.docs = self.windows[:0], self.docs[:0]
        return found


def _routed(part: pa.RecordBatch, words: int, common: np.ndarray, first: _FirstHolders) -> dict:
    """Rows for the buckets; ranges that the task's first holders settle have a stop."""
    windows = _Windows(part.column(2).to_pylist(), words)
    docs = part.column(0).to_numpy(zero_copy_only=False)
    keys = part.column(1).to_numpy(zero_copy_only=False)
    apart = _lookup(windows.minimiser, common) >= 0
    starts, ends = windows.stretches(apart)
    alone = apart[starts] if len(starts) else np.zeros(0, bool)
    bucket = np.where(alone, windows.hash[starts], windows.minimiser[starts])
    holds = docs[windows.doc[starts]]
    repeated = np.zeros(len(starts), bool)
    repeated[alone] = holds[alone] > first.of(bucket[alone], holds[alone])
    raw = windows.hash.tobytes()
    rows = [(i, 0, 0) for i in np.nonzero(~repeated)[0].tolist()]
    at = np.nonzero(repeated)[0]
    if len(at):  # neighbouring settled windows become one range
        doc, position = windows.doc[starts[at]], windows.position[starts[at]]
        new = np.concatenate(([0], np.nonzero((doc[1:] != doc[:-1]) | (position[1:] != position[:-1] + 1))[0] + 1))
        rows += [(i, int(p), 1) for i, p in zip(at[new].tolist(), (position[np.append(new[1:], len(at)) - 1] + 1).tolist(), strict=True)]
    index = np.array([r[0] for r in rows], np.int64)
    s, e = starts[index].tolist(), ends[index].tolist()
    return {
        "bucket": bucket[index], "doc": holds[index], "text_key": keys[windows.doc[starts[index]]],
        "first": windows.position[starts[index]], "stop": [r[1] for r in rows],
        "windows": [b"" if done else raw[8 * a:8 * b] for a, b, (_, _, done) in zip(s, e, rows, strict=True)],
    }


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the windows of whole buckets, a few buckets at a time."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on in the next batch
        if last:
            yield _repeats([*kept, batch.slice(0, last)])
            kept = []
        elif kept and kept[-1].column(0)[-1].as_py() != keys[0]:
            yield _repeats(kept)
            kept = []
        kept.append(batch.slice(last))
    if kept:
        yield _repeats(kept)


def _repeats(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(parts).combine_chunks()
    bucket, doc, key, first, stop = (table.column(i).to_numpy() for i in range(5))
    done = stop > 0
    same = bucket[1:] == bucket[:-1]
    shared = (np.append(same, False) | np.append(False, same)) & ~done
    raw = table.column(5).filter(pa.array(shared))
    sizes = np.array([len(w) for w in raw.to_pylist()], np.int64) // 8
    hashes = np.frombuffer(b"".join(raw.to_pylist()), np.int64)
    row = np.repeat(np.nonzero(shared)[0], sizes)
    position = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.lexsort((doc[row], hashes, bucket[row]))
    a, b = order[:-1], order[1:]
    new = np.append(True, (hashes[a] != hashes[b]) | (bucket[row[a]] != bucket[row[b]]))[: len(order)]
    holder = doc[row[order]][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else doc[:0]
    again = np.zeros(len(row), bool)
    again[order] = doc[row[order]] > holder
    at = np.nonzero(again)[0]
    cuts = np.nonzero((row[at][1:] != row[at][:-1]) | (position[at][1:] != position[at][:-1] + 1))[0] + 1 if len(at) else at
    begin = at[np.concatenate(([0], cuts)).astype(np.int64)] if len(at) else at
    end = at[np.append(cuts, len(at)) - 1] if len(at) else at
    return _arrow({
        "doc": np.concatenate((doc[row[begin]], doc[done])), "text_key": np.concatenate((key[row[begin]], key[done])),
        "first": np.concatenate((position[begin], first[done])), "stop": np.concatenate((position[end] + 1, stop[done])),
    }, _RANGES)


def with_repeats(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """id, text and ``ranges`` of repeated window starts (null: none) per document."""
    rows = docs.select(docs[id_col].cast("long").alias("doc"), text_column(docs, text_col).alias("text")).withColumn("text_key", F.xxhash64("text"))
    ranges = repeated_ranges(rows, words).groupBy("doc", "text_key").agg(F.collect_set(F.struct("first", "stop")).alias("ranges"))
    return rows.join(ranges, ["doc", "text_key"], "left").select("doc", "ranges", "text")


def unrepeated(text: str, ranges, words: int) -> tuple[int, list[str]]:
    """Number of words, and the words that no repeated window covers."""
    tokens = text.encode().split()
    if not ranges:
        return len(tokens), tokens
    keep = np.ones(len(tokens) + 1, bool)
    for r in ranges:
        keep[r["first"]:r["stop"] + words - 1] = False
    return len(tokens), [t for t, k in zip(tokens, keep.tolist()) if k]


def drop_repeated_passages(docs: DataFrame, words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_words, n_removed and ``kept``: the words left, joined by one space.

    A word goes if it lies in a window of ``words`` words that also starts in a document
    with a smaller id; windows are judged on the input.  Only ASCII white space separates
    words.  Null texts have no words; rows without an id keep all of theirs and hide nobody
    else's; rows that share an id never count as each other's repeats.
    """
    def apply(ids, ranges, texts):
        done = [unrepeated(t, r, words) for t, r in zip(texts, ranges, strict=True)]
        return ids, [n for n, _ in done], [n - len(k) for n, k in done], [b" ".join(k).decode() for _, k in done]

    return map_slices(with_repeats(docs, words, id_col, text_col), lambda: apply, "id long, n_words long, n_removed long, kept string")


def passage_report(docs: DataFrame, words: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 of the words left in every document."""
    def apply(ids, ranges, texts):
        done = [unrepeated(t, r, words) for t, r in zip(texts, ranges, strict=True)]
        return ids, [n for n, _ in done], [n - len(k) for n, k in done], [hashlib.sha256(b" ".join(k)).hexdigest() for _, k in done]

    return map_slices(with_repeats(docs, words, "doc_id", "text"), lambda: apply, "doc_id long, n_words long, n_removed long, kept_sha256 string")

"""Mixture-controlled packing: every window gets its share of every source.

Sources are queues of tokens served by deficit round robin.  In each window a source earns
its target share of the tokens, spends the whole ones and carries the rest.  The credit a
source has spent by any window has a closed form, so each document finds its own windows
from its place in the queue, and deficits carry across partitions without any task waiting
for another.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.llm.batches import _slices, cut, text_column
from stepwise.llm.tokens import SLICE_CHARS, word_tokenizer

# Queue starts (one per source and task) that are sent to every executor; more are joined.
BROADCAST_ROWS = 500_000
_TOKENS = "doc_id long, source string, part int, before long, ids binary"
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Shares:
    """Closed form of the round robin for one source.

    ``below`` tokens belong to the sources served before it in every window, ``own`` to it,
    ``total`` to all together.
    """

    def __init__(self, below: int, own: int, total: int, size: int):
        self.below, self.upto, self.own, self.total, self.size = below, below + own, own, total, size

    def earlier(self, window: int) -> int:
        """Tokens that the sources served before this one get in the windows before ``window``."""
        return min(window * self.size, self.total) * self.below // self.total

    def spent(self, window: int) -> int:
        """Tokens that this source gets in the windows before ``window``."""
        return min(window * self.size, self.total) * self.upto // self.total - self.earlier(window)

    def window_of(self, position: int) -> int:
        """The window that gets the source's token at ``position``."""
        low = max(0, (position - 1) * self.total // (self.own * self.size) - 1)
        high = (position + 2) * self.total // (self.own * self.size) + 1
        while low < high:
            middle = (low + high) // 2
            if self.spent(middle + 1) > position:
                high = middle
            else:
                low = middle + 1
        return low

    def pieces(self, position: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """(start, length, window, offset there) of each piece of a document at ``position``."""
        done, window = 0, self.window_of(position)
        while done < length:
            ends = self.spent(window + 1) - position
            if ends <= done:
                window = self.window_of(position + done)
                continue
            begin = self.spent(window)
            offset = self.earlier(window + 1) - self.earlier(window) + position + done - begin
            take = min(length, ends) - done
            yield done, take, window, offset
            done += take
            window += 1


def tokenized(docs: DataFrame, vocabulary: str, end_id: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Token ids of every document, with its place in its source's queue of its task."""
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[source_col].cast("string"), F.lit("")).alias("source"), text_column(docs, text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, queue, part = word_tokenizer(vocabulary, end_id), defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            for piece in _slices(batch, SLICE_CHARS):
                ids, bounds = coder.encode(piece.column(2))
                before = []
                for source, n in zip(piece.column(1).to_pylist(), np.diff(bounds).tolist(), strict=True):
                    before.append(queue[source])
                    queue[source] += n
                ends = pa.py_buffer((bounds * 4).astype(np.int32))
                packed = pa.Array.from_buffers(pa.binary(), len(before), [None, ends, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), piece.column(1), pa.array([part] * len(before), pa.int32()), pa.array(before, pa.int64()), packed],
                    ["doc_id", "source", "part", "before", "ids"],
                )

    return rows.mapInArrow(run, _TOKENS)


def pack_by_mixture(docs: DataFrame, vocabulary: str, size: int = 4096, end_id: int = 2, id_col: str = "doc_id",
                    text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Pack all documents into sequences of ``size`` tokens, each with every source's share.

    A source's target share is its share of all tokens, so every token is used exactly once
    and all queues run dry together; only the last sequence can be short.  One row per
    piece: doc_id, start (the document's ids before it), length, ids_crc32 (of its
    little-endian 32-bit ids), doc_tokens (with the end id), sequence_id and offset there.

    A null text has only the end id; a null source is the empty one; null and repeated ids
    are packed like any other row; an empty table gives no rows.
    """
    tokens = cut(tokenized(docs, vocabulary, end_id, id_col, text_col, source_col))
    length = F.octet_length("ids") / 4
    queues = cut(tokens.groupBy("source", "part").agg(F.sum(length).cast("long").alias("n")))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sources = queues.groupBy("source").agg(F.sum("n").alias("own"))
    order = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    shares = sources.withColumn("below", F.coalesce(F.sum("own").over(order), F.lit(0)))
    total = int(queues.agg(F.sum("n")).first()[0] or 0)
    starts = queues.withColumn("queued", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n").join(shares, "source")
    if queues.count() <= BROADCAST_ROWS:
        starts = F.broadcast(starts)
    placed = tokens.join(starts, ["source", "part"]).select("doc_id", (F.col("before") + F.col("queued")).alias("position"), "below", "own", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _PIECES.split(", ")]
        for batch in batches:
            for part in _slices(batch):
                columns: list[list] = [[] for _ in names]
                for doc, position, below, own, ids in zip(*[c.to_pylist() for c in part.columns], strict=True):
                    view, n = memoryview(ids), len(ids) // 4
                    for start, take, window, offset in Shares(below, own, total, size).pieces(position, n):
                        row = (doc, start, take, zlib.crc32(view[4 * start:4 * (start + take)]), n, window, offset)
                        for column, value in zip(columns, row, strict=True):
                            column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return placed.mapInArrow(run, _PIECES)

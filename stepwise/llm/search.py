"""Ranked lexical search: the best documents of every query, by Block-Max MaxScore.

One pass over the documents builds index shards: for every term that the queries ask for, the
documents that hold it, in packed blocks.  Each block states its last document, its largest
term count and its shortest document, which bound the scores inside it whatever the corpus-wide
statistics turn out to be.

A shard answers a query over its documents in stretches, shortest documents first.  Terms are
split by their best possible scores: the weak ones together cannot lift a document into the
result, so only the others (the essential lists) name candidates.  A weak list's block is
unpacked only if its bound could still lift one of the candidates.  Shard results are merged.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.llm.batches import _slices, cut, text_column

BLOCK = 256
# A shard is closed when it has this many postings, of 6 bytes at most each once packed.
SHARD_POSTINGS = 4_000_000
# Queries whose terms and results are handled together; more queries take more passes.
QUERY_BLOCK = 10_000
SLICE_CHARS = 8_000_000
# Stands for a missing id while documents are ranked: after all others.
NO_ID = 2**63 - 1
# Documents of a shard that are scored together: few at first, to find a threshold soon.
STRETCHES = (1024, 16384)


def _byte_table() -> bytes:
    """Each byte as terms have it: A-Z in lower case, what separates terms as a blank."""
    keep = lambda b: b >= 0x80 or chr(b).isalnum()
    return bytes(ord(chr(b).lower()) if b < 0x80 and keep(b) else b if keep(b) else 0x20 for b in range(256))


_TERM_BYTES = np.frombuffer(_byte_table(), np.uint8)


def split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Every term of the texts in order, and the number of the text that each comes from.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    plain = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(_TERM_BYTES[raw])])
    split = pc.split_pattern(plain, " ")
    text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    words = split.flatten()
    full = pc.not_equal(words, "")
    return words.filter(full).dictionary_encode(), text[full.to_numpy(zero_copy_only=False)]


def _narrow(values: np.ndarray) -> bytes:
    """Non-negative numbers in the fewest bytes that hold them all, after that size."""
    size = next(s for s in (1, 2, 4, 8) if int(values.max()) < 256**s)
    return bytes([size]) + values.astype(f"<u{size}").tobytes()


class _Postings:
    """What a task has seen of the terms so far."""

    def __init__(self):
        self.ids: list[pa.Array] = []
        self.sizes: list[np.ndarray] = []
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.docs = self.held = 0

    def add(self, ids: pa.Array, texts: pa.Array, asked: pa.Array) -> None:
        words, text = split_terms(texts)
        codes = words.indices.to_numpy()
        term = pc.fill_null(pc.index_in(words.dictionary, asked), -1).to_numpy().astype(np.int64)[codes]
        keys, counts = np.unique(term[term >= 0] * len(texts) + text[term >= 0], return_counts=True)
        self.parts.append((keys // len(texts), keys % len(texts) + self.docs, counts))
        self.ids.append(ids)
        self.sizes.append(np.bincount(text, minlength=len(texts)))
        self.docs += len(texts)
        self.held += len(keys)

    def shard(self, terms: int) -> pa.RecordBatch:
        """One index row: documents with terms, their terms, documents per term, and the lists."""
        sizes = np.concatenate(self.sizes)
        order = np.argsort(sizes, kind="stable")  # short documents first
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        term, doc, count = (np.concatenate(c) for c in zip(*self.parts, strict=True))
        by = np.lexsort((place[doc], term))
        term, doc, count = term[by], place[doc][by], count[by]
        held = np.bincount(term, minlength=terms)
        starts = np.cumsum(held) - held
        blocks, packed = [], []
        for t in np.nonzero(held)[0].tolist():
            for a in range(starts[t], starts[t] + held[t], BLOCK):
                b = min(a + BLOCK, starts[t] + held[t])
                gaps = np.diff(doc[a:b], prepend=doc[a])
                packed.append(zlib.compress(_narrow(gaps) + _narrow(count[a:b]), 1))
                blocks.append((t, doc[a], doc[b - 1], count[a:b].max(), b - a, len(packed[-1])))
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        columns = {
            "documents": pa.array([int((sizes > 0).sum())]), "length": pa.array([int(sizes.sum())]), "held": one(pa.array(held)),
            "ids": one(pa.concat_arrays(self.ids).take(pa.array(order))), "sizes": one(pa.array(sizes[order])),
            "blocks": pa.array([np.array(blocks, "<i8").tobytes()], pa.binary()), "packed": pa.array([b"".join(packed)], pa.binary()),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


_SHARD = "documents long, length long, held array<long>, ids array<long>, sizes array<long>, blocks binary, packed binary"


class IndexShard:
    """Searches one index row, given the corpus-wide term weights and statistics."""

    def __init__(self, row: dict, weights: np.ndarray, documents: int, length: int):
        self.weights, self.packed = weights, row["packed"]
        # Rows without an id come last among equals.
        self.ids = np.array([NO_ID if i is None else i for i in row["ids"]], np.int64)
        self.norm = 10 + 90 * np.array(row["sizes"], np.int64) * documents // max(length, 1)
        self.blocks = np.frombuffer(row["blocks"], "<i8").reshape(-1, 6)
        self.ends = np.cumsum(self.blocks[:, 5])
        # The largest count in the shortest document of a block bounds its scores.
        self.bounds = self._score(self.blocks[:, 0], self.blocks[:, 3], self.blocks[:, 1])
        self.first = np.searchsorted(self.blocks[:, 0], np.arange(len(weights) + 1))
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _score(self, term, count, doc):
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * self.norm[doc]))

    def unpack(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and their scores for its term."""
        if block not in self.open:
            term, first, _, _, n, size = self.blocks[block].tolist()
            raw = zlib.decompress(self.packed[self.ends[block] - size:self.ends[block]])
            width = raw[0]
            docs = first + np.cumsum(np.frombuffer(raw, f"<u{width}", n, 1).astype(np.int64))
            counts = np.frombuffer(raw, f"<u{raw[1 + n * width]}", n, 2 + n * width).astype(np.int64)
            self.open[block] = docs, self._score(term, counts, docs)
        return self.open[block]

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents for a query's terms, equal scores by id."""
        terms = terms[self.first[terms + 1] > self.first[terms]]
        most = np.array([self.bounds[self.first[t]:self.first[t + 1]].max() for t in terms.tolist()], np.int64)
        terms, most = terms[np.argsort(most, kind="stable")].tolist(), np.sort(most)
        reach = np.concatenate(([0], np.cumsum(most)))  # best score from the weakest lists alone
        top, scores, floor = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        start = 0
        while start < len(self.ids):
            stop = min(len(self.ids), start + STRETCHES[start > 0])
            essential = int(np.searchsorted(reach, floor)) - 1
            if essential == len(terms):
                break  # no document can get in any more
            sums = np.zeros(stop - start, np.int64)
            for t in terms[essential:]:
                a, b = self.first[t], self.first[t + 1]
                for block in range(a + np.searchsorted(self.blocks[a:b, 2], start), a + np.searchsorted(self.blocks[a:b, 1], stop)):
                    docs, gained = self.unpack(block)
                    inside = slice(*np.searchsorted(docs, (start, stop)))
                    sums[docs[inside] - start] += gained[inside]
            docs = np.nonzero((sums > 0) & (sums + reach[essential] >= floor))[0]
            sums, docs = sums[docs], docs + start
            for j in range(essential - 1, -1, -1):
                if not len(docs):
                    break
                a, b = self.first[terms[j]], self.first[terms[j] + 1]
                block = a + np.searchsorted(self.blocks[a:b, 2], docs)
                inside = np.minimum(block, b - 1)
                may = (block < b) & (self.blocks[inside, 1] <= docs)
                stays = sums + np.where(may, self.bounds[inside], 0) + reach[j] >= floor
                docs, sums, block, may = docs[stays], sums[stays], block[stays], may[stays]
                for x in np.unique(block[may]).tolist():
                    held, gained = self.unpack(x)
                    here = np.nonzero(may & (block == x))[0]
                    at = np.minimum(np.searchsorted(held, docs[here]), len(held) - 1)
                    sums[here] += np.where(held[at] == docs[here], gained[at], 0)
            top, scores = np.concatenate((top, docs)), np.concatenate((scores, sums))
            order = np.lexsort((self.ids[top], -scores))[:k]
            top, scores = top[order], scores[order]
            if len(top) == k:
                floor = max(1, int(scores[-1]))
            start = stop
        return self.ids[top], scores


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10, query_col: str = "item_id",
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: the query's id, rank from 1, doc_id, score.

    A term's weight is floor(1000 ln((2N + 2) / (2 df + 1))) for N documents with terms, df of
    them with this one.  A document of n terms scores, for a term it holds c times, the weight
    times 10^9 c div (1000 c + 8 (10 + 90 n N div L)), L being the terms of all documents.  Only
    scores above 0 count; equal scores rank by ascending id, rows without an id last.

    Null and empty texts have no terms, match nothing and aren't counted; repeated documents
    and queries are ranked as rows of their own; no documents or no queries give no rows.  Only
    id and text are read from either table, and texts of any length are read whole.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), text_column(docs, text_col).alias("text"))
    asked = queries.select(queries[query_col].alias("id"), text_column(queries, text_col).alias("text"))
    kind = asked.schema["id"].dataType.simpleString()
    schema = f"{query_col} {kind}, rank int, doc_id long, score long"
    found = [_search(rows, block, k, query_col, kind) for block in batched(asked.toLocalIterator(), QUERY_BLOCK)]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


def _search(rows: DataFrame, queries: tuple, k: int, query_col: str, kind: str) -> DataFrame:
    spark = rows.sparkSession
    words, query = split_terms(pa.array([q.text for q in queries], pa.string()))
    terms = words.dictionary
    wanted = [np.unique(words.indices.to_numpy()[query == q]) for q in range(len(queries))]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Postings()
        for batch in batches:
            for part in _slices(batch, SLICE_CHARS):
                seen.add(part.column(0), part.column(1), terms)
                if seen.held >= SHARD_POSTINGS:
                    yield seen.shard(len(terms))
                    seen = _Postings()
        if seen.docs:
            yield seen.shard(len(terms))

    index = cut(rows.mapInArrow(build, _SHARD))
    documents, length = (int(n or 0) for n in index.agg(F.sum("documents"), F.sum("length")).first())
    held = np.zeros(len(terms), np.int64)
    for r in index.select(F.posexplode("held").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[r.term] = r.n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = IndexShard(row, weights, documents, length)
                best = [shard.best(t, k) for t in wanted]
                number = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
                columns = [number, *(np.concatenate(c) for c in zip(*best, strict=True))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = index.mapInArrow(search, "query long, doc_id long, score long").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, q.id) for i, q in enumerate(queries)], f"query long, id {kind}")
    return ranked.join(F.broadcast(names), "query").select(
        F.col("id").alias(query_col), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")

"""Token files: one wavelet matrix per shard of documents, readable without unpacking.

A shard file holds the token ids of whole documents in ascending id order.  Tokens are
numbered by falling frequency and stored as one bit-plane per binary digit, highest first;
below a plane, tokens with a 0 come before those with a 1.  With the count of ones before
each block of a plane, a shard answers which token stands somewhere (``token_at``), how
often a token occurs (``count``) and where (``positions``) by unpacking a block or two per
plane.  Numbering by frequency leaves the high planes nearly empty, so their blocks pack well.

Layout: 8 bytes of signature, the length of the JSON header as an unsigned 64-bit number,
the header, then the sections at the places it names.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwise.llm.batches import _slices, cut, text_column
from stepwise.llm.tokens import SLICE_CHARS, word_tokenizer
from stepwise.operators.sequence import range_partitions

SIGNATURE = b"WAVELET1"
# A shard is closed after the document that brings it to this many tokens.
SHARD_TOKENS = 2**23
# Bits of a plane that are packed together.
BLOCK_BITS = 2**19
_ROWS = "part int, number int, doc_id long, file_offset long, n_tokens long, ids_crc32 long"


def build_shard(ids: np.ndarray, doc_ids: pa.Array, bounds: np.ndarray, part: int, number: int) -> bytes:
    """The file of one shard: ``bounds`` are where its documents' ids start, and the end."""
    counts = np.bincount(ids)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    code_of = np.zeros(len(counts), np.uint16 if len(alphabet) <= 2**16 else np.uint32)
    code_of[alphabet] = np.arange(len(alphabet))
    codes = code_of[ids]
    sections, planes = [], []
    place = 0

    def store(raw: bytes) -> list[int]:
        nonlocal place
        packed = zlib.compress(raw, 1)
        sections.append(min(raw, packed, key=len))
        place += len(sections[-1])
        return [place - len(sections[-1]), len(sections[-1]), len(raw)]

    for digit in range(max(1, int(len(alphabet) - 1).bit_length()) - 1, -1, -1):
        ones = (codes >> digit & 1).astype(bool)
        packed = np.packbits(ones)
        blocks = [packed[i:i + BLOCK_BITS // 8] for i in range(0, len(packed), BLOCK_BITS // 8)]
        before = np.cumsum([0, *[int(np.bitwise_count(b).sum()) for b in blocks]])
        planes.append({"digit": digit, "ones": before.tolist(), "blocks": [store(b.tobytes()) for b in blocks]})
        codes = np.concatenate((codes[~ones], codes[ones]))
    header = {
        "part": part, "number": number, "tokens": len(ids), "planes": planes,
        "alphabet": store(alphabet.astype("<u4").tobytes()),
        "bounds": store(bounds.astype("<i8").tobytes()),
        "doc_ids": store(doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()),
        "without_id": store(np.packbits(doc_ids.is_null().to_numpy(zero_copy_only=False)).tobytes()),
    }
    head = json.dumps(header).encode()
    return b"".join([SIGNATURE, len(head).to_bytes(8, "little"), head, *sections])


class TokenShard:
    """Reads one shard file; ``raw`` is its content."""

    def __init__(self, raw: bytes | pa.Buffer):
        raw = memoryview(raw)
        if raw[:8] != SIGNATURE:
            raise ValueError("not a token file")
        self.base = 16 + int.from_bytes(raw[8:16], "little")
        self.raw, self.header = raw, json.loads(bytes(raw[16:self.base]))
        self.size, self.planes = self.header["tokens"], self.header["planes"]
        self.alphabet = np.frombuffer(self._section(self.header["alphabet"]), "<u4")
        self.bounds = np.frombuffer(self._section(self.header["bounds"]), "<i8")

    def _section(self, where: list[int]) -> bytes:
        start, packed, size = where
        raw = self.raw[self.base + start:self.base + start + packed]
        return bytes(raw) if packed == size else zlib.decompress(raw)

    def _bits(self, plane: dict, block: int) -> np.ndarray:
        size = min(BLOCK_BITS, self.size - block * BLOCK_BITS)
        return np.unpackbits(np.frombuffer(self._section(plane["blocks"][block]), np.uint8), count=size)

    def doc_ids(self) -> pa.Array:
        ids = np.frombuffer(self._section(self.header["doc_ids"]), "<i8")
        missing = np.unpackbits(np.frombuffer(self._section(self.header["without_id"]), np.uint8), count=len(ids))
        return pa.array(ids, pa.int64(), mask=missing.astype(bool))

    def tokens(self) -> np.ndarray:
        """All ids of the shard, in order."""
        codes = np.zeros(self.size, np.uint16 if len(self.alphabet) <= 2**16 else np.uint32)
        for plane in reversed(self.planes):
            ones = np.concatenate([self._bits(plane, b) for b in range(len(plane["blocks"]))]).astype(bool)
            zeros = self.size - plane["ones"][-1]
            above = np.empty_like(codes)
            above[~ones] = codes[:zeros]
            above[ones] = codes[zeros:] | codes.dtype.type(1 << plane["digit"])
            codes = above
        return self.alphabet[codes]

    def _ones_before(self, plane: dict, at: int) -> int:
        block, rest = divmod(at, BLOCK_BITS)
        return plane["ones"][block] + (int(self._bits(plane, block)[:rest].sum()) if rest else 0)

    def token_at(self, at: int) -> int:
        """The id at one place of the shard."""
        code = 0
        for plane in self.planes:
            one, before = int(self._bits(plane, at // BLOCK_BITS)[at % BLOCK_BITS]), self._ones_before(plane, at)
            code |= one << plane["digit"]
            at = self.size - plane["ones"][-1] + before if one else at - before
        return int(self.alphabet[code])

    def _below(self, token: int, start: int, stop: int) -> tuple[int, int, int]:
        """The token's number, and its stretch below the last plane among places start to stop."""
        found = np.nonzero(self.alphabet == token)[0]
        if not len(found):
            return 0, 0, 0
        for plane in self.planes:
            a, b = self._ones_before(plane, start), self._ones_before(plane, stop)
            zeros = self.size - plane["ones"][-1]
            start, stop = (zeros + a, zeros + b) if found[0] >> plane["digit"] & 1 else (start - a, stop - b)
        return int(found[0]), start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often the token occurs from place ``start`` up to ``stop``."""
        _, first, end = self._below(token, start, self.size if stop is None else stop)
        return end - first

    def positions(self, token: int) -> np.ndarray:
        """Every place of the token, ascending."""
        code, start, stop = self._below(token, 0, self.size)
        at = np.arange(start, stop)
        for plane in reversed(self.planes):
            one, ones = code >> plane["digit"] & 1, np.array(plane["ones"])
            nth = at - (self.size - ones[-1]) if one else at
            starts = np.minimum(np.arange(len(ones)) * BLOCK_BITS, self.size)
            before = ones if one else starts - ones
            block = np.searchsorted(before, nth, "right") - 1
            at = np.empty_like(nth)
            for b in np.unique(block).tolist():
                here = block == b
                at[here] = b * BLOCK_BITS + np.nonzero(self._bits(plane, b) == one)[0][nth[here] - before[b]]
        return at


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = 2, shard_tokens: int = SHARD_TOKENS,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents and write them to the new folder ``path``, a file per shard.

    Documents lie in ascending id order over the files, those without an id first, and each
    ends with ``end_id``.  A null text is empty; repeated ids and rows are kept; a very long
    text makes its shard longer, since documents are never split; an empty table gives a
    folder without shards.  Only the two named columns are read.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), text_column(docs, text_col).alias("text"))
    # Rows that share an id are told apart, so that no id has to fit one partition.
    order = ["doc_id", "text_key", "row"]
    rows = rows.withColumn("text_key", F.xxhash64("text")).withColumn("row", F.monotonically_increasing_id())
    ranged = rows.repartitionByRange(range_partitions(docs), *order).sortWithinPartitions(*order).select("doc_id", "text")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = word_tokenizer(vocabulary, end_id), TaskContext.get().partitionId()
        number, held, ids, sizes = 0, 0, [], []
        docs_held: list[pa.Array] = []

        def close() -> pa.RecordBatch:
            bounds = np.cumsum(np.concatenate(([0], *sizes)))
            raw = build_shard(np.concatenate(ids), pa.concat_arrays(docs_held), bounds, part, number)
            return pa.RecordBatch.from_arrays([pa.array([raw], pa.binary())], ["shard"])

        for batch in batches:
            for piece in _slices(batch, SLICE_CHARS):
                found, bounds = coder.encode(piece.column(1))
                ids.append(found)
                sizes.append(np.diff(bounds))
                docs_held.append(piece.column(0))
                held += len(found)
                if held >= shard_tokens:
                    yield close()
                    number, held, ids, sizes, docs_held = number + 1, 0, [], [], []
        if docs_held:
            yield close()

    # Spark's text writer stores the bytes as they are, in any file system, and commits only the
    # files of tasks that ended; the line end after a shard is not part of it.
    shards = ranged.mapInArrow(build, "shard binary").select(F.col("shard").cast("string"))
    shards.write.option("maxRecordsPerFile", 1).text(path)


def _shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files in ``path``: doc_id, start (ids of all documents before
    it), n_tokens, ids_crc32 (of its little-endian 32-bit ids), file and file_offset (its place there)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, raw in zip(batch.column(0), batch.column(1), strict=True):
                shard = TokenShard(raw.as_buffer())
                ids, bounds = memoryview(shard.tokens()).cast("B"), shard.bounds
                digests = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                n = len(digests)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, shard.header["part"], np.int32)), pa.array(np.full(n, shard.header["number"], np.int32)),
                     shard.doc_ids(), pa.array(bounds[:-1]), pa.array(np.diff(bounds)), pa.array(digests, pa.int64()), pa.array([name.as_py()] * n, pa.string())],
                    [*[c.split()[0] for c in _ROWS.split(", ")], "file"],
                )

    rows = cut(_shards(spark, path).mapInArrow(run, _ROWS + ", file string"))
    # One row a shard: few enough for one task, which adds up the shards before each.
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("n")).select(
        "part", "number", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(starts, ["part", "number"]).select(
        "doc_id", (F.col("before") + F.col("file_offset")).alias("start"), "n_tokens", "ids_crc32", "file", "file_offset")


def token_counts(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """How often each of ``tokens`` occurs in the token files: token, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column(1):
                shard = TokenShard(raw.as_buffer())
                yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array([shard.count(t) for t in tokens], pa.int64())], ["token", "n"])

    return _shards(spark, path).mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def token_occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of ``token``: doc_id and position in the document, from 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column(1):
                shard = TokenShard(raw.as_buffer())
                at = shard.positions(token)
                doc = np.searchsorted(shard.bounds, at, "right") - 1
                yield pa.RecordBatch.from_arrays([shard.doc_ids().take(pa.array(doc)), pa.array(at - shard.bounds[doc])], ["doc_id", "position"])

    return _shards(spark, path).mapInArrow(run, "doc_id long, position long")

"""Line de-duplication against sharded minimal perfect hash tables.

Lines that enough documents hold are indexed: each shard has a minimal perfect hash over its
line hashes, and compact arrays of check values, document counts and last holders in that
order.  Documents send 64-bit line hashes to the shards and look them up there; line texts
are never joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stepwise.llm.batches import cut

BLANK = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHARD_LINES = 100_000
CELL_PROBES = 50_000
_SEED = 42


class PerfectHash:
    """Maps n distinct 64-bit keys to 0..n-1, in about three bits a key.

    Each level gives every key left a random slot and settles those alone in theirs; a
    key's number is the count of settled slots before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.bits = [np.unpackbits(level) for level in levels]
        self.before, seen = [], 0
        for bits in self.bits:
            self.before.append(seen + np.cumsum(bits, dtype=np.int64) - bits)
            seen += int(bits.sum())

    @staticmethod
    def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = keys.view(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            size = -(-2 * len(left) // 8) * 8
            slots = cls.slots(left, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(np.packbits(alone))
            left = left[~alone[slots]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; -1 where a key is surely none of the indexed ones."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.bits, self.before, strict=True)):
            slots = self.slots(keys[left], level, len(bits))
            hit = bits[slots] == 1
            out[left[hit]] = before[slots[hit]]
            left = left[~hit]
        return out


def line_keys(text: Column, least: int) -> Column:
    """Distinct hashes of the lines that can count: stripped, A-Z lower-cased, long enough."""
    keys = F.transform(F.split(text, "\n", -1), lambda line: F.btrim(F.translate(line, UPPER, LOWER), F.lit(BLANK)))
    long_enough = F.filter(keys, lambda key: F.length(key) >= least)
    return F.array_distinct(F.transform(long_enough, lambda key: F.struct(F.xxhash64(key).alias("line"), F.crc32(key).alias("check"))))


def _indexed(group: pa.Table) -> pa.Table:
    """One row for a shard: its perfect hash and the arrays that it numbers."""
    line = group.column("line").to_numpy()
    table = PerfectHash.build(line)
    order = np.argsort(table(line))
    packed = {n: group.column(n).to_numpy()[order].astype(kind).tobytes() for n, kind in (("check", "<u4"), ("docs", "<i8"), ("last", "<i8"))}
    return pa.table({
        "shard": pa.array([group.column("shard")[0].as_py()], pa.int32()), "levels": pa.array([[x.tobytes() for x in table.levels]], pa.list_(pa.binary())),
        **{n: pa.array([v], pa.binary()) for n, v in packed.items()},
    })


def _probed(probes: pa.Table, shard: pa.Table) -> pa.Table:
    """The probes whose line is indexed and has a later holder."""
    if not shard.num_rows or not probes.num_rows:
        return probes.select(["doc", "text_key", "line"]).slice(0, 0)
    row = shard.slice(0, 1).to_pylist()[0]
    check, last = np.frombuffer(row["check"], "<u4"), np.frombuffer(row["last"], "<i8")
    line, doc = probes.column("line").to_numpy(), probes.column("doc").to_numpy()
    at = PerfectHash([np.frombuffer(x, np.uint8) for x in row["levels"]])(line)
    drop = (at >= 0) & (check[at] == probes.column("check").to_numpy()) & (last[at] != doc)
    return probes.select(["doc", "text_key", "line"]).filter(pa.array(drop))


def repeated_lines(rows: DataFrame, least_chars: int, least_docs: int) -> DataFrame:
    """``doc``, ``text_key`` and ``lines``: hashes of the lines that each document loses."""
    lines = rows.where("doc is not null").select("doc", "text_key", F.explode(line_keys(F.col("text"), least_chars)).alias("k")).select("doc", "text_key", "k.line", "k.check")
    lines = cut(lines)
    frequent = (
        lines.select("line", "check", "doc").distinct().groupBy("line", "check")
        .agg(F.count("*").alias("docs"), F.max("doc").alias("last")).where(F.col("docs") >= least_docs)
    )
    # Two frequent lines with one hash would break a perfect hash; the most held one stays.
    frequent = cut(frequent.groupBy("line").agg(F.max_by(F.struct("check", "docs", "last"), "docs").alias("v")).select("line", "v.*"))
    shards = max(1, -(-frequent.count() // SHARD_LINES))
    slices = max(1, -(-lines.count() // (shards * CELL_PROBES)))
    shard = F.pmod("line", F.lit(shards)).cast("int").alias("shard")
    index = frequent.select("*", shard).groupBy("shard").applyInArrow(
        _indexed, "shard int, levels array<binary>, check binary, docs binary, last binary"
    )
    # A line in very many documents fills its shard's probes, so each shard is looked up in slices.
    held = index.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    asked = lines.select("*", shard, F.pmod(F.xxhash64("doc", "text_key"), F.lit(slices)).cast("int").alias("slice"))
    found = asked.groupBy("shard", "slice").cogroup(held.groupBy("shard", "slice")).applyInArrow(_probed, "doc long, text_key long, line long")
    return found.groupBy("doc", "text_key").agg(F.collect_set("line").alias("lines"))


def without_lines(text: str, drop, least_chars: int) -> tuple[str, int]:
    """The text without the lines whose hashes are in ``drop``, and how many went."""
    drop, digest, kept, lines = set(drop), xxhash.xxh64_intdigest, [], text.split("\n")
    for line in lines:
        if len(line) >= least_chars:
            key = line.encode().lower().strip()
            value = digest(key, _SEED)
            if (value - 2**64 if value >> 63 else value) in drop and len(key.decode()) >= least_chars:
                continue
        kept.append(line)
    return "\n".join(kept), len(lines) - len(kept)


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5, id_col: str = "doc_id",
                        text_col: str = "text", counts: tuple[str, str] | None = None) -> DataFrame:
    """The documents without the lines that many documents hold, save in their last holder.

    Lines are alike if they match after stripping ASCII white space and lower-casing A-Z.
    Those of at least ``least_chars`` characters in at least ``least_docs`` documents stay
    only in the document with the largest id that has them; all other lines stay as they
    are.  Null texts stay null and rows without an id stay whole and count for nothing;
    rows that share an id are one document.  All columns are kept; ``counts`` names two more,
    the number of lines before and the number dropped.
    """
    keyed = docs.select(F.struct(*[c for c in docs.columns if c != text_col]).alias("row"), docs[id_col].cast("long").alias("doc"), docs[text_col].cast("string").alias("text"))
    keyed = keyed.withColumn("text_key", F.xxhash64("text"))
    drops = repeated_lines(keyed.select("doc", "text_key", F.coalesce("text", F.lit("")).alias("text")), least_chars, least_docs)
    schema = StructType([StructField("text", StringType()), StructField("dropped", LongType())])

    @F.arrow_udf(schema)
    def reduced(texts: pa.Array, lines: pa.Array) -> pa.Array:
        done = [(None, None) if d is None else without_lines(t, d, least_chars) for t, d in zip(texts.to_pylist(), lines.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["text", "dropped"])

    # Only documents that lose lines go through Python.
    joined = keyed.join(drops, ["doc", "text_key"], "left").withColumn("new", reduced(F.when(F.col("lines").isNotNull(), F.col("text")), "lines"))
    text = F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.col("new.text"))
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    if counts:
        before = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
        columns += [before.cast("long").alias(counts[0]), F.coalesce("new.dropped", F.lit(0)).cast("long").alias(counts[1])]
    return joined.select(columns)


def line_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines before dropping, n_dropped and kept_sha256 of every document."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    reduced = drop_repeated_lines(texts, counts=("n_lines", "n_dropped"))
    return reduced.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

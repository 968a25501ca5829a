"""Skew-safe numbering of each key's rows in a total order.

``row_number()`` over ``Window.partitionBy(key)`` puts every row of a key into one
task.  Tracking logs have keys (shared kiosks, server-side messages) that carry a
large share of all rows, so that plan degrades to one task reading a slice of the
whole table.  This operator numbers rows without ever collecting a key in one
place:

1. A range exchange on ``(key, order...)`` splits the data into balanced,
   globally sorted partitions; a hot key simply spans many of them.
2. One Arrow pass per partition numbers the rows of each key run from 1 and
   appends a small summary row per partition (first key, last key and the length
   of the last run).
3. The numbered data is checkpointed so both uses below see the same partitions.
4. A key's offset in a partition is the sum of its run lengths in earlier
   partitions.  The summary has at most two rows per partition, so the offsets
   table is bounded by the partition count, not by the data, and is broadcast.

The result is the same as ``row_number()`` over the key window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepwise.session import shared_dir

_PART = "_seq_part"
_LOCAL = "_seq_local"
_KIND = "_seq_kind"  # 0 data row, 1 first key of a partition, 2 last key of a partition
_DATA, _FIRST, _LAST = 0, 1, 2

# Bytes of input files whose rows one range partition takes.
PARTITION_BYTES = 512 * 2**20


def _run_numberer(key_index: int, names: list[str], schema: pa.Schema):
    """Build the per-partition function for ``mapInArrow``."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        prev_key = None
        run_len = 0
        first_key = None
        seen = False
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = batch.column(key_index)
            codes = pc.dictionary_encode(keys).indices
            codes = np.asarray(pc.fill_null(codes, -1).to_numpy(zero_copy_only=False))
            first = keys[0].as_py()
            change = np.empty(n, dtype=bool)
            change[0] = (not seen) or (first != prev_key)
            change[1:] = codes[1:] != codes[:-1]
            pos = np.arange(n, dtype=np.int64)
            starts = np.flatnonzero(change)
            local = np.empty(n, dtype=np.int64)
            head = starts[0] if starts.size else n
            local[:head] = run_len + pos[:head] + 1
            if starts.size:
                owner = starts[np.searchsorted(starts, pos[head:], side="right") - 1]
                local[head:] = pos[head:] - owner + 1
            if not seen:
                first_key = first
                seen = True
            prev_key = keys[n - 1].as_py()
            run_len = int(local[-1])
            cols = list(batch.columns) + [
                pa.array(np.full(n, part, dtype=np.int32)),
                pa.array(local),
                pa.array(np.zeros(n, dtype=np.int8)),
            ]
            yield pa.RecordBatch.from_arrays(cols, schema=schema)
        if seen:
            # Two summary rows: the partition's first key and its last key with run length.
            cols = []
            for i, name in enumerate(names):
                if i == key_index:
                    cols.append(pa.array([first_key, prev_key], type=schema.field(name).type))
                else:
                    cols.append(pa.nulls(2, type=schema.field(name).type))
            cols += [
                pa.array([part, part], type=pa.int32()),
                pa.array([0, run_len], type=pa.int64()),
                pa.array([_FIRST, _LAST], type=pa.int8()),
            ]
            yield pa.RecordBatch.from_arrays(cols, schema=schema)

    return number


def range_partitions(df: DataFrame) -> int:
    """Range partitions for ``df``: one per ``PARTITION_BYTES`` of its largest input table.

    Never fewer than ``spark.sql.shuffle.partitions``, which also serves inputs that
    are not read from files.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = [leaf for leaf in map(leaves.apply, range(leaves.size())) if leaf.nodeName() == "LogicalRelation"]
    largest = max((int(scan.stats().sizeInBytes()) for scan in scans), default=0)
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-largest // PARTITION_BYTES))


def number_rows(
    df: DataFrame,
    key: str,
    order: list[Column],
    out: str = "event_order",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row among rows with the same ``key``.

    ``order`` must be a total order within a key (end it with a unique column).
    NULL keys form one group of their own.  ``partitions`` sets the number of range
    partitions (default: as many as the input's size asks for).
    """
    spark = df.sparkSession
    shared_dir(spark)  # checkpoints go to the session's shared folder
    n = partitions or range_partitions(df)
    sort = [F.col(key).asc_nulls_first(), *order]
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)

    fields = [T.StructField(f.name, f.dataType, True) for f in df.schema.fields]
    out_schema = T.StructType(
        fields
        + [
            T.StructField(_PART, T.IntegerType(), True),
            T.StructField(_LOCAL, T.LongType(), True),
            T.StructField(_KIND, T.ByteType(), True),
        ]
    )
    arrow_schema = _arrow_schema(out_schema)
    names = [f.name for f in df.schema.fields]
    numbered = ranged.mapInArrow(_run_numberer(names.index(key), names, arrow_schema), out_schema)
    numbered = numbered.checkpoint(eager=True)

    summary = numbered.filter(F.col(_KIND) != _DATA).select(key, _PART, _LOCAL, _KIND)
    # Running total of earlier partitions' last-run lengths, per key.  Within a
    # partition the "first key" row sorts before the "last key" row, so a
    # partition's own run is not counted in its offset.
    w = (
        Window.partitionBy(key)
        .orderBy(_PART, _KIND)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = F.sum(F.when(F.col(_KIND) == _LAST, F.col(_LOCAL)).otherwise(F.lit(0))).over(w)
    offsets = (
        summary.withColumn("_offset", carried)
        .filter(F.col(_KIND) == _FIRST)
        .select(F.col(key).alias("_offset_key"), F.col(_PART).alias("_offset_part"), "_offset")
    )
    data = numbered.filter(F.col(_KIND) == _DATA)
    joined = data.join(
        F.broadcast(offsets),
        (data[_PART] == offsets["_offset_part"]) & data[key].eqNullSafe(offsets["_offset_key"]),
        "left",
    )
    result = joined.withColumn(out, F.col(_LOCAL) + F.coalesce(F.col("_offset"), F.lit(0)))
    # Restore the input's column types (the numbered frame is all-nullable).
    return result.select(*[F.col(f.name) for f in df.schema.fields], F.col(out).cast("long").alias(out))


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)

"""Shared plumbing: bounded Arrow slices for Python operators and shared-storage cuts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from stepwise import session

# Characters of text a Python worker turns into objects at a time.
SLICE_CHARS = 2_000_000


def map_slices(frame: DataFrame, make: Callable, schema: str, chars: int = SLICE_CHARS) -> DataFrame:
    """Apply ``make()`` -- called once per task -- to bounded slices of each partition.

    The function it returns takes the slice's columns as Python lists and returns the
    output columns as lists, in the order of ``schema``.  A slice ends after
    ``chars`` characters of the last column, so a batch of very long texts never
    becomes objects all at once.
    """
    struct: StructType = _parse_datatype_string(schema)
    target = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for part in _slices(batch, chars):
                columns = apply(*[c.to_pylist() for c in part.columns])
                arrays = [pa.array(c, type=f.type) for c, f in zip(columns, target, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=target)

    return frame.mapInArrow(run, schema=struct)


def _slices(batch: pa.RecordBatch, chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    size = max(1, batch.nbytes // max(1, batch.num_rows))
    if batch.nbytes <= chars:
        yield batch
        return
    # Lengths differ widely between texts, so halve until a slice is small or one row.
    step = max(1, min(batch.num_rows, chars // size))
    for start in range(0, batch.num_rows, step):
        part = batch.slice(start, step)
        if part.num_rows > 1 and part.nbytes > 4 * chars:
            yield from _slices(part, chars)
        else:
            yield part


def cut(frame: DataFrame) -> DataFrame:
    """Store ``frame`` in the session's shared checkpoint folder and read on from there.

    The stored rows survive a lost executor, and Spark's cleaner can free them once the
    result is no longer referenced.
    """
    session.shared_dir(frame.sparkSession)
    return frame.checkpoint()


def text_column(frame: DataFrame, name: str):
    """The column as text, null read as empty."""
    return F.coalesce(frame[name].cast("string"), F.lit(""))


def unused(frame: DataFrame, name: str) -> str:
    """``name``, or a longer one where the frame has such a column."""
    while name.lower() in map(str.lower, frame.columns):
        name += "_"
    return name


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")

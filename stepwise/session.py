"""Session helpers: the time zone the analyses assume and the shared storage folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Version of the folder layout of stored tables; a new layout never reads an old one.
TABLE_LAYOUT = "layout-4"
_private_dirs: dict[str, str] = {}


# Stored bytes of the log that one task reads, that one shuffle partition stands for, and shuffled
# bytes that are merged into one task.  The log takes some 15 times its stored size in memory.
READ_BYTES, PARTITION_BYTES, MERGED_BYTES = 16 * 2**20, 4 * 2**20, 32 * 2**20
# Shuffled bytes that are merged into one task if it holds several sorted copies of its events at once.
SORTED_BYTES = 8 * 2**20


def prepare(spark: SparkSession, tables: str | None = None) -> SparkSession:
    """Pin the settings the operators rely on.

    Dates and hours are UTC calendar units, so the session zone must be UTC.
    Adaptive execution re-plans joins, coalesces small partitions and splits
    skewed join partitions at run time.

    ``tables`` is the path (or pattern) of the log that is about to be read.  Shuffles get as many
    partitions as its size asks for, so a task sorts its rows in memory however long the log is.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(READ_BYTES))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(MERGED_BYTES))
    if tables is not None:
        least = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(least, -(-stored_bytes(spark, tables) // PARTITION_BYTES))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    return spark


def merge_less(spark: SparkSession) -> None:
    """Let a task merge ``SORTED_BYTES`` at most, until the next ``prepare``.

    For jobs whose tasks sort events for a join, for copies and for their order in one go: each
    sort holds the task's events, so with fewer of them all sorts stay in memory.
    """
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(SORTED_BYTES))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables, as the session names it.

    The folder comes from ``spark.checkpoint.dir``.  Only a local session that names
    none gets a private folder of its own; a cluster session must name a folder that
    every executor can reach.
    """
    sc = spark.sparkContext
    base = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not base:
        base = _private_dirs.get(sc.applicationId)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="stepwise-")
        _private_dirs[sc.applicationId] = base
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(base, "checkpoints"))
    return base


def table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Where a job stores the table ``name`` inside the shared folder.

    With ``source`` (the input folder a job reads), tables derived from different
    inputs live apart, so loading one extract never merges into another's tables.
    """
    parts = [shared_dir(spark), "tables", TABLE_LAYOUT]
    if source is not None:
        parts.append(hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:16])
    return os.path.join(*parts, name)


def file_system(spark: SparkSession, path: str):
    """Hadoop's path object and the file system that holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stored_bytes(spark: SparkSession, pattern: str) -> int:
    """Size of all files and folders that match ``pattern``."""
    path, files = file_system(spark, pattern)
    return sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(path) or [])

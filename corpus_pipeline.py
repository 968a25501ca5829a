"""Corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder) whose result is stored as Parquet and
read back as the next stage's documents, so a lost executor or a failed stage never reaches
back beyond one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise import session
from stepwise.llm import lines, packing, secrets, simhash, toxicity
from stepwise.llm.batches import table
from stepwise.llm.queries import vocabulary


def measured(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as long as their changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines of at least 40 characters that 5 documents hold, save in the last of them."""
    return measured(lines.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group within two bits of SimHash over 3-word shingles."""
    return simhash.drop_near_duplicates(docs, distance=2, words=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets that look live; widely copied examples stay."""
    return measured(secrets.mask_live_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences with every source's share."""
    return packing.pack_by_mixture(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents.

    The last stage's result stays in shared storage; an earlier one is deleted when the next is written.
    """
    place = f"{session.shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
        if number:
            used, files = session.file_system(spark, f"{place}/{number - 1}")
            files.delete(used, True)
    return docs

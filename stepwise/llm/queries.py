"""Queries over the corpus tables of a folder, each one operator at its production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from stepwise import session
from stepwise.llm import bpe, embeddings, lines, packing, pages, passages, search, secrets, simhash, toxicity, wavelet
from stepwise.llm.batches import table


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return bpe.round_trip_report(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_report(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, judged by who else in the corpus holds them."""
    return secrets.secret_report(table(spark, folder, "documents"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many documents hold."""
    return lines.line_report(table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier document holds."""
    return passages.passage_report(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences that each hold every source's share."""
    return packing.pack_by_mixture(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones that are not held out."""
    return toxicity.toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without its site's template."""
    return pages.extract_pages(table(spark, folder, "pages"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.9."""
    return embeddings.vector_report(table(spark, folder, "embeddings"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in shared storage and list what the files hold."""
    path = f"{session.shared_dir(spark)}/token_files/{uuid.uuid4().hex}"
    wavelet.write_token_files(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), path)
    return wavelet.read_documents(spark, path)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test questions."""
    return search.ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

"""Spelling variants: words one edit apart, found by asking Bloom filters about every edit.

The vocabulary is split by word length, and a blocked Bloom filter of each length is sent to
all tasks.  A task makes the edits of its own words -- every letter left out, every letter
replaced by a later one of the alphabet, which reaches each pair of words from one side -- and
asks the filter of the edit's length.  Only the edits that a filter may know are shuffled, to
the exact vocabulary, which drops the false ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.batches import cut, text_column

# Runs of Latin letters, accented ones included.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# All filters together have at most so many blocks of 64 bits.  A vocabulary of over twice as
# many words gets fewer bits a word: more edits are shuffled in vain, and none is missed.
FILTER_BLOCKS = 2**23
# Letters of words whose edits are made at a time.
SLICE_LETTERS = 500_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` of every word in the texts, only A-Z in lower case.

    Null and empty texts have no words; repeated rows count again.
    """
    runs = F.explode(F.regexp_extract_all(text_column(docs, text_col), F.lit(LETTERS), F.lit(0)))
    return docs.select(docs[id_col].alias("doc_id"), runs.alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


class _Words:
    """Words of one length as rows of letters, with hashes that follow an edit."""

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)
        steps = np.full(self.letters.shape[1], _BASE, np.uint64)
        steps[0] = 1
        self.power = np.multiply.accumulate(steps)
        self.upto = np.cumsum(self.letters * self.power, axis=1, dtype=np.uint64)
        self.hash = self.upto[:, -1]

    def without(self) -> np.ndarray:
        """Hash of each word without each of its letters."""
        before = self.upto - self.letters * self.power
        return before + (self.hash[:, None] - self.upto) * _INVERSE


def _places(hashes: np.ndarray, digits: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash in a filter of 2**digits blocks, and its four bits there."""
    x = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    one, last = np.uint64(1), np.uint64(63)
    bits = one << (x & last)
    for shift in (6, 12, 18):
        bits |= one << (x >> np.uint64(shift) & last)
    return (x >> np.uint64(24) & np.uint64((1 << digits) - 1)).astype(np.int64), bits


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[int]]]:
    """Words and counts of one length each, a bounded number of letters at a time."""
    for batch in batches:
        groups: dict[int, tuple[list[str], list[int]]] = {}
        for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words, counts = groups.setdefault(len(word), ([], []))
            words.append(word)
            counts.append(n)
        for size, (words, counts) in groups.items():
            step = max(1, SLICE_LETTERS // size)
            for start in range(0, len(words), step):
                yield words[start:start + step], counts[start:start + step]


def _filters(vocabulary: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Digits and blocks of the Bloom filter of each word length."""
    sizes = {r.size: r.n for r in vocabulary.groupBy(F.length("word").alias("size")).agg(F.count("*").alias("n")).collect()}
    digits = {size: max(0, n // 2 - 1).bit_length() for size, n in sizes.items()}
    while sum(1 << d for d in digits.values()) > max(FILTER_BLOCKS, len(digits)):
        digits = {size: max(0, d - 1) for size, d in digits.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in _by_length(batches):
            blocks, bits = _places(_Words(words).hash, digits[len(words[0])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(words), len(words[0]), np.int32)), pa.array(blocks), pa.array(bits.view(np.int64))], ["size", "block", "bits"])

    filled = vocabulary.mapInArrow(run, "size int, block long, bits long").groupBy("size", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    size, block, bits = (c.to_numpy() for c in filled.columns)
    filters = {}
    for length, d in digits.items():
        table = np.zeros(1 << d, np.int64)
        table[block[size == length]] = bits[size == length]
        filters[length] = d, table.view(np.uint64)
    return filters


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words of ``vocabulary`` (distinct word, n) that one inserted, deleted or
    replaced letter turns into each other: word, n, near, near_n, each pair once."""
    spark = vocabulary.sparkSession
    letters = sorted(ord(r[0]) for r in vocabulary.select(F.explode(F.split("word", ""))).distinct().collect() if r[0])
    filters = spark.sparkContext.broadcast(_filters(vocabulary))

    def known(hashes: np.ndarray, size: int) -> np.ndarray:
        if size not in filters.value:
            return np.zeros(hashes.shape, bool)
        digits, table = filters.value[size]
        blocks, bits = _places(hashes, digits)
        return table[blocks] & bits == bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, counts in _by_length(batches):
            rows, edits, table = [], [], _Words(words)
            # Any letter of a run of equal ones leaves the same word: take the first.
            first = np.insert(table.letters[:, 1:] != table.letters[:, :-1], 0, True, axis=1)
            for r, i in np.argwhere(known(table.without(), len(words[0]) - 1) & first).tolist():
                rows.append(r)
                edits.append(words[r][:i] + words[r][i + 1:])
            for letter in letters:
                row, at = np.nonzero(table.letters < letter)
                hashes = table.hash[row] + (np.uint64(letter) - table.letters[row, at]) * table.power[at]
                found = np.nonzero(known(hashes, len(words[0])))[0]
                for r, i in zip(row[found].tolist(), at[found].tolist(), strict=True):
                    rows.append(r)
                    edits.append(words[r][:i] + chr(letter) + words[r][i + 1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array([words[r] for r in rows], pa.string()), pa.array([counts[r] for r in rows], pa.int64()), pa.array(edits, pa.string())], ["word", "n", "near"])

    edits = vocabulary.select("word", "n").mapInArrow(run, "word string, n long, near string")
    return edits.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def spelling_forms(words: DataFrame, letters: int = 5, occurrences: int = 3) -> DataFrame:
    """Groups words with their more common spellings.  ``words`` has a row per occurrence.

    Words of at least ``letters`` letters and ``occurrences`` rows are kept: word, n, n_near
    (words one letter away), form (the most common of these, the first in code-point order
    among equals, if at least twice as common as the word; else null), form_n, and root, the
    last word reached from form to form (the word itself without one).

    Null words don't count; no words give no rows; a word of any length is compared.
    """
    kept = words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= occurrences)
    vocabulary = cut(kept)
    both = F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    near = near_words(vocabulary).select(both.alias("pair")).groupBy("pair.word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("pair.near_n")).alias("less"), "pair.near")).alias("best"))
    doubled = -F.col("best.less") >= 2 * F.col("n")
    forms = cut(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(doubled, F.col("best.near")).alias("form"), F.when(doubled, -F.col("best.less")).alias("form_n")))
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """The end of each word's path.  Every round doubles the steps taken; counts at least
    double from form to form, so paths are short and have no loops."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = cut(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not steps.where("moved").limit(1).count():
            return steps.select("word", "root")
        steps = steps.select("word", "root")

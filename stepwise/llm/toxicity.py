"""Toxicity scores that see through obfuscated spelling.

A disguised word -- digits and signs for letters, letters set apart or repeated -- is a noisy
observation of an intended one.  Each observed character opens a few intended letters; a
Viterbi search under a character model of the corpus picks the likeliest words, as a sign
between letters may also part two words.  Restored words are then scored by word stems that labelled documents tie to toxicity.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.llm.batches import _slices, cut, map_slices, text_column

# Letters that a digit or sign commonly stands for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
# Signs put between letters, which stand for nothing.
FILLERS = " .-_*'~^"
_SUBSTITUTE, _FILLER, _DROPPED, _REPEAT = math.log(0.05), math.log(0.05), math.log(0.0005), math.log(0.2)
_MARKS = re.escape("".join(STANDS_FOR) + FILLERS.strip())
WORD = re.compile(r"[^\W\d_]+")
HELD = re.compile(r"([^\W\d_])\1\1")
# Letters mixed with stand-ins or fillers, or a letter three times running.
DISGUISED = re.compile(
    rf"[{_MARKS}]*[^\W\d_]+(?:[{_MARKS}]+[^\W\d_]+)+[{_MARKS}]*|[{_MARKS}]+[^\W\d_]+|[^\W\d_]+[{_MARKS}]+"
    r"|[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*"
)
# Punctuation around a word, and any sign repeated there, disguises nothing.
EDGES = re.compile(r"""^(?:(\W)\1\1+|[!*.,;:?|"'(~^+_-]+)|(?:(\W)\2\2+|[!*.,;:?|"')~^+_-]+)+$""")
# Lone letters in a row.
SPACED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")
_NOTHING: dict[str, float] = {}
STEMS = (4, 5, 6)


class CharacterModel:
    """Log probabilities of a letter after the two before it; 0 stands for a word's edge."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(27, 27, 27).astype(float)
        pairs = counts.sum(0) + 0.1
        backed = pairs / pairs.sum(1, keepdims=True)
        table = (counts + 5 * backed[None]) / (counts.sum(2, keepdims=True) + 5)
        # Half weight: rare words are what matters here, and the corpus hardly has them.
        self.log = (0.5 * np.log(table)).tolist()

    @staticmethod
    def count(texts: list[str]) -> np.ndarray:
        """Letter triples of the texts, everything but a-z counted as an edge."""
        raw = np.frombuffer("  ".join(["", *texts, ""]).lower().encode(), np.uint8).astype(np.int64) - 96
        raw[(raw < 1) | (raw > 26)] = 0
        return np.bincount((raw[:-2] * 27 + raw[1:-1]) * 27 + raw[2:], minlength=27**3)

    def restore(self, seen: str) -> str:
        """The likeliest intended words behind the observed characters, parted by spaces."""
        # Letters chosen so far are linked backwards, so a long run costs no copies.
        states: dict = {(0, 0, ""): (0.0, None)}
        for sign in seen.lower():
            options = [(c, _SUBSTITUTE) for c in STANDS_FOR.get(sign, "")]
            if sign not in STANDS_FOR and sign not in FILLERS:
                options.append((sign, 0.0))
            reached: dict = {}

            def offer(state, cost, chosen, letter=""):
                if state not in reached or cost > reached[state][0]:
                    reached[state] = (cost, (chosen, letter) if letter else chosen)

            for (a, b, last), (cost, chosen) in states.items():
                if sign in FILLERS or sign in STANDS_FOR:
                    offer((a, b, last), cost + (_FILLER if sign in FILLERS else _DROPPED), chosen)
                if sign in FILLERS and last:  # a word ends here
                    offer((b, 0, ""), cost + _FILLER + self.log[a][b][0], chosen, " ")
                for letter, price in options:
                    code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                    offer((b, code, letter), cost + price + self.log[a][b][code], chosen, letter)
                    if letter == last:  # the same letter, held down
                        offer((a, b, last), cost + price + _REPEAT, chosen)
            states = reached
        ends = ((cost + (self.log[a][b][0] if last else 0.0), chosen) for (a, b, last), (cost, chosen) in states.items())
        chosen, letters = max(ends, key=lambda e: e[0], default=(0.0, None))[1], []
        while chosen:
            chosen, letter = chosen
            letters.append(letter)
        return "".join(reversed(letters)).strip()


class Restorer:
    """Reads a text as tokens, and each token as plain and restored words."""

    def __init__(self, counts: np.ndarray):
        self.model = CharacterModel(counts)

    @staticmethod
    def tokens(text: str) -> list[str]:
        """Lower-case tokens in order, then runs of letters that stand apart."""
        text = text.lower()
        return text.split() + [m[0] for m in SPACED.finditer(text)]

    def words(self, token: str) -> list[str]:
        """The words in a token, and those restored from its disguises."""
        found, runs = self.read(token)
        return found + [w for run in runs for w in run.split()]

    def read(self, token: str) -> tuple[list[str], list[str]]:
        """The words in a token, and what its disguises stand for: words parted by spaces."""
        found = WORD.findall(token)
        core = EDGES.sub("", token)
        if len(found) == 1 and found[0] == core and not HELD.search(core):
            return found, []
        parts = [m[0] for m in DISGUISED.finditer(core)] if token[1:2] != " " else [token]
        return found, [run for p in parts if (run := self.model.restore(p))]


def stems(word: str) -> list[str]:
    """The word itself, marked as whole, and its first letters."""
    return [word + "$", *[word[:n] for n in STEMS if len(word) >= n]]


def letter_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """Letter triples of all documents: a fixed table, summed up in the tasks first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(27**3, np.int64)
        for batch in batches:
            for part in _slices(batch):
                sums += CharacterModel.count(part.column(0).to_pylist())
        at = np.nonzero(sums)[0]
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(sums[at], pa.int64())], ["triple", "n"])

    counted = docs.select(text_column(docs, text_col).alias("text")).mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    out = np.zeros(27**3, np.int64)
    for row in counted.collect():
        out[row["triple"]] = row["n"]
    return out


class Scorer:
    """Chance that a text is toxic, from the telling stems among its restored words.

    ``odds`` holds the log odds of telling stems.  Their sum, their density and the
    strongest of them are weighed by ``weights`` (bias last): a stem that chance puts into a
    long harmless text counts for little there.
    """

    def __init__(self, counts: np.ndarray, odds: dict[str, float], weights: np.ndarray):
        self.restorer, self.odds, self.weights, self.known = Restorer(counts), odds, weights, {}
        self.lengths = sorted({len(s) - 1 for s in odds if s[-1] == "$" and len(s) > STEMS[0]})

    def telling(self, token: str) -> dict[str, float]:
        """Telling words in a token with their log odds."""
        found, runs = self.restorer.read(token)
        odds = {w: max([self.odds.get(s, 0.0) for s in stems(w)]) for w in [*found, *[w for run in runs for w in run.split()]]}
        for run in runs:
            odds.update(self.inside(run, odds))
        return {w: o for w, o in odds.items() if o}

    def inside(self, run: str, odds: dict[str, float]) -> dict[str, float]:
        """Telling words that start anywhere in a restored run, as its word ends are a guess.

        Only whole words and the longest stems count here: short ones occur in any letters.
        """
        letters, told, free = run.replace(" ", ""), {}, []
        at = 0
        for word in run.split():
            if not odds[word]:
                free += range(at, at + len(word))
            at += len(word)
        for k in free:
            for n in self.lengths:
                if k + n <= len(letters) and (o := self.odds.get(letters[k:k + n] + "$")):
                    told[letters[k:k + n]] = o
            if k + STEMS[-1] <= len(letters) and (o := self.odds.get(letters[k:k + STEMS[-1]])):
                told.setdefault(letters[k:k + STEMS[-1]], o)
        return told

    def features(self, text: str) -> list[float]:
        tokens, told = self.restorer.tokens(text), {}
        for token in set(tokens):
            known = self.known.get(token)
            if known is None:
                if len(self.known) > 500_000:
                    self.known = {}
                known = self.known[token] = self.telling(token) or _NOTHING
            if known:
                told.update(known)
        total = sum(told.values())
        return [math.log1p(total), math.log1p(100 * total / (len(tokens) + 20)), max(told.values(), default=0.0), 1.0]

    def __call__(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(np.dot(self.features(text), self.weights))))))


def fit_weights(features: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, slightly regularised."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (importance * (chance - labels)) + 0.1 * weights
        bend = (features * (importance * chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    return weights


def learn(rows: DataFrame, marks: DataFrame, counts: np.ndarray, sample: int, most: int) -> tuple[dict[str, float], np.ndarray]:
    """Log odds of telling stems, and the weights of a text's features.

    ``rows`` has id and text, ``marks`` id and toxic (0 or 1).  At most ``sample`` documents of each
    label are read, chosen by a hash of the id.  Evidence counts the distinct words before
    a stem, so copies of one document add nothing.  The ``most`` strongest stems are kept.
    """
    sizes = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return {}, np.array([0.0, 0.0, 0.0, 5.0 if sizes.get(1) else -5.0])
    ranked = marks.withColumn("rank", F.xxhash64("id"))
    picked = [ranked.where(F.col("toxic") == label).orderBy("rank", "id").limit(sample).select("id", "toxic") for label in (0, 1)]
    # At most two samples of ids: small enough for every executor, so no text is moved.
    texts = rows.join(F.broadcast(cut(picked[0].union(picked[1]))), "id").select("toxic", "text")

    def find():
        restorer = Restorer(counts)

        def apply(labels, texts):
            rows = set()
            for label, text in zip(labels, texts, strict=True):
                tokens = restorer.tokens(text)
                for before, token in set(zip(["", *tokens], tokens)):
                    place = hash_of(before)
                    rows.update((stem, place, label) for word in restorer.words(token) for stem in stems(word))
            return [list(c) for c in zip(*rows, strict=True)] or [[], [], []]

        return apply

    # A text gives several rows a word, so a slice holds less text than elsewhere.
    evidence = map_slices(texts, find, "stem string, before int, toxic int", 400_000).distinct().groupBy("stem").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    read = {k: min(n, sample) for k, n in sizes.items()}
    ratio = (F.col("bad") + 0.5) / read[1] / ((F.col("good") + 0.5) / read[0])
    telling = evidence.withColumn("odds", F.log(ratio)).where("odds >= 1.5 and bad >= 5").orderBy(F.desc("bad"), "stem").limit(most)
    odds = {r["stem"]: r["odds"] for r in telling.collect()}

    def measure():
        scorer = Scorer(counts, odds, np.zeros(4))
        return lambda labels, texts: (labels, [scorer.features(t) for t in texts])

    measured = map_slices(texts, measure, "toxic int, features array<double>").collect()
    labels = np.array([r["toxic"] for r in measured], float)
    importance = np.where(labels == 1, sizes[1] / read[1], sizes[0] / read[0])
    return odds, fit_weights(np.array([r["features"] for r in measured]), labels, importance / importance.mean())


def hash_of(word: str) -> int:
    """A small hash that is the same in every process."""
    value = 0
    for c in word[:12]:
        value = (value * 31 + ord(c)) & 0x7FFFFFFF
    return value


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from learning: one in three, by the CRC of its id."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 3 == 1, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample: int = 6000, most: int = 20_000) -> DataFrame:
    """``id``, ``held_out`` and ``score`` (0 to 1) for every document.

    Learns from ``labels`` (the id column and ``toxic``) of documents that are not held out,
    at most ``sample`` of each label; letter statistics cover all documents.  Null texts are
    empty and score like any text without telling words; null labels teach nothing;
    repeated rows give repeated results; without both labels every score is the same.
    """
    counts = letter_counts(docs, text_col)
    rows = docs.select(docs[id_col].alias("id"), text_column(docs, text_col).alias("text"))
    marks = labels.where(~held_out(labels[id_col])).where(F.col("toxic").isin(0, 1)).groupBy(labels[id_col].alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    marks = cut(marks.join(rows.select("id").distinct(), "id", "left_semi"))
    odds, weights = learn(rows, marks, counts, sample, most)

    def make():
        scorer = Scorer(counts, odds, weights)
        return lambda ids, texts: (ids, [scorer(t) for t in texts])

    scored = map_slices(rows, make, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select("id", held_out(F.col("id")).alias("held_out"), "score")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``; rows without an id stay."""
    bad = score_toxicity(docs, labels, id_col, text_col).where(F.col("score") >= threshold).select(F.col("id").alias("_id")).distinct()
    return docs.join(bad, docs[id_col] == bad["_id"], "left_anti")


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on) of every document."""
    scored = score_toxicity(docs, labels)
    return scored.select(F.col("id").alias("doc_id"), "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

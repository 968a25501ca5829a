"""Byte-level BPE over documents: a segment tree per word finds each next merge.

The tree's leaves hold the merge rank of every adjacent pair; its root is the leftmost
lowest-rank pair.  A merge changes three leaves, so each costs a logarithmic update.
Words of similar length are merged side by side as rows of one array.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from stepwise.llm.batches import map_slices, text_column

# Words as byte-level BPE cuts them; \s is spelled out because libraries differ on it.
_SPACE = r"\t-\r\x20\x85\xA0  -     　"
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
CACHE_WORDS = 400_000
_NONE = np.int64(2**62)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairCoder:
    """Encodes and decodes with a byte-level BPE vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        symbols = byte_symbols()
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.first_ids = np.array([vocab[s] for s in symbols], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items() if all(c in byte_of for c in token)}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.words = regex.compile(WORDS)
        self.apart = regex.compile("(" + "|".join(regex.escape(t) for t in self.special) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit numbers."""
        pieces = [self._pieces(t) for t in texts]
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        new = [w for w in set().union(*pieces) if w not in self.known]
        self.known.update(zip(new, self._merge_words(new), strict=True))
        known = self.known
        return [b"".join([known[w] for w in p]) for p in pieces]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, with malformed bytes replaced."""
        table = self.bytes_of
        return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")

    def _pieces(self, text: str) -> list[str]:
        if self.apart is None or not any(t in text for t in self.special):
            return self.words.findall(text)
        return [w for part in self.apart.split(text) for w in ([part] if part in self.special else self.words.findall(part))]

    def _merge_words(self, words: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(words)
        groups: dict[int, list[tuple[int, bytes]]] = {}
        for k, word in enumerate(words):
            if word in self.special:
                out[k] = np.array([self.special[word]], "<u4").tobytes()
                continue
            raw = word.encode()
            groups.setdefault(max(1, (len(raw) - 1).bit_length()), []).append((k, raw))
        for depth, group in groups.items():
            step = max(1, 2**20 >> depth)
            for start in range(0, len(group), step):
                part = group[start:start + step]
                for (k, _), ids in zip(part, self._merge([raw for _, raw in part], depth), strict=True):
                    out[k] = ids
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; a huge number where none merges."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], _NONE)

    def _merge(self, words: list[bytes], depth: int) -> list[bytes]:
        """Merge words of at most 2**depth bytes, one tree row each."""
        n, leaves = len(words), 1 << depth
        lengths = np.array([len(w) for w in words])
        symbol = np.full((n, leaves + 1), -1, np.int64)  # the last column is the end of every word
        filled = np.arange(leaves)[None, :] < lengths[:, None]
        symbol[:, :leaves][filled] = self.first_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.minimum(np.arange(1, leaves + 2), leaves)[None, :].repeat(n, 0)
        before = np.arange(-1, leaves)[None, :].repeat(n, 0)
        # A node holds rank * leaves + position, so the smallest is the leftmost of the lowest rank.
        tree = np.full((n, 2 * leaves), _NONE, np.int64)
        ranks = self._rank(symbol[:, :-1], symbol[:, 1:])
        tree[:, leaves:] = np.where(ranks < _NONE, ranks * leaves + np.arange(leaves), _NONE)
        for level in range(depth - 1, -1, -1):
            lo = 1 << level
            tree[:, lo:2 * lo] = np.minimum(tree[:, 2 * lo:4 * lo:2], tree[:, 2 * lo + 1:4 * lo:2])
        rows = np.nonzero(tree[:, 1] < _NONE)[0]
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], leaves)
            gone = after[rows, at]
            follower = after[rows, gone]
            symbol[rows, at] = self.merged[rank]
            symbol[rows, gone] = -1
            after[rows, at] = follower
            before[rows, follower] = at
            self._update(tree, rows, gone, np.full(len(rows), _NONE), leaves)
            self._update(tree, rows, at, self._rank(symbol[rows, at], symbol[rows, follower]), leaves)
            previous = before[rows, at]
            has = previous >= 0
            self._update(tree, rows[has], previous[has], self._rank(symbol[rows[has], previous[has]], symbol[rows[has], at[has]]), leaves)
            rows = rows[tree[rows, 1] < _NONE]
        kept = symbol[:, :leaves] >= 0
        packed = symbol[:, :leaves][kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(1)) * 4
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, leaf: np.ndarray, rank: np.ndarray, leaves: int) -> None:
        node = leaf + leaves
        tree[rows, node] = np.where(rank < _NONE, rank * leaves + leaf, _NONE)
        while len(node) and node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])


@lru_cache(maxsize=1)
def coder_of(path: str) -> BytePairCoder:
    """The coder of this process, so that later tasks know the words of earlier ones."""
    return BytePairCoder(path)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``ids`` (packed little-endian unsigned 32-bit token ids) per document.

    ``vocabulary`` is a byte-level BPE file that every worker can open.  Null texts are
    empty and have no ids; repeated rows give repeated results; other columns are not read.
    """
    def make():
        coder = coder_of(vocabulary)
        return lambda ids, texts: (ids, coder.encode(texts))

    rows = docs.select(docs[id_col].alias("id"), text_column(docs, text_col).alias("text"))
    return map_slices(rows, make, f"id {rows.schema['id'].dataType.simpleString()}, ids binary")


def round_trip_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    def make():
        coder = coder_of(vocabulary)
        digest = lambda raw: hashlib.sha256(raw).hexdigest()

        def apply(ids, texts):
            packed = coder.encode(texts)
            return ids, [len(p) // 4 for p in packed], [digest(p) for p in packed], [digest(coder.decode(p).encode()) for p in packed]

        return apply

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_column(docs, "text").alias("text"))
    return map_slices(rows, make, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

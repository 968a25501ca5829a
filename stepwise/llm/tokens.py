"""Token ids of whole texts under a vocabulary that never joins words across a space.

A slice of documents is cut into words by Arrow, every distinct word is encoded once by the
tokenizers library and remembered, and the documents' ids are laid out from those by array
operations, so the cost of a text is a few array steps a token whatever its language.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words that a worker process remembers, at about 200 bytes each.
CACHE_WORDS = 1_200_000
# New words are encoded many at a time, each followed by a mark that no other word holds.
MARK = "\x01"
BATCH_WORDS = 200
_CLOSES = np.isin(np.arange(256), list(b".,;:!?"))
_ALNUM = np.array([chr(b).isalnum() and b < 0x80 for b in range(256)])
# Characters of text that are encoded at a time: many documents share their words.
SLICE_CHARS = 8_000_000


class WordTokenizer:
    """Encodes slices of texts; every text ends with ``end_id``."""

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.end = np.array([end_id], "<u4").tobytes()
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.mark = ids(MARK)
        # What this vocabulary does to ASCII words: one case only, closing marks apart.
        self.one_case = ids("Word") == ids("word")
        self.apart = ids("word,") == ids("word") + ids(",")
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _ids_of(self, words: list[str]) -> list[bytes]:
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        known = self.known
        new = [w for w in words if w not in known]
        joined = [w for w in new if MARK not in w] if len(self.mark) == 1 else []
        for start in range(0, len(joined), BATCH_WORDS):
            part = joined[start:start + BATCH_WORDS]
            text = f" {MARK} ".join([*part, ""])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.nonzero(ids == self.mark[0])[0] * 4
            raw, starts = ids.tobytes(), [0, *(ends[:-1] + 4).tolist()]
            known.update(zip(part, [raw[a:b] for a, b in zip(starts, ends.tolist(), strict=True)], strict=True))
        alone = [w for w in new if w not in known]
        for word, encoding in zip(alone, self.tokenizer.encode_batch(alone, add_special_tokens=False), strict=True):
            known[word] = np.array(encoding.ids, "<u4").tobytes()
        return [known[w] for w in words]

    def _plain(self, texts: pa.Array) -> pa.Array:
        """The texts with fewer different words but the same tokens: one case, and a blank
        between a word and the mark that closes it."""
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        lower = raw.tobytes().lower()
        same = all(lower.count(t) == bytes(raw).count(t) for t in self.special)  # no new special token
        plain = np.frombuffer(lower, np.uint8) if self.one_case and same else raw
        plain = np.where(plain == 10, np.uint8(32), plain)
        if self.apart and len(raw):
            at = np.nonzero(_CLOSES[raw[1:]] & _ALNUM[raw[:-1]])[0] + 1
            plain, ends = np.insert(plain, at, 32), ends + np.searchsorted(at, ends)
        return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(plain)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start (one entry more than texts)."""
        split = pc.split_pattern(self._plain(texts), " ")
        bounds = split.offsets.to_numpy()
        coded = split.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
        packed = [*self._ids_of(coded.dictionary.to_pylist()), self.end]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids, first = np.frombuffer(b"".join(packed), "<u4"), np.cumsum(sizes) - sizes
        bounds = bounds - bounds[0]
        words = np.insert(coded.indices.to_numpy(), bounds[1:], len(packed) - 1)
        counts = sizes[words]
        ends = np.cumsum(counts)
        at = np.repeat(first[words] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
        return ids[at], np.concatenate(([0], ends[bounds[1:] + np.arange(len(texts))])).astype(np.int64)


@lru_cache(maxsize=1)
def word_tokenizer(path: str, end_id: int) -> WordTokenizer:
    """The tokenizer of this process, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path, end_id)

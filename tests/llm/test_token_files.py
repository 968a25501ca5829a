"""Token files against the tokenizers library and plain searches, on small made-up rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stepwise.llm import wavelet

SCHEMA = "doc_id long, text string, file string"


@pytest.mark.parametrize(("size", "words"), [(1, 1), (5, 3), (1000, 40), (1_200_000, 3000)])
def test_shard_answers_like_its_tokens(size, words):
    rng = np.random.default_rng(size)
    ids = np.minimum(rng.zipf(1.3, size), words).astype("<u4")
    bounds = np.array([0, size // 3, size // 2, size])
    shard = wavelet.TokenShard(wavelet.build_shard(ids, pa.array([None, 2, 3]), bounds, 4, 7) + b"\n")
    assert (shard.tokens() == ids).all() and shard.doc_ids().to_pylist() == [None, 2, 3]
    for at in rng.integers(0, size, 10).tolist():
        assert shard.token_at(at) == ids[at]
    for token in {*ids[:4].tolist(), 1, words + 1}:
        assert (shard.positions(token) == np.nonzero(ids == token)[0]).all()
        assert shard.count(token, size // 4, size // 2) == (ids[size // 4:size // 2] == token).sum()


@pytest.mark.parametrize("shard_tokens", [1, 50, wavelet.SHARD_TOKENS])
def test_documents_read_back_in_order(spark, tmp_path, shard_tokens):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["It's 10 o'clock", "", None, " \n\t ", "naïve 東京\n\nstraße", "a b " * 30_000, "x\x01y \x01 z", "<|endoftext|> end", "same", "same"]
    rows = [(90 - 7 * i, t, "a column that clashes") for i, t in enumerate(texts)] + [(None, "without an id", None)] * 2 + [(27, "same", None)]
    wavelet.write_token_files(spark.createDataFrame(rows, SCHEMA), path, str(tmp_path / "files"), shard_tokens=shard_tokens)
    got = sorted(wavelet.read_documents(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    start, places = 0, []
    for (doc, text, _), r in zip(rows, got, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
        places += [(doc, k) for k, token in enumerate(ids) if token == 2]
    files = str(tmp_path / "files")
    assert sorted([tuple(r) for r in wavelet.token_occurrences(spark, files, 2).collect()], key=str) == sorted(places, key=str)
    assert {r.token: r.n for r in wavelet.token_counts(spark, files, [2, 49405]).collect()} == {2: len(places), 49405: 0}


def test_no_documents_give_no_rows(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    wavelet.write_token_files(spark.createDataFrame([], SCHEMA), path, str(tmp_path / "files"))
    assert wavelet.read_documents(spark, str(tmp_path / "files")).count() == 0

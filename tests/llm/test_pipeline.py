"""The corpus pipeline from end to end.  Documents, insults and the secret are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

LINE = "Subscribe to our weekly letter and never miss an offer again"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, place = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [prose(60) for _ in range(120)]
    toxic = {i for i in range(120) if i % 4 == 0}
    texts = [f"{t} you stupid worthless idiot {prose(5)}" if i in toxic else t for i, t in enumerate(texts)]
    texts[1] += f" password = {'Q7x' * 5}"
    for i in (2, 3, 5, 6, 7, 9):
        texts[i] += f"\n{LINE}"
    texts += [texts[1].split(" password")[0].replace("  ", " "), texts[11], texts[11], None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)] + [(None, texts[13], None, None, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{place}/labels.parquet")
    return place, texts, toxic


def test_every_stage_keeps_what_it_should(spark, folder):
    place, texts, toxic = folder
    docs = spark.read.parquet(f"{place}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, place).checkpoint()
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {i for i in range(len(texts)) if i not in toxic}
    assert kept["toxicity"].keys() - {None} == clean
    assert [i for i in (2, 3, 5, 6, 7, 9) if LINE in kept["line dedup"][i]] == [9]
    assert not {121, 122, None} & kept["near duplicates"].keys() and {11, 13} <= kept["near duplicates"].keys()
    assert "Q7xQ7x" not in kept["secrets"][1] and kept["secrets"][10] == texts[10]


def test_the_whole_run_packs_and_leaves_one_folder(spark, folder):
    from stepwise import session

    place, texts, _ = folder
    packed = corpus_pipeline.run(spark, place)
    pieces = packed.collect()
    assert {r.doc_id for r in pieces} >= {1, 2, 3} and sum(r.length for r in pieces) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())
    root = f"{session.shared_dir(spark)}/corpus"
    run = os.path.basename(os.path.dirname(os.path.dirname(packed.inputFiles()[0])))
    assert [f for f in os.listdir(f"{root}/{run}") if not f.startswith(".")] == ["4"]


def test_an_empty_corpus_stays_empty(spark, folder, tmp_path):
    place, *_ = folder
    for name in ("documents", "labels"):
        spark.read.parquet(f"{place}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

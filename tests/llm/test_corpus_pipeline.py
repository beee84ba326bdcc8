"""The whole cleaning pipeline over a small corpus made up for the test."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

RNG = np.random.default_rng(3)
WORDS = ["harbour", "Lantern", "über", "maple,", "seven", "walks.", "night", "à", "copper", "glass", "river", "stone"]


def prose(n: int) -> str:
    return " ".join(WORDS[i] + "s" * j for i, j in zip(RNG.integers(0, len(WORDS), n), RNG.integers(0, 5, n), strict=True))


def shouting(n: int) -> str:
    return " ".join(w.upper() + "!!" for w in prose(n).split())


ITEM = prose(40) + " Is it so? " + prose(12)
COPIED = prose(200)
PLAIN = {i: prose(80) for i in range(90)}
JUNK = {i: shouting(80) for i in range(100, 160)}
TWICE = prose(70)
ODD = [(200, COPIED), (201, COPIED), (202, COPIED + " end"), (203, prose(50) + " " + ITEM + " " + prose(50)),
       (204, None), (205, ""), (206, TWICE), (206, TWICE), (None, prose(90))]


def write_tables(spark, folder, rows) -> str:
    labels = [(i, 1) for i in PLAIN] + [(i, 0) for i in JUNK] + [(None, 1), (7, None)]
    spark.createDataFrame([(i, t, "en", None) for i, t in rows], "doc_id long, text string, lang string, source string") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_clean_documents_stay_and_the_rest_goes(spark, tmp_path):
    folder = write_tables(spark, tmp_path, [*PLAIN.items(), *JUNK.items(), *ODD])
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = [r.doc_id for r in rows]
    assert set(PLAIN) <= set(kept) and not set(JUNK) & set(kept)
    assert len({200, 201, 202} & set(kept)) == 1
    assert 203 not in kept
    assert kept.count(206) == 1 and kept.count(None) == 1
    assert {r.doc_id: r.decoded for r in rows}.items() >= PLAIN.items()


def test_an_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0

"""The stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made(spark, folder, documents, labels=()):
    rows = [(i, text, lang, source, len(text or "")) for i, text, lang, source in documents]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def words(seed: int, count: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(count))


@pytest.mark.parametrize("labels", [[], [(i, 1, 0) for i in range(40)], [(i, 0, 1) for i in range(40)], [(i, 0, i % 2) for i in range(4)]])
def test_documents_stay_where_labels_teach_nothing(spark, scratch, labels):
    docs = made(spark, scratch, [(i, words(i), "en", "web") for i in range(50)], labels)
    assert pipeline.without_toxic(spark, docs, scratch).count() == 50


def test_all_stages_in_order(spark, scratch):
    texts = [(i, words(i), "en", "big" if i < 300 else None) for i in range(360)]
    texts += [(400, words(1), "en", "big"), (401, None, None, None), (402, "", "en", "big"), (403, "password = hunter2hunter2 " + words(700), "en", "big")]
    texts += [(404, words(9, 60_000), "en", "big")]
    made(spark, scratch, texts)
    docs = pipeline.run(spark, scratch)
    rows = docs.orderBy("place").collect()
    ids = [r.doc_id for r in rows]
    assert len({r.place for r in rows}) == len(rows) and {1, 400} & set(ids) != {1, 400}
    assert set(range(2, 360)) | {403, 404} <= set(ids)
    repeated = [i for i in range(300, 360) if ids.count(i) > 1]
    gaps = [np.diff([k for k, x in enumerate(ids) if x == i]).min() for i in repeated]
    assert repeated and min(gaps) > 1 and np.mean(gaps) > len(ids) / 8  # copies of a document stand apart
    kept = {r.doc_id: r for r in rows}
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows) and kept[404].n_tokens > 60_000


def test_secrets_go_and_texts_stay(spark, scratch):
    docs = made(spark, scratch, [(1, "password = hunter2hunter2", "en", "web"), (2, None, None, None), (3, "plain words", "en", "web")])
    got = {r.doc_id: r for r in pipeline.without_secrets(spark, docs, scratch).collect()}
    assert "hunter2" not in got[1].text and got[1].n_chars == len(got[1].text)
    assert got[2].text is None and got[3].text == "plain words"


def test_no_documents(spark, scratch):
    made(spark, scratch, [])
    assert pipeline.run(spark, scratch).count() == 0


def test_stages_keep_the_columns(spark, scratch):
    docs = made(spark, scratch, [(i, words(i), "en", "web") for i in range(5)])
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
    assert os.environ["TOKENIZER_DIR"] and pipeline.encoded(spark, docs.where(F.lit(True)), scratch).count() == 5

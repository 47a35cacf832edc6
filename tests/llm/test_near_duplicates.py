"""Near-duplicate classes against comparing every pair, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillscope.llm import near_duplicates, weighted_shingles as shingles
from tillscope.llm.near_duplicates import near_duplicate_classes, without_near_duplicates, word_rarity

SCHEMA = "doc_id long, text string, node string, size int"


def made_up_texts() -> list[str]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    texts = [" ".join(word() for _ in range(rng.randint(60, 200))) for _ in range(40)]
    for text in texts[:25]:  # edited copies, some close and some not
        for edits in (1, 2, 8):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
    return texts


def test_classes_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rarity = word_rarity(docs.select("text"))
    sets = [shingles.weights(words, rarity) for words in shingles.word_hashes(texts)]
    parent = list(range(len(texts)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if shingles.similarity(sets[i], sets[j]) >= 0.8:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == {i: root(i) for i in range(len(texts))}
    assert {r.doc_id for r in without_near_duplicates(docs).collect()} == set(got.values())


@pytest.mark.parametrize("part_texts", [1000, 20])
def test_every_link_in_a_group_counts(spark, monkeypatch, part_texts):
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", part_texts)
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base = [word() for _ in range(400)]
    texts = []
    for _ in range(25):  # pairs are alike at 0.9, texts of different pairs mostly at less than 0.8
        words = list(base)
        for at in rng.sample(range(400), 12):
            words[at] = word()
        texts.append(" ".join(words))
        words[rng.randrange(400)] = word()
        texts.append(" ".join(words))
    for i in range(30):  # a chain: each text is alike to its neighbours only
        texts.append(" ".join(base[::-1][8 * i:8 * i + 150]))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rarity = word_rarity(docs.select("text"))
    sets = [shingles.weights(words, rarity) for words in shingles.word_hashes(texts)]
    links = [sum(i != j and shingles.similarity(a, b) >= 0.8 for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    got = {r.doc_id: r for r in near_duplicate_classes(docs).collect()}
    assert min(links) > 0 and [got[i].n_links for i in range(len(texts))] == links
    assert all(got[i].class_id == got[i - i % 2].class_id for i in range(50)) and {got[i].class_id for i in range(50, 80)} == {50}


def test_copies_missing_texts_and_repeated_rows(spark):
    rows = [(5, "same text here", "a", 1), (3, "same text here", "b", 2), (3, "same text here", "b", 2), (7, None, "c", 3),
            (8, "", "d", 4), (9, "", None, None), (None, "alone", "e", 5), (6, "!!", "f", 6), (4, "!!", "g", 7)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((str(r.doc_id), r.class_id) for r in near_duplicate_classes(docs).collect())
    assert got == [("3", 3), ("3", 3), ("4", 4), ("5", 3), ("6", 4), ("7", 7), ("8", 8), ("9", 9), ("None", None)]
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "7", "8", "9", "None"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_classes(docs).count() == without_near_duplicates(docs).count() == 0


def test_samples_agree_as_often_as_sets_are_similar():
    words = np.arange(400, dtype=np.uint64)
    weight = (1 + np.arange(400) % 5).astype(np.float32)
    a, b = (shingles.mix(words[:350]), weight[:350]), (shingles.mix(words[50:]), weight[50:] * np.float32(1.5))
    agreement = (shingles.samples(*a, 4000) == shingles.samples(*b, 4000)).mean()
    order = lambda s: (np.sort(s[0]), s[1][np.argsort(s[0])])
    assert abs(agreement - shingles.similarity(order(a), order(b))) < 0.03

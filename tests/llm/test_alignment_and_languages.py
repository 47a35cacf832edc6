"""Token alignment and hard negatives against plain versions, languages on texts held out. All texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillscope.llm.byte_pairs import byte_letters
from tillscope.llm.hard_negatives import mine_hard_negatives
from tillscope.llm.language_id import document_languages, language, learn_profiles
from tillscope.llm.token_alignment import aligned_documents, pack, unpack, with_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
JSON, MODEL = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def walked(text: str | None, tokenizer: Tokenizer, model: sentencepiece.SentencePieceProcessor):
    """(ids of A, ids of B, groups, linked ids) by one walk over both lists of tokens."""
    a, b = tokenizer.encode(f" {text}", add_special_tokens=False).ids, model.encode(text or "")
    letters = byte_letters()
    token_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
    token_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(model.id_to_piece, b))]
    if not text or not b"".join(token_a) == b"".join(token_b) == f" {text}".encode():
        return [], [], [], []
    groups, links, i, j, end_a, end_b = [([a[0]], [b[0]])], [], 0, 0, len(token_a[0]), len(token_b[0])
    while True:
        links.append((a[i], b[j]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        i, j = i + step_a, j + step_b
        if i == len(a):
            return a, b, groups, links
        if step_a and step_b:
            groups.append(([], []))
        if step_a:
            groups[-1][0].append(a[i])
            end_a += len(token_a[i])
        if step_b:
            groups[-1][1].append(b[j])
            end_b += len(token_b[j])


def test_alignment_equals_a_walk_over_the_tokens(spark, scratch):
    rng = random.Random(3)
    parts = [*"  \n\tstrevmdl é1२!中\0’", "'ll", "<|endoftext|>", "<s>", "<0x41>", "word", " The", "▁"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    texts += [None, "", " ", "same words here", "same words here", " " * 5000, "x" * 9000, "one two " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    tokenizer, model = Tokenizer.from_file(JSON), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    tokenizer.encode_special_tokens = True
    plain = [walked(text, tokenizer, model) for text in texts]
    counts = Counter(link for *_, links in plain for link in links)
    best = {b: max(n for (_, x), n in counts.items() if x == b) for b in {b for _, b in counts}}
    got = {r.doc_id: r for r in aligned_documents(spark, scratch).collect()}
    assert len(got) == len(texts) and got[300].groups_sha256 == ""
    for i, (a, b, groups, links) in enumerate(plain):
        row = got[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links)), texts[i]
        assert row.n_best == sum(counts[x] == best[x[1]] for x in links) and row.count_sum == sum(counts[x] for x in links)
    named = {r.doc_id: r.aligned.groups for r in with_alignment(docs, JSON, MODEL).collect()}
    for i, (*_, groups, _) in enumerate(plain):
        assert named[i] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def test_alignment_of_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, aligned string").write.parquet(f"{scratch}/documents.parquet")
    assert aligned_documents(spark, scratch).count() == 0


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 255, 256, 50_000 * 32_000 + 7])
    assert unpack(pack(numbers)).tolist() == numbers.tolist() and unpack(pack(numbers[:0])).tolist() == []


def brute_negatives(rows: list[tuple], every: int) -> list[tuple]:
    rows = sorted(rows)
    ids, labels = [r[0] for r in rows], [r[2] for r in rows]
    whole = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    found = []
    for a in range(len(rows)):
        if ids[a] % every == 0:
            scores = whole @ whole[a]
            order = np.argsort(-scores, kind="stable")
            for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
                fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
                found += [(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(fits[:10])]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives_equal_brute_force(spark, spread):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 12))
    vectors = centres[rng.integers(0, 8, 1200)] + spread * rng.normal(size=(1200, 12))
    vectors[200:500] = vectors[200]  # a third of the rows are ties
    rows = [(i, v.tolist(), int(rng.integers(0, 3)) if i != 40 else 9) for i, v in enumerate(vectors)]
    odd = [(1300, None, 1), (1301, [float("nan")] * 12, 1), (1302, [1.0], 1), (1320, [1.0] * 12, None), (None, [1.0] * 12, 1), (1340, [None] * 12, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("x"))
    got = sorted(tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % 20 == 0).collect())
    assert got == brute_negatives(rows, 20) and len(got) > 1000
    assert not {40, 1320} & {r[0] for r in got}


def test_hard_negatives_of_few_rows(spark):
    frame = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2)], "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == mine_hard_negatives(frame, F.lit(False)).count() == 0


def made_text(rng: random.Random, syllables: list[str], words: int) -> str:
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    sounds = {"aa": ["the", "ing", "er", "and", "sh"], "bb": ["sch", "en", "ung", "der", "ü"], "cc": ["の", "は", "日", "本", "語"]}
    rows = [(name, made_text(rng, sounds[name], 1 + i % 60)) for i in range(400) for name in sounds]
    frame = spark.createDataFrame(rows[:900] + [(None, "the"), ("aa", None), ("dd", "12")], "lang string, text string")
    profiles = learn_profiles(frame)
    assert sorted(profiles) == ["aa", "bb", "cc"]
    tried = spark.createDataFrame(rows[900:] + [("und", x) for x in (None, "", "12 !?")], "lang string, text string")
    found = tried.withColumn("found", language(profiles, F.col("text"))).collect()
    assert sum(r.found.lang == r.lang for r in found) / len(found) > 0.97
    assert all(r.found.lang == "und" and r.found.score == 0 for r in found[-3:]) and all(0 <= r.found.score <= 1 for r in found)
    long = spark.createDataFrame([(made_text(rng, sounds["bb"], 200_000),)] * 2, "text string")
    assert {r[0].lang for r in long.select(language(profiles, F.col("text"))).collect()} == {"bb"}


def test_languages_of_documents(spark, scratch):
    schema = "doc_id long, text string, lang string, score string"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/documents.parquet")
    assert document_languages(spark, f"{scratch}/none").count() == 0
    rng = random.Random(9)
    rows = [(i, made_text(rng, ["the", "ing"] if i % 2 else ["sch", "ung"], 20), "aa" if i % 2 else "bb", "x") for i in range(200)]
    spark.createDataFrame(rows + [(900, None, None, None), (901, "", "aa", "x")], schema).write.parquet(f"{scratch}/some/documents.parquet")
    found = {r.doc_id: r for r in document_languages(spark, f"{scratch}/some").collect()}
    assert len(found) == 202 and all(found[i].lang_pred == lang for i, _, lang, _ in rows)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    assert found[900].lang_pred == found[901].lang_pred == "und"


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(None, "the")], "lang string, text string")
    assert learn_profiles(frame) == {}
    assert frame.select(language({}, F.col("text")).alias("x")).first().x.lang == "und"

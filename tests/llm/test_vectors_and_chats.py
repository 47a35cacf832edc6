"""Vector search, fingerprints, source mixing and chats. Chat turns are made up for the tests."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from tillscope.llm.chat_format import argument_errors, format_chats
from tillscope.llm.fingerprints import fingerprint, fingerprint_text, likeness
from tillscope.llm.source_mixing import bisect_exponent, mix_sources
from tillscope.llm.vector_search import nearest_vectors


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 24)) * rng.uniform(0.5, 2, size=(700, 1))
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [0.0] * 24, "x"), (902, [float("nan")] * 24, "x"), (903, [1.0], "x"), (None, [1.0] * 24, "x")]
    base = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank string")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_vectors(base, base.where("vec_id % 20 = 0"), 10).collect()}
    hits = total = 0
    for q in range(0, 700, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(700), -scores))[:10]
        hits += len({got[q, r + 1][0] for r in range(10)} & set(best.tolist()))
        total += 10
        assert all(abs(got[q, r + 1][1] - scores[got[q, r + 1][0]]) < 1e-12 for r in range(10))
    assert hits / total > 0.97 and max(q for q, _ in got) == 680


def test_nearest_of_few_and_none(spark):
    base = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    got = [tuple(r) for r in nearest_vectors(base, base.where("vec_id = 1")).orderBy("rank").collect()]
    assert got == [(1, 1, 0, 1.0), (1, 2, 2, 1.0)]
    assert nearest_vectors(base.limit(0), base).count() == nearest_vectors(base, base.limit(0)).count() == 0


def test_fingerprints_see_order_and_repeats(spark):
    words = [f"w{i}" for i in range(300)]
    texts = {"same": " ".join(words), "copy": " ".join(words), "half": " ".join(words[:150] + [f"v{i}" for i in range(150)]),
             "turned": " ".join(words[::-1]), "other": " ".join(f"u{i}" for i in range(300)), "empty": "", "none": None,
             "blank": "  ", "repeats": "a b " * 5000}
    frame = spark.createDataFrame(list(texts.items()), "name string, text string").withColumn("f", fingerprint(F.col("text")))
    found = {r.name: r.f for r in frame.collect()}
    pairs = frame.crossJoin(frame.where("name = 'same'").select(F.col("f").alias("g"))) \
        .select("name", likeness(F.col("f"), F.col("g")).alias("near"), fingerprint_text(F.col("f")).alias("text"))
    near = {r.name: r.near for r in pairs.collect()}
    assert found["same"] == found["copy"] and near["copy"] == 1 and found["empty"] == found["none"] == []
    assert 0.3 < near["half"] < 0.7 and near["other"] == near["turned"] == near["empty"] == 0
    assert len(found["blank"]) == 1 and len(found["repeats"]) == 64


def test_fingerprints_of_scripts_without_spaces(spark):
    rng = np.random.default_rng(8)
    for first in (0x4E00, 0x3041, 0x0E01):  # Chinese, Japanese, Thai; made up of random letters
        text = "".join(map(chr, first + rng.integers(0, 46, 1000)))
        other = "".join(map(chr, first + rng.integers(0, 46, 1000)))
        frame = spark.createDataFrame([(text, text[:500] + other[:500], other)], "a string, b string, c string")
        near = lambda x: likeness(fingerprint(F.col("a")), fingerprint(F.col(x)))
        half, none = frame.select(near("b"), near("c")).first()
        assert half > 0.3 and half > none + 0.1


def test_mixing_meets_its_limit(spark):
    rows = [(i, "one two three four", "big" if i < 4000 else "mid" if i < 5000 else None, "p") for i in range(5200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, place string")
    counts = {r.source: (r.n, r.docs) for r in mix_sources(docs, max_repeats=3).groupBy("source")
              .agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs")).collect()}
    assert counts["big"] == (4000, 4000) and counts["mid"][1] == 1000 and counts[None][1] == 200
    assert 580 <= counts[None][0] <= 600 and 1000 < counts["mid"][0] < 3000
    assert mix_sources(docs.limit(0)).count() == 0
    half = mix_sources(docs, budget=10_400, max_repeats=1)
    assert 0.97 * 2600 <= half.count() <= 2600


def test_exponent_is_bisected():
    assert abs(bisect_exponent(lambda a: a < 0.37) - 0.37) < 1e-9 and bisect_exponent(lambda a: False) == 0


TOOLS = {"find": {"properties": {"q": {"type": "string"}, "n": {"type": "integer", "maximum": 5}}, "required": ["q"],
                  "additionalProperties": False}}


def test_calls_are_linked_ordered_and_checked(spark):
    messages = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", None)], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame(
        [(1, 1, "b", "find", '{"q": {"$result": "a"}, "n": 9}'), (1, 1, "a", "find", '{"q":"x",  "n": 2}'),
         (1, 1, "c", "find", '{"z": 1}'), (1, 1, "d", "find", '{"q": {"$result": "d"}}'), (1, 1, "e", "fly", "not json")],
        "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, "a", "A"), (1, "b", "B"), (1, "b", "B"), (1, "lost", "L"), (1, "d", "D")],
                                    "conv_id long, call_id string, content string")
    rows = format_chats(messages, calls, results, TOOLS).orderBy("turn", "step", "part").collect()
    lines = [(json.loads(r.line), r.errors) for r in rows]
    by_id = {(line.get("id"), line["role"]): (line, errors) for line, errors in lines}
    assert rows[0].line == '{"content":"hi","role":"user"}' and lines[1][0] == {"content": "", "role": "assistant"}
    order = [(line.get("id"), line["role"]) for line, _ in lines]
    assert order.index(("a", "call")) < order.index(("a", "tool")) < order.index(("b", "call")) < order.index(("b", "tool"))
    assert by_id["a", "call"] == ({"arguments": {"n": 2, "q": "x"}, "id": "a", "name": "find", "role": "call"}, [])
    assert by_id["b", "call"][1] == ["n is beyond its maximum"] and by_id["b", "tool"][1] == ["repeated identifier"]
    assert by_id["c", "call"][1] == ["missing q", "unknown argument z", "no result"]
    assert by_id["d", "call"][1] == ["waits for itself"] and by_id["lost", "tool"][1] == ["no call"]
    assert "unknown tool" in by_id["e", "call"][1] and len(lines) == 11
    assert format_chats(messages.limit(0), calls.limit(0), results.limit(0), TOOLS).count() == 0


def test_arguments_are_checked_in_all_their_depth(spark):
    size = {"type": "integer", "minimum": 1}
    place = {"type": "object", "properties": {"city": {"type": "string"}, "size": size}, "required": ["city"], "additionalProperties": False}
    tools = {"go": {"properties": {"to": place, "stops": {"type": "array", "items": place}, "how": {"enum": ["foot", 2]}}, "required": ["to", "why"]}}
    cases = {
        '{"to": {"city": "x", "size": 2}, "why": 1, "stops": []}': [],
        '{"to": {"city": 1, "size": 0, "z": 1}, "why": null}':
            ["to.city is not of type string", "to.size is beyond its minimum", "unknown argument to.z"],
        '{"to": {"$result": "a"}, "why": 1, "stops": [{"$result": "a"}, {"size": "2"}, {"size": "3"}, 4]}':
            ["missing stops[].city", "stops[].size is not of type integer", "stops[] is not of type object"],
        '{"to": {"city": {"$result": "a"}, "size": "big"}, "why": 1, "how": 3}': ["to.size is not of type integer", "how is not allowed"],
        '{"to": {"$result": "a", "city": "x"}, "how": 2}': ["unknown argument to.$result", "missing why"],
        '{"to": [], "why": 1, "stops": {}}': ["to is not of type object", "stops is not of type array"],
        '[1]': ["arguments are not an object"], None: ["arguments are not an object"],
    }
    calls = spark.createDataFrame([(text,) for text in cases], "arguments string")
    got = {r.arguments: r.errors for r in calls.withColumn("errors", argument_errors(F.lit("go"), F.col("arguments"), tools)).collect()}
    assert got == cases

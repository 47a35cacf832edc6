"""Languages of texts, by hyperdimensional profiles of their letters.

Every letter has a random vector of signs. Three letters in a row are bound into one vector
by multiplying their vectors, each shifted by its place. A text is the sum of its triples,
and a language the sum of its example texts, each at length one. A text belongs to the
language whose profile it points to most closely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

DIMENSION = 1024
#: Texts share a table of triples up to about this many characters.
GROUP_CHARS = 1 << 19
#: One bit more than a code point takes, so that three fit into one number.
POINT = 21
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Each code point, or 0 where it is no letter."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.int64)


@lru_cache(maxsize=20_000)
def letter_vector(point: int) -> np.ndarray:
    """The same random signs everywhere; 0, the gap between words, has its own."""
    return np.random.Generator(np.random.PCG64(point)).choice(np.array([-1, 1], np.int8), DIMENSION)


def triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different triples of letters in ``text``, and how often each occurs. What stands between
    two words, or before or after all, counts as one letter of its own."""
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = letter_table()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")]
    points = points[np.concatenate([[True], (points[1:] > 0) | (points[:-1] > 0)])]
    codes = points[:-2] << 2 * POINT | points[1:-1] << POINT | points[2:]
    return np.unique(codes, return_counts=True)


def bind(codes: np.ndarray) -> np.ndarray:
    """The vector of each triple."""
    bound = np.ones((len(codes), DIMENSION), np.int8)
    for place in range(3):
        points, at = np.unique(codes >> place * POINT & (1 << POINT) - 1, return_inverse=True)
        if len(points):
            bound *= np.roll(np.stack([letter_vector(p) for p in points.tolist()]), place, axis=1)[at]
    return bound.astype(np.float32)


def directions(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The vector of each text at length one, or zeros for a text without letters."""
    def group() -> Iterator[np.ndarray]:
        codes = np.unique(np.concatenate([found for found, _ in counted]))
        vectors = bind(codes)
        for found, times in counted:
            whole = times.astype(np.float32) @ vectors[np.searchsorted(codes, found)]
            yield whole / max(float(np.linalg.norm(whole)), 1e-12)

    counted, size = [], 0
    for text in texts:
        counted.append(triples(text or ""))
        size += len(text or "")
        if size > GROUP_CHARS:
            yield from group()
            counted, size = [], 0
    if counted:
        yield from group()


def learn_profiles(examples: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   per_language: int = 20_000, languages: int = 1000) -> dict[str, np.ndarray]:
    """The profile of each language, at length one, from texts of known language.

    Rows without text or language teach nothing. A language with more than ``per_language``
    rows is learned from about that many, chosen by a hash of the text. Of more than
    ``languages`` different values, the most frequent are learned.
    """
    known = examples.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share")) \
        .orderBy("share", "lang").limit(languages)
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    chosen = known.join(F.broadcast(counts), "lang").where(chance < F.col("share")).select("lang", "text")

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for lang, direction in zip(batch["lang"], directions(batch["text"])):
                sums[lang] = sums.get(lang, 0) + direction
            yield pd.DataFrame({"lang": list(sums), "total": [v.tolist() for v in sums.values()]})

    totals = chosen.mapInPandas(summed, "lang string, total array<double>") \
        .groupBy("lang").agg(Summarizer.sum(array_to_vector("total")).alias("total")).collect()
    profiles = {row.lang: row.total.toArray() for row in sorted(totals, key=lambda row: row.lang)}
    return {lang: total / np.linalg.norm(total) for lang, total in profiles.items() if total.any()}


def language(profiles: dict[str, np.ndarray], text: Column) -> Column:
    """A struct of ``lang``, the language whose profile lies nearest to the text (of equals, the
    first by name), and ``score``, the cosine between them, 0 at least. Without a letter, or
    without profiles, the language is ``und`` and the score 0."""
    names = [*profiles]
    matrix = np.array([profiles[name] for name in names], np.float32).reshape(len(names), DIMENSION)

    @F.pandas_udf("lang string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for direction in directions(texts):
                if names and direction.any():
                    scores = matrix @ direction
                    best = int(np.argmax(scores))
                    rows.append((names[best], min(max(float(scores[best]), 0.0), 1.0)))
                else:
                    rows.append((UNKNOWN, 0.0))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return nearest(text)


def document_languages(spark: SparkSession, data_dir: str, fold: int = 0, folds: int = 5) -> DataFrame:
    """The language of every document. Documents of one fold, by a checksum of their ids, are held
    out: they teach nothing, so that their ``lang`` can measure the predictions."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang").withColumn("held_out", held_out)
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return docs.withColumn("found", language(profiles, F.col("text"))).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

"""Token counts of texts, without building the tokens.

Most pre-tokens of ordinary text are vocabulary entries. For each entry it is
proved once, by merging its bytes, whether it encodes alone as exactly one token;
those pre-tokens then count as one by a lookup, and only the rest are merged.
The counts equal the tokenizer's own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope.llm.byte_pairs import CACHE_ENTRIES, Vocabulary, load_json, read_file, slices
from tillscope.llm.pre_tokens import byte_slices, newer_characters, symbol_table

#: Pre-tokens: contractions, words, numbers and signs with the space before them, white space.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class PieceCounts(dict):
    """Tokens per pre-token. Whole-token strings are entered ahead; others are merged when met."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.whole = whole_tokens(vocabulary)
        self.update(self.whole)

    def __missing__(self, piece: str) -> int:
        if len(self) > len(self.whole) + CACHE_ENTRIES:
            self.clear()
            self.update(self.whole)
        count = self[piece] = len(self.vocabulary.merge(piece.encode("utf-8")))
        return count


def whole_tokens(vocabulary: Vocabulary) -> dict[str, int]:
    """The vocabulary strings that are valid text, form one pre-token and merge back into one token."""
    found = {}
    for token in vocabulary.ids:
        try:
            text = token.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if len(vocabulary.merge(token)) == 1:
            found[text] = 1
    return found


@lru_cache(maxsize=1)
def _newer() -> frozenset[str]:
    return frozenset(newer_characters())


def _pieces(text: str) -> list[str]:
    """The pre-tokens of ``text``. Those with characters newer than the tokenizer
    library's Unicode version are found by its own table."""
    if text.isascii() or _newer().isdisjoint(text):
        return PRE_TOKENS.findall(text)
    blob, places, (last,) = byte_slices([text], symbol_table())
    return [blob[a:b].decode("utf-8") for a, b in zip(places[:last], places[1:last + 1])]


@lru_cache(maxsize=2)
def _piece_counts(raw: bytes) -> tuple[PieceCounts, regex.Pattern | None]:
    vocabulary = load_json(raw)
    special = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
    return PieceCounts(vocabulary), regex.compile(special) if special else None


def count_tokens(text: str | None, raw: bytes) -> int:
    """Tokens of one text under the vocabulary ``raw``; special strings in it count as their token."""
    if not text:
        return 0
    counts, special = _piece_counts(raw)
    parts = special.split(text) if special else [text]
    return len(parts) - 1 + sum(sum(map(counts.__getitem__, _pieces(part)))
                                for whole in parts for part in slices(whole))


def with_token_counts(docs: DataFrame, vocabulary_path: str, text_col: str = "text",
                      count_col: str = "n_tokens") -> DataFrame:
    """Add ``count_col`` (long): the tokens of ``text_col``, 0 for NULL or empty text.

    ``vocabulary_path`` is the JSON file of a byte-level BPE tokenizer, read on the
    driver. Every other column is kept; an existing ``count_col`` is replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(read_file(vocabulary_path))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        raw = shipped.value
        for texts in batches:
            yield pd.Series([count_tokens(text, raw) for text in texts], dtype="int64")

    return docs.withColumn(count_col, tokens(F.col(text_col)))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(docs, path)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

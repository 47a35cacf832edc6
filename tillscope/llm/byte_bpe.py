"""Byte-level BPE encoding of texts to token ids, and decoding back to their bytes.

Texts are cut into pre-tokens by array scans (``pre_tokens``). The bytes of each
pre-token are looked up in a cache of merged pieces, so only new pieces are merged.
An encoded text keeps where each piece ends among its ids; decoding uses those
offsets to look up whole pieces as well.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope.llm.byte_pairs import CACHE_ENTRIES, Vocabulary, load_ranks, read_file, slices
from tillscope.llm.pre_tokens import byte_slices, symbol_table

#: Texts are pre-tokenised together up to about this many characters.
GROUP_CHARS = 1 << 20
ENCODED = "ids binary, ends binary"


class PieceCodes(dict):
    """Pre-token bytes to their ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.merge = vocabulary.merge

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        code = self[piece] = np.array(self.merge(piece), "<u4").tobytes()
        return code


class PieceTexts(dict):
    """Packed ids of a pre-token to its bytes."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.tokens = {i: token for token, i in vocabulary.ids.items()}

    def __missing__(self, code: bytes) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        piece = self[code] = b"".join(map(self.tokens.__getitem__, np.frombuffer(code, "<u4").tolist()))
        return piece


@lru_cache(maxsize=2)
def _caches(raw: bytes) -> tuple[PieceCodes, PieceTexts]:
    return PieceCodes(load_ranks(raw)), PieceTexts(load_ranks(raw))


def _groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in groups of bounded length; a longer text comes alone."""
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _codes(texts: list[str], codes: PieceCodes, table: np.ndarray) -> Iterator[list[bytes]]:
    blob, places, lasts = byte_slices(texts, table)
    first = 0
    for last in lasts.tolist():
        cuts = places[first:last + 1]
        yield [codes[blob[a:b]] for a, b in zip(cuts, cuts[1:])]
        first = last + 1


def encode(texts: Iterable[str | None], raw: bytes, table: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """For each text its packed ids, and packed counts of ids up to the end of each pre-token."""
    codes, _ = _caches(raw)
    for group in _groups(texts):
        if len(group[0]) > GROUP_CHARS:  # one long text: part by part
            found = [[code for part in slices(group[0], GROUP_CHARS) for code in next(_codes([part], codes, table))]]
        else:
            found = _codes(group, codes, table)
        for pieces in found:
            ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))) // 4
            yield b"".join(pieces), ends.astype("<u4").tobytes()


def decode(ids: bytes, ends: bytes, raw: bytes) -> bytes:
    """The bytes that packed ``ids`` stand for."""
    _, pieces = _caches(raw)
    cuts = [0, *(np.frombuffer(ends, "<u4").astype(np.int64) * 4).tolist()]
    return b"".join([pieces[ids[a:b]] for a, b in zip(cuts, cuts[1:])])


def _shipped(spark: SparkSession, ranks_path: str):
    """The vocabulary and the table of code points, for every executor: under 2 MB together."""
    return spark.sparkContext.broadcast((read_file(ranks_path), symbol_table()))


def with_encoding(docs: DataFrame, ranks_path: str, text_col: str = "text", out_col: str = "encoded") -> DataFrame:
    """Add ``out_col``, a struct of two binaries: ``ids``, the token ids as little-endian
    unsigned 32-bit integers, and ``ends``, in the same form the number of ids up to the
    end of each pre-token. NULL and empty texts have no ids. ``ranks_path`` names a file
    of ``base64 rank`` lines. Other columns are kept; an existing ``out_col`` is replaced."""
    shipped = _shipped(docs.sparkSession, ranks_path)

    @F.pandas_udf(ENCODED)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for start in range(0, len(texts), 256):
                yield pd.DataFrame(encode(texts.iloc[start:start + 256], *shipped.value), columns=["ids", "ends"])

    return docs.withColumn(out_col, encoded(F.col(text_col)))


def with_decoding(encoded: DataFrame, ranks_path: str, encoded_col: str = "encoded",
                  out_col: str = "decoded") -> DataFrame:
    """Add ``out_col``, the UTF-8 bytes that the struct ``encoded_col`` of ``with_encoding`` stands for."""
    shipped = _shipped(encoded.sparkSession, ranks_path)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        raw = shipped.value[0]
        for rows in batches:
            for start in range(0, len(rows), 256):
                part = rows.iloc[start:start + 256]
                yield pd.Series([decode(i, e, raw) for i, e in zip(part["ids"], part["ends"])], dtype=object)

    return encoded.withColumn(out_col, decoded(F.struct(f"{encoded_col}.ids", f"{encoded_col}.ends")))


def with_round_trip(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``: each text is encoded, its
    ids decoded, and both are hashed where they are made, so that they need not travel."""
    shipped = _shipped(docs.sparkSession, ranks_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        raw, table = shipped.value
        for texts in batches:
            yield pd.DataFrame([(len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                 hashlib.sha256(decode(ids, ends, raw)).hexdigest())
                                for ids, ends in encode(texts, raw, table)],
                               columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn("_digests", digests(F.col(text_col))).select(
        *[c for c in docs.columns if c not in ("n_tokens", "ids_sha256", "decoded_sha256")], "_digests.*")


def document_encodings(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Tokens of every document, with digests of its ids and of the bytes they decode to."""
    path = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_round_trip(docs, path).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")

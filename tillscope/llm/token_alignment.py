"""Alignment of the tokens that two tokenizers cut the same text into.

Tokens of both sides are sorted by their first byte and the furthest end so far is kept.
Where a token starts at that furthest end, both sides have a boundary and a new group
begins; within a group, each token overlaps the latest token of the other side that has
not ended. Such links, counted over a whole corpus, tell which ids stand for each other,
for instance to carry embeddings or logits from one vocabulary to another.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tillscope.llm.byte_pairs import load_json, read_file
from tillscope.session import fresh_work_path

#: Texts are aligned together up to about this many characters.
GROUP_CHARS = 1 << 19
#: Texts whose links are looked up together, counted in different links of each text.
CHUNK_LINKS = 1 << 22
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Outside these long-settled characters, Unicode versions may class a character differently;
#: very long white space exceeds the faster library's stack.
UNUSUAL = re.compile("[^\x00-ɏ‐-⁄€]|\\s{2000}")
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary, chunk long"


class ByteTokens:
    """Ids of a byte-level BPE vocabulary without special tokens. Two libraries give the same
    ids; the faster one takes texts in common characters."""

    def __init__(self, raw: bytes):
        vocabulary = load_json(raw)
        self.lengths = np.zeros(max(vocabulary.ids.values()) + 1, np.int64)
        for token, i in vocabulary.ids.items():
            self.lengths[i] = len(token)
        self.tokenizer = Tokenizer.from_str(raw.decode("utf-8"))
        self.tokenizer.encode_special_tokens = True
        made = [merge % (1 << 24) for merge in vocabulary.pairs.values()]
        by_id = all(a < b for a, b in zip(made, made[1:]))  # then ids also rank the merges
        self.fast = tiktoken.Encoding("bytes", pat_str=PRE_TOKENS, mergeable_ranks=vocabulary.ids,
                                      special_tokens={}) if by_id else None

    def ids(self, text: str) -> np.ndarray:
        if self.fast and not UNUSUAL.search(text):
            return self.fast.encode_to_numpy(text, disallowed_special=())
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int64)


class PieceTokens:
    """Ids of a SentencePiece model, which itself puts a space before the text."""

    def __init__(self, raw: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=raw)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        pieces = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode("utf-8")
                  for i, name in enumerate(names)]
        self.lengths = np.array([len(piece) for piece in pieces])
        self.starts, self.bytes = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(pieces), np.uint8)

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]

    def spell(self, whole: bytes, ids: np.ndarray) -> bool:
        """Whether ``ids`` stand for exactly the bytes of ``whole``."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids) or ends[-1] != len(whole):
            return False
        letters = np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(len(whole))
        return self.bytes[letters].tobytes() == whole


class Links(NamedTuple):
    """Tokens of both sides in the order of their starts, with the group of each; ``left`` and
    ``right`` are positions in that order of each overlapping pair."""
    order: np.ndarray
    group: np.ndarray
    left: np.ndarray
    right: np.ndarray


def overlaps(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> Links:
    """Groups and overlapping pairs of two lists of intervals, each a pair of starts and ends.
    Within a list, intervals are in order, not empty and do not overlap."""
    starts, ends = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
    order = np.lexsort((starts,))  # keeps the first list first where both start together
    starts, ends, side = starts[order], ends[order], order >= len(a[0])
    reach = np.maximum.accumulate(ends)
    group = np.cumsum(starts >= np.concatenate([[np.iinfo(np.int64).min], reach[:-1]])) if len(order) else starts
    place = np.arange(len(order))
    latest = [np.maximum.accumulate(np.where(side == s, place, -1)) for s in (False, True)]
    other = np.where(side, latest[0], latest[1])
    linked = np.flatnonzero((other >= 0) & (ends[other] > starts))
    met = other[linked]
    return Links(order, group, np.where(side[linked], met, linked), np.where(side[linked], linked, met))


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, the lowest bytes of all first, so that small numbers compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel().astype(np.int64)


class Aligner:
    """Aligns texts by the two vocabularies, given as the bytes of their files."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes):
        self.a, self.b = ByteTokens(byte_vocabulary), PieceTokens(piece_model)
        self.size_b, self.span = len(self.b.lengths), max(len(self.a.lengths), len(self.b.lengths))
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(self.span)]

    def tokens(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text on both sides; none where a side does not keep the text's bytes."""
        none = np.zeros(0, np.int64)
        for text, b in zip(texts, self.b.ids(texts)):
            kept = text and self.b.spell(f" {text}".encode("utf-8"), b)  # the other side always keeps all bytes
            yield (self.a.ids(f" {text}"), b) if kept else (none, none)

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """For each text its tokens on both sides, groups, links, groups as text (``a1,a2|b1;a3|b2``),
        and its different links as ``a * size_b + b`` in order, with how often each occurs."""
        found = list(self.tokens(texts))
        sides = [np.concatenate([f[s] for f in found]) for s in (0, 1)]
        sizes = self.a.lengths[sides[0]], self.b.lengths[sides[1]]
        links = overlaps(*((np.cumsum(size) - size, np.cumsum(size)) for size in sizes))  # groups end with each text
        ids, side = np.concatenate(sides)[links.order], (links.order >= len(sides[0])).astype(np.int64)
        keys = ids[links.left] * self.size_b + ids[links.right]
        part = links.group * 2 + side
        listed = np.argsort(part, kind="stable")
        part, words = part[listed], ids[listed]
        mark = np.ones(len(part), np.int64) * 2
        mark[:-1] = np.where(part[1:] == part[:-1], 0, np.where(part[1:] // 2 == part[:-1] // 2, 1, 2))
        words = list(map(self.names.__getitem__, (words + mark * self.span).tolist()))
        later = np.maximum(links.left, links.right)  # in order: each link belongs to the text of its later token
        lasts = np.cumsum([len(a) + len(b) for a, b in found])
        first = 0
        for (a, b), last, low, high in zip(found, lasts.tolist(), np.searchsorted(later, [0, *lasts[:-1]]), np.searchsorted(later, lasts)):
            pairs, times = np.unique(keys[low:high], return_counts=True)
            groups = int(links.group[last - 1] - links.group[first]) + 1 if last > first else 0
            yield len(a), len(b), groups, int(high - low), "".join(words[first:last])[:-1], pairs, times
            first = last


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def _groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text or "") > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(text or "")
        size += len(text or "")
    if group:
        yield group


def with_alignment(docs: DataFrame, vocabulary_path: str, model_path: str, text_col: str = "text",
                   out_col: str = "aligned") -> DataFrame:
    """Add ``out_col``, how the tokens of ``text_col`` under a byte-level BPE vocabulary (A, a JSON
    file) and under a SentencePiece model (B) cover one another.

    A struct of ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``groups``, the ids in order as
    ``a1,a2|b1;a3|b2,b3``; ``pairs`` and ``times``, the packed different links and how often each
    occurs; and ``chunk``, a number that neighbouring texts share. A text that is NULL, empty or
    not kept byte by byte on both sides has no tokens. Other columns are kept; an existing
    ``out_col`` is replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast((read_file(vocabulary_path), read_file(model_path)))

    @F.pandas_udf(ALIGNED)
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner, seen = _aligner(*shipped.value), 0
        first = TaskContext.get().partitionId() << 32
        for texts in batches:
            rows = []
            for group in _groups(texts):
                for *counts, pairs, times in aligner.align(group):
                    rows.append((*counts, pack(np.diff(pairs, prepend=0)), pack(times), first + seen // CHUNK_LINKS))
                    seen += len(pairs)
            yield pd.DataFrame(rows, columns=[field.split(" ")[0] for field in ALIGNED.split(", ")])

    return docs.withColumn(out_col, aligned(F.col(text_col)))


def link_strengths(aligned: DataFrame, size_b: int) -> DataFrame:
    """(row, n_best, count_sum) of every text that has links. A pair of ids counts as often as it
    is linked in all of ``aligned``; ``count_sum`` adds that up over a text's links, and ``n_best``
    is how many of them join an id of B with the id of A it is linked to most often, ties included.

    ``aligned`` holds ``row`` (long, unique), ``chunk``, ``pairs`` and ``times``, from a written
    table, as it is read three times. Each chunk of texts looks up the counts of its own pairs, so
    neither texts nor the table of all pairs are ever in one place.
    """
    links = aligned.where(F.length("pairs") > 0).select("row", "chunk", "pairs", "times")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, rows in batch.groupby("chunk"):
                keys = np.concatenate([np.cumsum(unpack(p)) for p in rows["pairs"]])
                pairs, where = np.unique(keys, return_inverse=True)
                times = np.concatenate([unpack(t) for t in rows["times"]])
                yield pd.DataFrame({"chunk": chunk, "pair": pairs,
                                    "n": np.bincount(where, times, len(pairs)).astype(np.int64)})

    seen = links.select("chunk", "pairs", "times").mapInPandas(counted, "chunk long, pair long, n long")
    totals = seen.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair") % size_b)
    most = totals.groupBy("b").agg(F.max("n").alias("most"))
    totals = totals.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    wanted = seen.select("chunk", "pair").distinct().join(totals, "pair")

    def summed(texts: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("pair")
        pairs, n, best = (counts[c].to_numpy() for c in ("pair", "n", "best"))
        rows = []
        for row, packed, times in zip(texts["row"], texts["pairs"], texts["times"]):
            at, times = np.searchsorted(pairs, np.cumsum(unpack(packed))), unpack(times)
            rows.append((row, int(times[best[at]].sum()), int((n[at] * times).sum())))
        return pd.DataFrame(rows, columns=["row", "n_best", "count_sum"])

    return links.groupBy("chunk").cogroup(wanted.groupBy("chunk")) \
        .applyInPandas(summed, "row long, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies cover each document, and how usual its links are in all documents."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    model_path = os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    path = fresh_work_path(spark, "token_alignment")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    with_alignment(docs, os.path.join(folder, "byte_bpe_50k.json"), model_path) \
        .select("doc_id", "aligned.*").withColumn("row", F.monotonically_increasing_id()) \
        .select("doc_id", "row", "chunk", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times") \
        .write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    size_b = sentencepiece.SentencePieceProcessor(model_file=model_path).get_piece_size()
    strengths = link_strengths(aligned, size_b)
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return aligned.join(strengths, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")

"""Byte-pair vocabularies: loading them and merging the bytes of one pre-token.

A vocabulary is read on the driver and shipped as bytes, so executors need no
access to its file. Two formats are known: lines of ``base64 rank`` (any two
neighbours whose joined bytes have a rank may merge) and the JSON of a
byte-level BPE model (only the listed pairs merge).
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

#: Two token ids make one dictionary key, left * PAIR + right; a merge is likewise
#: its rank * PAIR + the id it makes, so that plain numbers compare by rank.
PAIR = 1 << 24
#: Stands for a pair that does not merge.
NONE = 1 << 62
#: Pre-tokens of more bytes are merged with a heap, in n log n steps.
SCAN_LIMIT = 48
#: A cache of merged pre-tokens is emptied at this many entries.
CACHE_ENTRIES = 600_000

_AFTER_WORD = re.compile(r"(?<=\S)\s")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in JSON vocabularies: bytes
    that print stand for themselves, the others follow from code point 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token bytes by id, and the id that each mergeable pair of ids becomes."""

    def __init__(self, ids: dict[bytes, int], pairs: dict[int, int], special: tuple[str, ...] = ()):
        self.ids = ids
        self.pairs = pairs
        self.special = special
        self.single = [ids[bytes([b])] for b in range(256)]

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one pre-token: the pair of lowest rank merges first, the
        leftmost of equals."""
        parts = [self.single[b] for b in piece]
        return self._merge_scan(parts) if len(parts) <= SCAN_LIMIT else self._merge_heap(parts)

    def _merge_scan(self, parts: list[int]) -> list[int]:
        find = self.pairs.get
        merges = [find(a * PAIR + b, NONE) for a, b in zip(parts, parts[1:])]
        while merges and (best := min(merges)) != NONE:
            i = merges.index(best)
            del merges[i], parts[i]
            made = parts[i] = best % PAIR
            if i:
                merges[i - 1] = find(parts[i - 1] * PAIR + made, NONE)
            if i < len(merges):
                merges[i] = find(made * PAIR + parts[i + 1], NONE)
        return parts

    def _merge_heap(self, parts: list[int]) -> list[int]:
        n, find = len(parts), self.pairs.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(found, i, parts[i], parts[i + 1]) for i in range(n - 1)
                if (found := find(parts[i] * PAIR + parts[i + 1]))]
        heapify(heap)
        while heap:
            merge, i, left, right = heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = merge % PAIR, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (found := find(parts[k] * PAIR + parts[after[k]])):
                    heappush(heap, (found, k, parts[k], parts[after[k]]))
        return [p for p in parts if p >= 0]


@lru_cache(maxsize=4)
def load_ranks(raw: bytes) -> Vocabulary:
    """From lines of ``base64 rank``."""
    ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, raw.splitlines()) if token}
    pairs = {}
    for token, rank in ids.items():
        for cut in range(1, len(token)):
            left, right = ids.get(token[:cut]), ids.get(token[cut:])
            if left is not None and right is not None:
                pairs[left * PAIR + right] = rank * PAIR + rank
    return Vocabulary(ids, pairs)


@lru_cache(maxsize=4)
def load_json(raw: bytes) -> Vocabulary:
    """From the JSON of a byte-level BPE tokenizer whose added tokens are plain strings."""
    model, letters = json.loads(raw), byte_letters()
    added = [t for t in model["added_tokens"] if t["content"]]
    if model["normalizer"] or model["pre_tokenizer"].get("add_prefix_space") \
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError("only byte-level vocabularies without normaliser or stripping tokens are supported")
    names = {name: i for name, i in model["model"]["vocab"].items()
             if all(c in letters for c in name) and name not in {t["content"] for t in added}}
    pairs = {}
    for rank, merge in enumerate(model["model"]["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        pairs[names[left] * PAIR + names[right]] = rank * PAIR + names[left + right]
    return Vocabulary({bytes(letters[c] for c in name): i for name, i in names.items()}, pairs,
                      tuple(t["content"] for t in added))


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def slices(text: str, size: int = 1 << 20) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only before white space that
    follows a word, where every pre-token ends; one unbroken word stays whole."""
    start = 0
    while len(text) - start > size and (cut := _AFTER_WORD.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text

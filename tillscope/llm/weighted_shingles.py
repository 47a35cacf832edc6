"""Texts as weighted sets of word shingles, and consistent samples of such sets.

A shingle is five consecutive words (letters and digits, case ignored); a shorter
text is one shingle. Its weight is how often the text has it, times the mean inverse
document frequency of its words. Words are known by 64-bit hashes, computed for many
texts at once from prefix sums over their characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from tillscope.llm.byte_pairs import slices

WORDS = 5
#: Document frequencies are counted for this many groups of words, by hash.
FREQUENCY_GROUPS = 1 << 16
#: Texts are hashed together up to about this many characters.
GROUP_CHARS = 1 << 19
#: Random triples that samples draw from; one sample of one shingle takes one of them.
DRAWS = 1 << 16
#: So many items are laid out in one table when what sets share is summed.
COLUMNS = 2048

_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    tables = []
    for base in (_BASE, inverse):
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        tables.append(np.cumprod(factors))
    return tuple(tables)


def _hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in turn, and how many come before each text's end."""
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = _word_characters()[points]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate([[0], edges])
    begins, ends = edges[::2], edges[1::2]
    size = max(2 * GROUP_CHARS, 1 << len(points).bit_length())
    up, down = _powers(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * up[:len(points)])])
    words = mix((sums[ends] - sums[begins]) * down[begins])
    return words, np.searchsorted(begins, np.cumsum([len(t) + 1 for t in texts]))


def word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The hashes of the words of each text, in order."""
    group, size = [], 0
    for text in texts:
        lowered = (text or "").lower()
        if group and size + len(lowered) > GROUP_CHARS:
            yield from _split(group)
            group, size = [], 0
        if len(lowered) > GROUP_CHARS:
            yield np.concatenate([_hashes([part])[0] for part in slices(lowered, GROUP_CHARS)])
        else:
            group.append(lowered)
            size += len(lowered)
    yield from _split(group)


def _split(texts: list[str]) -> Iterator[np.ndarray]:
    if texts:
        words, ends = _hashes(texts)
        yield from np.split(words, ends[:-1])


def frequency_group(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(48)).astype(np.int64)


def _counted(words: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of a text, ascending, the weight of one of each, and how often they occur."""
    if not len(words):
        return words, np.zeros(0, np.float32), np.zeros(0, np.int64)
    span = min(WORDS, len(words))
    n = len(words) - span + 1
    shingles, rare = np.zeros(n, np.uint64), np.zeros(n, np.float32)
    each = rarity[frequency_group(words)]
    for i in range(span):
        shingles = shingles * np.uint64(0xFF51AFD7ED558CCD) + words[i:i + n]
        rare = rare + each[i:i + n]
    distinct, first, counts = np.unique(mix(shingles), return_index=True, return_counts=True)
    return distinct, rare[first] / np.float32(span), counts


def weights(words: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, ascending, and their weights. ``rarity`` has the
    inverse document frequency of each group of words."""
    distinct, one, counts = _counted(words, rarity)
    return distinct, counts.astype(np.float32) * one


def numbered(words: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of a text, equal ones told apart by a number, and the weight of each. What
    two texts share of these weighs as much as the smaller weights of ``weights`` together."""
    distinct, one, counts = _counted(words, rarity)
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(distinct, counts) + turn.astype(np.uint64) * np.uint64(_BASE)), np.repeat(one, counts)


def shared_weight(owner: np.ndarray, item: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """For each two of ``n`` owners, the weight of the items that both have. An owner has an
    item once, and an item weighs the same everywhere."""
    _, column, counts = np.unique(item, return_inverse=True, return_counts=True)
    common = counts > 1  # what only one owner has is shared with nobody
    kept = np.flatnonzero(common[column])
    column = (np.cumsum(common) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column, weight = owner[kept][order], column[order], weight[kept][order]
    out = np.zeros((n, n))
    for start in range(0, int(common.sum()), COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        table = np.zeros((n, column[b - 1] - start + 1))
        table[owner[a:b], column[a:b] - start] = 1
        value = np.zeros(table.shape[1])
        value[column[a:b] - start] = weight[a:b]
        out += (table * value) @ table.T
    return out


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: the sum of smaller weights by the sum of larger ones."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = float(np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64))
    total = float(a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64)) - common
    return common / total if total > 0 else 0.0


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grid's step r, its shift beta, and where a shingle's race begins: log c + r beta - r,
    for random r and c of Gamma(2, 1) and uniform beta."""
    random = np.random.Generator(np.random.PCG64(20))
    r, log_c, beta = random.gamma(2, 1, DRAWS), np.log(random.gamma(2, 1, DRAWS)), random.random(DRAWS)
    return tuple(x.astype(np.float32) for x in (r, beta, log_c + r * beta - r))


def samples(shingles: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """``n`` consistent weighted samples: two sets agree on each with a probability that
    equals their weighted Jaccard similarity.

    For every shingle, its weight is rounded down on a random logarithmic grid; the
    shingle whose grid cell comes first under an exponential race is the sample,
    together with the cell.
    """
    grids, shifts, begins = _draws()
    seeds = mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    best = np.full(n, np.inf, np.float32)
    out = np.zeros(n, np.uint64)
    columns = np.arange(n)
    for start in range(0, len(shingles), 512):
        part = shingles[start:start + 512]
        draw = ((part[:, None] * seeds) >> np.uint64(48)).astype(np.int64)
        grid = grids[draw]
        cell = np.log(weight[start:start + 512])[:, None] / grid
        cell += shifts[draw]
        np.floor(cell, out=cell)
        grid *= cell
        race = begins[draw] - grid
        first = race.argmin(axis=0)
        value = race[first, columns]
        sample = mix(part[first] + cell[first, columns].astype(np.int64).astype(np.uint64) * np.uint64(_BASE))
        out = np.where(value < best, sample, out)
        best = np.minimum(value, best)
    return out


def band_keys(sampled: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of consecutive samples, different between bands."""
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in sampled.reshape(bands, -1).T:
        key = mix(key * np.uint64(_BASE) + column)
    return key.view(np.int64)

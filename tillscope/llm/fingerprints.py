"""Fingerprints of texts by order MinHash: alike if much of a text is kept, in its order.

A text's k-mers are pairs of neighbouring words, numbered by occurrence, so that repeats
count. In scripts without spaces between words, each character counts as a word. A hash deals them into buckets. From each bucket the two of smallest hash are taken
and hashed together in the order in which they stand in the text. Unlike plain MinHash,
which only sees which k-mers two texts share, such entries also change when text moves.

Everything is a column expression on arrays inside one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

#: A k-mer's hash and its position share one 64-bit number; the position has these low bits.
PLACE_BITS = 26
PLACE = (1 << PLACE_BITS) - 1
BUCKET_BITS = 6
#: An entry is 32 bits: the bucket above, the hash of its k-mers below.
ENTRY_BITS = 32 - BUCKET_BITS
#: Characters of scripts that put no spaces between words.
_UNSPACED = r"[\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}]"
#: What stands between two words.
_BREAK = rf"\s+|(?={_UNSPACED})|(?<={_UNSPACED})"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it per element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(~PLACE).bitwiseOR(place)


def _equal_above(a: Column, b: Column, bits: int) -> Column:
    """Whether two numbers agree but for their low ``bits``; NULL if one is missing."""
    return F.shiftrightunsigned(a.bitwiseXOR(b), bits) == 0


def _numbered(ordered: Column, item: Column, i: Column) -> Column:
    """A k-mer of a sorted array under a hash that also holds how many equal ones come before.

    Equal ones are neighbours, so the one ``d`` places back is equal exactly if there are at
    least ``d``. The first of its kind keeps its hash.
    """
    back = lambda d: _equal_above(item, F.get(ordered, i - d), PLACE_BITS)
    halving = F.array(*[F.lit(1 << b) for b in range(PLACE_BITS - 1, -1, -1)])
    count = F.aggregate(halving, F.lit(0), lambda n, step: F.when(back(n + step), n + step).otherwise(n))
    return F.when(back(1), _packed(F.xxhash64(F.shiftright(item, PLACE_BITS), count), item.bitwiseAND(PLACE))).otherwise(item)


def _smallest_two(items: Column) -> Column:
    """The two smallest k-mers of each bucket, from a sorted array."""
    full = lambda item, i: F.coalesce(_equal_above(item, F.get(items, i - 2), 64 - BUCKET_BITS), F.lit(False))
    return F.filter(items, lambda item, i: ~full(item, i))


def _entry(items: Column, one: Column, i: Column) -> Column:
    """What the k-mer at ``i``, the smallest of its bucket, and the next of that bucket make;
    NULL at the second one of a bucket."""
    key = lambda item: F.shiftright(item, PLACE_BITS)
    same = lambda other: F.coalesce(_equal_above(one, other, 64 - BUCKET_BITS), F.lit(False))
    two = F.when(same(F.get(items, i + 1)), F.get(items, i + 1))
    earlier = F.coalesce(one.bitwiseAND(PLACE) <= two.bitwiseAND(PLACE), F.lit(True))
    joined = F.when(earlier, F.xxhash64(key(one), key(two))).otherwise(F.xxhash64(key(two), key(one)))
    bits = F.shiftleft(F.shiftrightunsigned(one, 64 - BUCKET_BITS), ENTRY_BITS).bitwiseOR(joined.bitwiseAND((1 << ENTRY_BITS) - 1))
    return F.when(~same(F.get(items, i - 1)), F.shiftright(F.shiftleft(bits, 32), 32).cast("int"))


def fingerprint(text: Column) -> Column:
    """The entries of a text's fingerprint as an array of integers, at most one per bucket.

    Equal texts have equal fingerprints. NULL and empty texts have no entries. The last word
    also forms a k-mer with the text's end; white space alone counts as one word.
    """
    words = F.filter(F.when(text.rlike(_UNSPACED), F.split(text, _BREAK)).otherwise(F.split(text, r"\s+")), lambda w: w != "")
    hashes = _let(words, lambda w: F.transform(F.when(F.size(w) > 0, w).otherwise(F.array(F.lit(" "))), lambda x: F.xxhash64(x)))
    pairs = _let(hashes, lambda h: F.transform(h, lambda x, i: _packed(F.xxhash64(x, F.get(h, i + 1)), i)))
    numbered = _let(F.sort_array(pairs), lambda s: F.transform(s, lambda item, i: _numbered(s, item, i)))
    kept = _let(F.sort_array(numbered), _smallest_two)
    entries = _let(kept, lambda k: F.array_compact(F.transform(k, lambda item, i: _entry(k, item, i))))
    return F.when(F.length(text) > 0, entries).otherwise(F.array().cast("array<int>"))


def fingerprint_text(entries: Column) -> Column:
    """A fingerprint as a string: eight hexadecimal digits per entry."""
    return F.array_join(F.transform(entries, lambda e: F.lpad(F.hex(e.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of text that two fingerprints' texts have in common, in the same
    order, from 0 to 1. Two texts without entries are alike.

    An entry agrees when both its k-mers are shared, so the share of common k-mers among all
    is the root of the agreement, and 2 J / (1 + J) turns it into a share of one text.
    """
    buckets = lambda entries: F.transform(entries, lambda e: F.shiftrightunsigned(e, ENTRY_BITS))
    either = F.size(F.array_union(buckets(a), buckets(b)))
    common = F.sqrt(F.size(F.array_intersect(a, b)) / either)
    return F.when(either > 0, 2 * common / (1 + common)).otherwise(F.lit(1.0))

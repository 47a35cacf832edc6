"""Vectorised pre-tokenisation of byte-level BPE texts.

Pre-tokens are what the split pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`` matches. No regular expression runs over the
text. Code points become symbols by a table; each symbol is a function from the
state before it to the state after it; such functions compose associatively, so
prefix scans over arrays give the state at every character, and with it the places
where a pre-token begins.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

# Symbols. A space or other white space counts as BETWEEN when white space or the
# text's end follows it; an apostrophe as SHORT or LONG when it opens a contraction
# with one or two letters; END separates texts.
LETTER, NUMBER, SIGN, SPACE, BLANK, BETWEEN, SHORT, LONG, END = range(9)
# States: what the pre-token so far consists of. OPEN: a space that takes the next
# run along; ONE, TWO: letters that a contraction still takes.
FRESH, LETTERS, NUMBERS, SIGNS, OPEN, WHITE, ONE, TWO = range(8)
#: Characters whose functions are composed one after the other, side by side for all blocks.
BLOCK = 32


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a pre-token begins at it."""
    if state == TWO and symbol == LETTER:
        return ONE, False
    if state == ONE and symbol == LETTER:
        return FRESH, False
    run = {LETTER: LETTERS, NUMBER: NUMBERS, SIGN: SIGNS}.get(symbol)
    if run:
        return run, state not in (run, OPEN)
    if symbol in (SHORT, LONG):
        return (SIGNS, False) if state in (SIGNS, OPEN) else (ONE if symbol == SHORT else TWO, True)
    if symbol == BETWEEN:
        return WHITE, state != WHITE
    return {SPACE: OPEN, BLANK: FRESH, END: FRESH}[symbol], True


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Next states and starts by (state, symbol); functions by symbol; products of
    functions; the value of each function at FRESH."""
    steps = [[_step(s, x) for x in range(9)] for s in range(8)]
    functions = [tuple(range(8))]
    for x in range(9):
        functions.append(tuple(steps[s][x][0] for s in range(8)))
    functions = list(dict.fromkeys(functions))
    of_symbol = [functions.index(tuple(steps[s][x][0] for s in range(8))) for x in range(9)]
    for f in functions:  # grows until every product is in it
        for g in functions[:10]:
            if (product := tuple(g[s] for s in f)) not in functions:
                functions.append(product)
    if len(functions) > 256:
        raise AssertionError("functions no longer fit one byte")
    place = {f: i for i, f in enumerate(functions)}
    products = np.zeros((256, 256), np.uint8)
    for f, i in place.items():
        for g, j in place.items():
            products[i, j] = place[tuple(g[s] for s in f)]
    pad = lambda k: np.array([[steps[s][x][k] if x < 9 else 0 for x in range(16)] for s in range(8)], np.uint8).ravel()
    return (pad(0), pad(1), np.array(of_symbol, np.uint8), products.ravel(),
            np.array([f[FRESH] for f in functions], np.uint8))


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """The symbol of each code point. Letters and numbers are those of the Unicode
    version that the installed tokenizer library splits by."""
    library = ByteLevel(add_prefix_space=False, use_regex=True)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    table = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    for symbol, known, pattern in ((LETTER, "a", r"\p{L}"), (NUMBER, "1", r"\p{N}")):
        table[[ord(c) for c in regex.findall(pattern, everything)
               if len(library.pre_tokenize_str(known + c)) == 1]] = symbol
    table[[ord(c) for c in regex.findall(r"\s", everything)]] = BLANK
    table[ord(" ")] = SPACE
    return table


def newer_characters() -> str:
    """Letters and numbers that the ``regex`` module knows and the tokenizer library does not."""
    table = symbol_table()
    everything = "".join(map(chr, np.flatnonzero(table == SIGN)))
    return "".join(regex.findall(r"[\p{L}\p{N}]", "".join(c for c in everything if not "\ud800" <= c <= "\udfff")))


def _symbols(points: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    symbols = table[points]
    symbols[ends] = END
    white = np.flatnonzero((symbols == SPACE) | (symbols == BLANK))
    symbols[white[np.isin(symbols[white + 1], (SPACE, BLANK, END))]] = BETWEEN
    marks = np.flatnonzero(points[:-2] == ord("'"))
    first, second = points[marks + 1], points[marks + 2]
    letter = lambda array, letters: np.isin(array, [ord(c) for c in letters])
    open_one = letter(first, "stmd")
    open_two = (letter(first, "rv") & (second == ord("e"))) | ((first == ord("l")) & (second == ord("l")))
    symbols[marks[open_one & (symbols[marks] != END)]] = SHORT
    symbols[marks[open_two & (symbols[marks] != END) & (symbols[marks + 1] != END)]] = LONG
    return symbols


def starts(points: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in ``points`` (code points of texts, each followed by one
    separator at the positions ``ends``); the separators count as pre-tokens too."""
    after, begins, of_symbol, products, at_fresh = _tables()
    symbols = _symbols(points, ends, table)
    n = len(symbols)
    columns = np.full(-(-n // BLOCK) * BLOCK, END, np.uint8)
    columns[:n] = symbols
    columns = np.ascontiguousarray(columns.reshape(-1, BLOCK).T)
    functions = of_symbol[columns]
    total = functions[0]
    for column in functions[1:]:
        total = products[total.astype(np.uint16) * 256 + column]
    distance = 1
    while distance < len(total):
        total[distance:] = products[total[:-distance].astype(np.uint16) * 256 + total[distance:]]
        distance *= 2
    state = np.concatenate([[FRESH], at_fresh[total[:-1]]]).astype(np.uint8)
    flags = np.empty(columns.shape, np.uint8)
    for i, column in enumerate(columns):
        key = state * 16 + column
        flags[i] = begins[key]
        state = after[key]
    return np.flatnonzero(flags.T.ravel()[:n])


def byte_slices(texts: list[str], table: np.ndarray) -> tuple[bytes, list[int], np.ndarray]:
    """All texts as UTF-8, each followed by one separator byte; where each pre-token
    and separator begins in those bytes; and the number of begins before each text's separator."""
    joined = "\0".join(texts) + "\0\0"  # the last one lets every character look ahead
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    begins = starts(points, np.append(ends, len(points) - 1), table)
    blob = joined.encode("utf-8")
    if len(blob) == len(points):
        places = begins
    else:
        sizes = 1 + (points >= 0x80).astype(np.uint8) + (points >= 0x800) + (points >= 0x10000)
        places = (np.cumsum(sizes, dtype=np.int64) - sizes)[begins]
    return blob, places.tolist(), np.searchsorted(begins, ends)

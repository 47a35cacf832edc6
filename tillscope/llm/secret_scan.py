"""Secrets in texts: credentials found by fixed rules, and more found by a tagger.

Rules find assigned passwords and tokens, access keys and long hexadecimal strings.
A linear-chain conditional random field adds spans of other strings that look like
secrets where they stand. It tags tokens as outside, begin or inside of a secret from
their shape, the words and signs around them and the kind of file, and is decoded by
the Viterbi algorithm. Its training tags are the rules' own findings in a sample of the
documents, with half of the words around them hidden so that shape counts as well.

Tokens are looked at if they have a digit or mixed case, are long, or stand after an
assignment sign, a quote or a word that hints at secrets. Nothing tells the other ones from
plain words: they are outside, and the runs between them are decoded one by one.
"""

from __future__ import annotations

import json
import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Kinds of spans, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "tagged")
SPANS = "array<struct<kind: string, start: int, end: int>>"
#: The tagger is fitted on about this many documents, and at most this many distinct runs of tokens in them.
SAMPLE_DOCUMENTS, SAMPLE_RUNS = 20_000, 20_000

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
_AFTER = re.compile(r"[A-Za-z0-9+/_.=-]*")
_TOKEN_SIGNS = frozenset(string.ascii_letters + string.digits + "+/_.=-")
_WORD = re.compile(r"[A-Za-z]+")
#: Words near which strings are often secrets.
HINTS = frozenset("password passwd pwd secret token key apikey auth bearer credential credentials private access".split())
#: Where a token may be a secret: at the last character of a match, or after a hint.
_TELLING = re.compile(rf"""[0-9]+|[a-z][A-Z]|[=:]\x20*["']?[A-Za-z]|(?<![A-Za-z])["'][A-Za-z]|[A-Za-z]{{20}}"""
                      rf"""|(?<![A-Za-z])(?P<hint>(?i:{'|'.join(sorted(HINTS))}))(?![A-Za-z])""")
_TOKEN = re.compile(r"[+/_.=-]*[A-Za-z0-9]")
#: The tagger learns from a longer run of tokens in pieces of so many.
RUN_TOKENS = 16
#: Characters looked at before and after a token.
NEAR = 32
OUTSIDE, BEGIN, INSIDE = range(3)


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the rules find, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _overlaps(found: list[tuple[int, int, int]]) -> Callable[[int, int], bool]:
    """Whether a stretch of text from start to end touches any of the spans, which are in order."""
    starts, reach = [start for start, _, _ in found], list(accumulate((end for _, _, end in found), max))
    return lambda start, end: (before := bisect_left(starts, end)) > 0 and reach[before - 1] > start


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Tokens that may be secrets, in order. However long a token is, it is read a fixed number of times."""
    end = looked = sign = 0
    for telling in _TELLING.finditer(text):
        if telling["hint"]:  # the next two tokens, as in "password is ..."
            after = max(end, looked)
            if telling.end() >= after:
                after = _AFTER.match(text, telling.end()).end()
            if after != looked:
                looked, sign = after, text.rfind("=", telling.end(), after)
            if sign >= telling.end():
                continue  # a name and its value in one token, found at the sign
            for _ in range(2):
                if token := _TOKEN.search(text, after, after + NEAR):
                    after = end = _AFTER.match(text, token.end()).end()
                    yield token.start(), end
        elif (at := telling.end() - 1) >= end:
            start = at
            while start > end and text[start - 1] in _TOKEN_SIGNS:
                start -= 1
            end = _AFTER.match(text, at).end()
            yield start, end


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring candidates, with no word between them."""
    run, end = [], 0
    for start, stop in _candidates(text):
        if run and (start - end > NEAR or _WORD.search(text, end, start)):
            yield run
            run = []
        end = stop
        run.append((start, end))
    if run:
        yield run


def _features(text: str, start: int, end: int, file_kind: str, hide_words: bool = False) -> list[str]:
    token, before, after = text[start:end], text[max(0, start - NEAR):start], text[end:end + NEAR]
    size, digits = len(token), sum(c.isdigit() for c in token)
    case = ("a" if any(c.islower() for c in token) else "") + ("A" if any(c.isupper() for c in token) else "")
    marks = "".join(sorted(set(token) & set("+/_.=-")))
    shape = [f"size {min(size // 4, 10)}", f"digits {4 * digits // size}", f"case {case or '-'}", f"marks {marks or '-'}",
             f"case, size {case or '-'} {min(size // 8, 4)}", f"variety {min(len(set(token)) // 4, 5)}",
             f"hex {all(c in '0123456789abcdef' for c in token)}"]
    if hide_words:
        return ["any", *shape]
    name = token.rstrip("=").rpartition("=")[0]  # of an assignment without spaces
    words = [w.lower() for w in _WORD.findall(f"{before} {name}" if name else before)[-2:]]
    return ["any", *shape, f"file {file_kind}", f"hint {any(w in HINTS for w in words)}",
            f"sign {next((c for c in reversed(before.rstrip(' ')) if not c.isalnum()), '-') if before[-1:] in ' =:' else '-'}",
            f"quoted {before[-1:] in ('\"', chr(39)) and after[:1] == before[-1:]}",
            f"next {next((w.lower() for w in _WORD.findall(after)[:1] if w.lower() in HINTS), '-')}"]


def _file_kind(text: str) -> str:
    """Prose, settings or code, by the signs that its lines have on average."""
    lines = text.count("\n") + 1
    return "code" if text.count(";") + text.count("{") > lines / 4 else \
        "settings" if text.count("=") + text.count(":") > lines / 2 else "prose"


def _examples(text: str) -> Iterator[str]:
    """Runs of tokens with the rules' tags as JSON, once whole and once without the words around them."""
    in_rule, kind = _overlaps(rule_spans(text)), _file_kind(text)
    for run in (run[i:i + RUN_TOKENS] for run in _runs(text) for i in range(0, len(run), RUN_TOKENS)):
        tags = []
        for start, end in run:
            tags.append(OUTSIDE if not in_rule(start, end) else INSIDE if tags and tags[-1] != OUTSIDE else BEGIN)
        for hide in (False, True):
            yield json.dumps([[tag, _features(text, *token, kind, hide)] for tag, token in zip(tags, run)])


class Tagger:
    """Weights of features by tag, and of a tag after another."""

    def __init__(self, weights: dict[str, list[float]], steps: list[list[float]]):
        self.weights = weights
        self.steps = steps

    def tags(self, run: list[list[str]]) -> list[int]:
        """The likeliest tags of a run that stands between outside tokens."""
        best, back = [0.0, -np.inf, -np.inf], []
        for features in run:
            scores = [sum(self.weights[f][tag] for f in features if f in self.weights) for tag in range(3)]
            came = [max(range(3), key=lambda p: best[p] + self.steps[p][tag]) for tag in range(3)]
            best = [best[came[tag]] + self.steps[came[tag]][tag] + scores[tag] for tag in range(3)]
            back.append(came)
        tag = max(range(3), key=lambda p: best[p] + self.steps[p][OUTSIDE])
        out = []
        for came in reversed(back):
            out.append(tag)
            tag = came[tag]
        return out[::-1]


def fit_tagger(runs: list[tuple[str, int]], rounds: int = 150) -> Tagger | None:
    """The field of largest likelihood over runs of (JSON, how often it occurs), by gradient
    steps with the forward-backward algorithm; None if no run has a secret."""
    parsed = [(json.loads(run), n) for run, n in runs]
    if not any(tag for run, _ in parsed for tag, _ in run):
        return None
    names = {f: i for i, f in enumerate(sorted({f for run, _ in parsed for _, fs in run for f in fs}))}
    length = max(len(run) for run, _ in parsed)
    table = np.zeros((len(parsed), length, len(names)), np.float32)
    gold = np.full((len(parsed), length), OUTSIDE)
    real = np.zeros((len(parsed), length, 1), np.float32)
    for i, (run, _) in enumerate(parsed):
        for j, (tag, features) in enumerate(run):
            table[i, j, [names[f] for f in features]] = 1
            gold[i, j], real[i, j] = tag, 1
    share = np.sqrt([n for _, n in parsed])  # frequent runs count for more, but do not drown the others
    share = (share / share.sum()).astype(np.float32)
    barred = np.array([[0, 0, -1e4], [0, 0, 0], [0, 0, 0]], np.float32)  # inside never follows outside
    padding = (1 - real) * np.array([0, -1e4, -1e4], np.float32)
    hot = np.eye(3, dtype=np.float32)[gold]
    around = np.concatenate([np.tile(hot[:1, :1] * 0 + np.eye(3)[OUTSIDE], (len(parsed), 1, 1)), hot], axis=1)
    seen = np.einsum("nla,nlb,n->ab", around[:, :-1], around[:, 1:], share)
    weights, steps = np.zeros((len(names), 3), np.float32), np.zeros((3, 3), np.float32)
    momentum = [np.zeros_like(weights), np.zeros_like(steps)]
    flat = table.reshape(-1, len(names))
    total = lambda x, axis: (top := x.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(np.exp(x - top).sum(axis=axis))
    for _ in range(rounds):
        scores = (flat @ weights).reshape(len(parsed), length, 3) + padding
        move = steps + barred
        ahead = [np.tile(np.array([0, -1e4, -1e4]), (len(parsed), 1))]
        for j in range(length):
            ahead.append(total(ahead[-1][:, :, None] + move, 1) + scores[:, j])
        behind = [np.zeros((len(parsed), 3))]
        for j in range(length - 1, -1, -1):
            behind.insert(0, total(move + (scores[:, j] + behind[0])[:, None, :], 2))
        whole = total(ahead[-1], 1)
        expected = np.zeros((3, 3))
        surplus = np.empty_like(scores)
        for j in range(length):
            pair = np.exp(ahead[j][:, :, None] + move + (scores[:, j] + behind[j + 1])[:, None, :] - whole[:, None, None])
            expected += np.einsum("nab,n->ab", pair, share)
            surplus[:, j] = hot[:, j] - pair.sum(axis=1)
        slope = [flat.T @ (surplus * real * share[:, None, None]).reshape(-1, 3) - 1e-4 * weights,
                 seen - expected - 1e-4 * steps]
        for k, value in enumerate((weights, steps)):
            momentum[k] = 0.9 * momentum[k] + slope[k]
            value += (0.5 * momentum[k]).astype(np.float32)
    return Tagger({f: weights[i].tolist() for f, i in names.items()}, (steps + barred).tolist())


def spans(text: str | None, tagger: Tagger | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text: all that the rules find, and what the
    tagger adds elsewhere. Positions count code points; ends are exclusive."""
    if not text:
        return []
    found = rule_spans(text)
    if tagger:
        kind, added = None, []
        for run in _runs(text):
            kind = kind or _file_kind(text)
            for (start, end), tag in zip(run, tagger.tags([_features(text, *token, kind) for token in run])):
                if tag == BEGIN:
                    added.append([start, end])
                elif tag == INSIDE:
                    added[-1][1] = end
        in_rule = _overlaps(found)
        found = sorted(found + [(s, 3, e) for s, e in added if not in_rule(s, e)])
    return [(KINDS[kind], start, end) for start, kind, end in found]


def fitted_tagger(docs: DataFrame, text_col: str = "text") -> Tagger | None:
    """A tagger for these documents, fitted on a sample of bounded size."""
    texts = docs.select(F.col(text_col).alias("text"))
    every = -(-max(1, docs.count()) // SAMPLE_DOCUMENTS)
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if not kind.startswith("map")]), F.lit(every))
    sample = docs.where(spread == 0).select(F.col(text_col).alias("text")) if every > 1 else texts

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"run": [run for text in batch["text"] if text for run in _examples(text)]}, dtype=object)

    runs = sample.mapInPandas(examples, "run string").groupBy("run").agg(F.count("*").alias("n")) \
        .orderBy(F.xxhash64("run"), "run").limit(SAMPLE_RUNS)
    return fit_tagger([(row.run, row.n) for row in runs.collect()])


def with_secret_spans(docs: DataFrame, text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """Add ``out_col``: the secrets of ``text_col`` as an array of (kind, start, end), by start.
    NULL and empty texts have none. Other columns are kept; an existing ``out_col`` is replaced."""
    tagger = fitted_tagger(docs, text_col)

    @F.pandas_udf(SPANS)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in spans(text, tagger)]
                             for text in texts], dtype=object)

    return docs.withColumn(out_col, scanned(F.col(text_col)))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; all rows and columns stay."""
    tagger = fitted_tagger(docs, text_col)

    @F.pandas_udf("string")
    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text in texts:
                parts, end = [], 0
                for _, start, stop in spans(text, tagger):
                    if start >= end:
                        parts += [text[end:start], mark]
                    end = max(end, stop)
                out.append("".join([*parts, text[end:]]) if parts else text)
            yield pd.Series(out, dtype=object)

    return docs.withColumn(text_col, redacted(F.col(text_col)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts by rule, a digest of the rules' spans, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_secret_spans(docs)
    by_rule = F.filter("secrets", lambda s: s.kind != "tagged")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda array: F.array_join(F.transform(array, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))

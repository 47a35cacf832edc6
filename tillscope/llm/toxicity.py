"""Toxicity scores by weak supervision.

Many voters, each for one word or beginning of words that toxic texts use far more
often than others, say whether a text is toxic. So do a few voters for patterns:
how dense and how varied such words are. A generative label model learns how far each
voter is right and how far voters only repeat one another, and gives every sampled text
a probability. A linear classifier trained on these probabilities scores any text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillscope.llm.byte_pairs import CACHE_ENTRIES, slices
from tillscope.llm.weighted_shingles import FREQUENCY_GROUPS, mix, weights, word_hashes
from tillscope.session import checkpoint_root

#: At most this many labelled texts are used to find voters and to fit the models.
SAMPLE_TEXTS = 20_000
#: At most this many words or beginnings become voters, found among the hundred times as many that most
#: toxic texts of the sample have.
VOTERS = 400
BEGINNINGS = (4, 5, 6, 7)
#: Evidence that a voter needs, in natural logarithms, against chance among millions of candidates.
LEAST_EVIDENCE = 12.0
#: A voter's word must be this many times as frequent in toxic texts.
LEAST_RATIO = 6.0
THRESHOLD = 0.3
_WORDS = re.compile(r"\w+")


def _candidates(word: str) -> list[str]:
    """The word itself, marked by a final blank, and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def _word_counts(text: str | None) -> Counter:
    counts: Counter = Counter()
    for part in slices(text or ""):
        counts.update(_WORDS.findall(part.lower()))
    return counts


def _candidate_counts(texts: DataFrame, known: frozenset[str] | None) -> DataFrame:
    """(candidate, texts, words): how many of ``texts`` have it, and how often in all. The
    candidate '' stands for every word."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        having, words = Counter(), Counter()
        for batch in batches:
            for text in batch["text"]:
                own: Counter = Counter()
                for word, n in _word_counts(text).items():
                    for c in _candidates(word):
                        if known is None or c in known:
                            own[c] += n
                    own[""] += n
                having.update(own.keys())
                words.update(own)
            if len(words) > CACHE_ENTRIES:
                yield pd.DataFrame({"candidate": list(words), "texts": [having[c] for c in words], "words": words.values()})
                having, words = Counter(), Counter()
        yield pd.DataFrame({"candidate": list(words), "texts": [having[c] for c in words],
                            "words": list(words.values())}).astype({"candidate": object})

    return texts.mapInPandas(counted, "candidate string, texts long, words long") \
        .groupBy("candidate").agg(F.sum("texts").alias("texts"), F.sum("words").alias("words"))


def find_voters(toxic: DataFrame, clean: DataFrame) -> dict[str, float]:
    """Words and beginnings that mark toxic texts, with the logarithm of how many times as
    frequent they are there. Both frames have one column, ``text``."""
    n_toxic, n_clean = toxic.count(), clean.count()
    if not n_toxic or not n_clean:
        return {}
    frequent = _candidate_counts(toxic, None).where(F.col("texts") >= 3) \
        .orderBy(F.desc("texts"), "candidate").limit(100 * VOTERS).collect()
    inside = {row.candidate: row for row in frequent}
    outside = {row.candidate: row for row in _candidate_counts(clean, frozenset(inside)).collect()}
    if "" not in inside or "" not in outside:
        return {}
    found = []
    for candidate, row in inside.items():
        other = outside.get(candidate)
        here, there = row.words / inside[""].words, ((other.words if other else 0) + 0.5) / outside[""].words
        spread = math.log((row.texts / n_toxic) / (((other.texts if other else 0) + 0.5) / n_clean))
        if candidate and here > LEAST_RATIO * there and row.texts * spread > LEAST_EVIDENCE:
            found.append((row.texts * spread, candidate, math.log(here / there)))
    voters: dict[str, float] = {}
    for _, candidate, ratio in sorted(found, key=lambda v: (-v[0], len(v[1]), v[1])):
        covered = any(candidate[:n] in voters for n in BEGINNINGS) or any(v.startswith(candidate) for v in voters)
        if len(voters) < VOTERS and not covered:
            voters[candidate] = ratio
    return voters


class Lexicon(dict):
    """The voter of each word, or None; words are looked up once and then remembered."""

    def __init__(self, voters: dict[str, float]):
        super().__init__()
        self.voters = voters

    def __missing__(self, word: str) -> str | None:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        voter = self[word] = next((c for c in _candidates(word) if c in self.voters), None)
        return voter

    def hits(self, text: str | None) -> tuple[int, Counter]:
        """The number of words in ``text``, and how often each marked word occurs."""
        n, found = 0, Counter()
        for part in slices(text or ""):
            words = _WORDS.findall(part.lower())
            n += len(words)
            found.update([w for w in words if self[w] is not None])
        return n, found

    def signals(self, n: int, found: Counter) -> list[float]:
        """What the classifier weighs: density and variety of marked words, how telling they are, and length."""
        telling = [self.voters[self[w]] for w in found]
        return [1.0, math.log1p(1000 * sum(found.values()) / max(n, 1)), math.log1p(len(found)),
                math.log1p(1000 * len(found) / max(n, 1)), max(telling, default=0.0),
                sum(telling) / max(len(telling), 1), math.log1p(n) / 5]

    def votes(self, n: int, found: Counter) -> dict[str, int]:
        """1 for toxic, -1 for clean, absent for no opinion, by voter."""
        by_voter: Counter = Counter()
        for word, times in found.items():
            by_voter[self[word]] += times
        votes = {voter: 1 if times * 1000 >= n else -1 for voter, times in by_voter.items()}
        dense = 1000 * sum(found.values()) / max(n, 1)
        votes[" dense"] = 1 if dense >= 6 else -1
        votes[" varied"] = 1 if len(found) >= 3 else -1 if len(found) < 2 else 0
        votes[" varied and dense"] = 1 if len(found) >= 2 and 1000 * len(found) >= 3 * n or dense >= 12 else -1
        return {voter: vote for voter, vote in votes.items() if vote}


def label_model(votes: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """The probability that each text is toxic, from its row of votes (1, -1 or 0).

    Expectation maximisation alternates between these probabilities and how often each
    voter votes either way on toxic and on clean texts. Voters that agree beyond what the
    texts' classes explain count less, by the sum of their correlations.
    """
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(np.float64)
    balance = votes.clip(0, 1).mean(axis=1) - (votes < 0).mean(axis=1)
    chance = np.where(votes[:, -1] > 0, 0.9, 0.02) if votes.shape[1] else np.full(len(votes), prior)
    chance = np.clip(chance + 0.05 * np.sign(balance), 0.01, 0.99)
    for _ in range(rounds):
        tables = [(np.einsum("n,nvk->vk", p, cast) + 0.1) / (p.sum() + 0.3) for p in (chance, 1 - chance)]
        rest = votes - chance[:, None] * (tables[0] @ [-1, 0, 1]) - (1 - chance[:, None]) * (tables[1] @ [-1, 0, 1])
        scale = np.sqrt((rest ** 2).mean(axis=0)) + 1e-6
        correlation = np.clip(np.abs((rest / scale).T @ (rest / scale)) / len(votes), 0, 1)
        correlation[correlation < 0.1] = 0
        np.fill_diagonal(correlation, 1)
        weight = 1 / correlation.sum(axis=0)
        evidence = np.einsum("nvk,vk,v->n", cast, np.log(tables[0]) - np.log(tables[1]), weight)
        chance = 1 / (1 + np.exp(-np.clip(evidence + math.log(prior / (1 - prior)), -30, 30)))
    return chance


def linear_classifier(signals: np.ndarray, chance: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression on probabilities, by Newton's method."""
    weights = np.zeros(signals.shape[1])
    ridge = np.diag([1e-6, *[0.01] * (signals.shape[1] - 1)]) * len(signals) ** 0.5
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(signals @ weights, -30, 30)))
        slope = signals.T @ (chance - p) - ridge @ weights
        bend = (signals * (p * (1 - p) + 1e-6)[:, None]).T @ signals + ridge
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def _sketch(texts: pd.Series) -> pd.DataFrame:
    """Two minimal shingle hashes, which near copies mostly share."""
    least = []
    for words in word_hashes(texts):
        shingles, _ = weights(words, np.ones(FREQUENCY_GROUPS, np.float32))
        least.append([int(mix(shingles * np.uint64(odd)).min().view(np.int64)) if len(shingles) else 0 for odd in (3, 5)])
    return pd.DataFrame(least, columns=["first", "second"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> tuple[dict, list[float]]:
    """Voters and classifier weights learned from documents labelled 1 (toxic) or 0.

    At most ``SAMPLE_TEXTS`` labels are used, chosen by a hash, and few of each group of copies,
    whose common words would pass for marks; the driver receives candidate words, votes and
    signals, no texts. Where the labels give no word that marks toxic texts, as without toxic or
    without clean ones, nothing speaks against any text: every score is 0.
    """
    checkpoint_root(docs.sparkSession)
    drawn = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label")) \
        .orderBy(F.xxhash64(id_col), "label").limit(SAMPLE_TEXTS)  # few enough to be sent everywhere
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(drawn), id_col)
    sample = texts.repartition(id_col).withColumn("sketch", F.pandas_udf(_sketch, "first long, second long")("text")).select("text", "label", "sketch.*") \
        .dropDuplicates(["label", "first"]).dropDuplicates(["label", "second"]).select("text", "label").checkpoint()
    voters = find_voters(sample.where("label = 1").select("text"), sample.where("label = 0").select("text"))
    if not voters:
        return {}, [-math.inf, 0, 0, 0, 0, 0, 0]
    totals = {row.label: row.n for row in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}

    def voted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(voters)
        for batch in batches:
            hits = [lexicon.hits(text) for text in batch["text"]]
            votes = [lexicon.votes(*h) for h in hits]
            yield pd.DataFrame({"voters": [list(v) for v in votes], "votes": [list(v.values()) for v in votes],
                                "signals": [lexicon.signals(*h) for h in hits]})

    seen = sample.select("text").mapInPandas(voted, "voters array<string>, votes array<int>, signals array<double>").toPandas()
    place = {voter: i for i, voter in enumerate([*voters, " dense", " varied", " varied and dense"])}
    votes = np.zeros((len(seen), len(place)), np.int8)
    for i, (names, values) in enumerate(zip(seen["voters"], seen["votes"])):
        votes[i, [place[v] for v in names]] = values
    chance = label_model(votes, totals[1] / (totals[0] + totals[1]))
    return voters, linear_classifier(np.array(seen["signals"].tolist()), chance).tolist()


def toxicity_score(model: tuple[dict, list[float]], text: str | Column = "text") -> Column:
    """The score of a text between 0 and 1, higher for likelier toxic; NULL and empty texts
    score as texts without marked words."""
    voters, weights = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(voters)
        for texts in batches:
            signals = np.array([lexicon.signals(*lexicon.hits(text)) for text in texts]).reshape(-1, len(weights))
            yield pd.Series(1 / (1 + np.exp(-np.clip(signals @ np.array(weights), -30, 30))))

    return score(F.col(text) if isinstance(text, str) else text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def learned_from(spark: SparkSession, data_dir: str, docs: DataFrame) -> tuple[dict, list[float]]:
    """The model that the labels of all documents outside the held-out quarter give."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()).select("doc_id", "toxic")
    return fit_toxicity(docs, labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, from labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learned_from(spark, data_dir, docs)
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

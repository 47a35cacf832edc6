"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent between 0 (all
sources alike) and 1 (as found). The exponent is bisected to meet a target entropy of the
weights or a limit on how often the text of any source is repeated.

Weights become documents by block permutations: each source is dealt into a fixed number
of blocks by a hash, every pass over it reads the blocks in another order, and the last
pass stops before the block that would exceed the source's budget of tokens. Each copy of
a document has a place between 0 and 1; documents sorted by it keep to the weights
from beginning to end.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillscope.functions.distributed import skew_safe_join

#: Blocks of each source; a power of two, so that multiplying by odd numbers permutes them.
BLOCKS = 1024
MAX_REPEATS = 2.0


def bisect_exponent(too_flat: Callable[[float], bool], steps: int = 40) -> float:
    """The smallest exponent in [0, 1] that is not too flat, if larger ones are not either."""
    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mixing_exponent(totals: DataFrame, max_repeats: float | None, entropy: float | None) -> float:
    """The exponent for sources with ``tokens`` each: the flattest with at most ``max_repeats``
    passes over a source while the largest is read once, or the one whose weights have
    ``entropy`` nats, or the larger if both are given."""
    found = []
    if max_repeats is not None:
        least, most = totals.agg(F.min("tokens"), F.max("tokens")).first()
        ratio = math.log(most / least) if least else 0.0
        found.append(bisect_exponent(lambda a: (1 - a) * ratio > math.log(max(max_repeats, 1.0)) + 1e-12))
    if entropy is not None:
        def nats(a: float) -> float:
            power = F.col("tokens").cast("double") ** F.lit(a)
            whole, logs = totals.agg(F.sum(power), F.sum(power * F.log(power))).first()
            return math.log(whole) - logs / whole if whole else 0.0
        found.append(bisect_exponent(lambda a: nats(a) > entropy + 1e-9))
    return max(found, default=1.0)


def _shuffled(block: Column, source: Column, turn: Column) -> Column:
    """The position of a block in one pass over a source."""
    factor = F.pmod(F.xxhash64(source, turn, F.lit(1)), F.lit(BLOCKS // 2)) * 2 + 1
    return F.pmod(block * factor + F.pmod(F.xxhash64(source, turn, F.lit(2)), F.lit(BLOCKS)), F.lit(BLOCKS))


def mix_sources(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                max_repeats: float | None = MAX_REPEATS, entropy: float | None = None,
                budget: int | None = None) -> DataFrame:
    """The rows of ``docs``, each as often as its source's weight asks, with two more columns:
    ``pass`` (int, from 0) and ``place`` (double, by which to sort).

    Tokens are runs of characters without white space. ``budget`` is the number of tokens to
    return; by default as many as let the largest source be read exactly once and no source
    less. Rows with a NULL source form a source of their own. Sources without any token are
    read once, in full. Columns named ``pass`` or ``place`` are replaced.
    """
    tokens = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long")
    source = F.coalesce(F.col(source_col).cast("string"), F.lit("\0"))
    # Every column a hash can take, so that equal keys with other content part.
    block = F.pmod(F.xxhash64(F.col(text_col), *[F.col(f"`{c}`") for c, t in docs.dtypes if t in ("bigint", "int")]),
                   F.lit(BLOCKS))
    blocks = docs.select(source.alias("_source"), block.alias("_block"), tokens.alias("tokens")) \
        .groupBy("_source", "_block").agg(F.sum("tokens").alias("tokens")).checkpoint()
    totals = blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0").checkpoint()
    exponent = mixing_exponent(totals, max_repeats, entropy)
    power = F.col("tokens").cast("double") ** F.lit(exponent)
    most, whole = totals.agg(F.max(F.col("tokens") / power), F.sum(power)).first()
    scale = budget / whole if budget is not None and whole else most or 1.0
    # How often each source is read; the margin keeps whole passes whole after rounding.
    reads = totals.select("_source", (power * F.lit(scale) / F.col("tokens") + F.lit(1e-9)).alias("_reads"))
    last = F.floor("_reads")
    order = Window.partitionBy("_source").orderBy("position")  # as many rows as there are blocks
    cut = blocks.join(reads, "_source") \
        .withColumn("position", _shuffled(F.col("_block"), F.col("_source"), last)) \
        .withColumn("_sum", F.sum("tokens").over(order)) \
        .withColumn("_all", F.sum("tokens").over(Window.partitionBy("_source"))) \
        .groupBy("_source", "_reads") \
        .agg(F.coalesce(F.min(F.when(F.col("_sum") > (F.col("_reads") - last) * F.col("_all"), F.col("position"))),
                        F.lit(BLOCKS)).alias("_cut"))
    marked = docs.drop("pass", "place").withColumn("_source", source).withColumn("_block", block)
    planned = skew_safe_join(marked, cut, ["_source"], "left", spread_by=["_block"]) \
        .fillna({"_reads": 1.0, "_cut": 0})
    in_last = _shuffled(F.col("_block"), F.col("_source"), last) < F.col("_cut")
    copies = (last + in_last.cast("long")).cast("int")
    kept = planned.withColumn("_copies", copies).where("_copies > 0") \
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    within = F.pmod(F.xxhash64(F.col(text_col), "pass", "_block"), F.lit(1 << 20)) / float(1 << 20)
    position = _shuffled(F.col("_block"), F.col("_source"), F.col("pass").cast("long"))
    return kept.withColumn("place", F.least(F.lit(1.0), (F.col("pass") + (position + within) / BLOCKS) / F.col("_reads"))) \
        .select(*[c for c in docs.columns if c not in ("pass", "place")], "pass", "place")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents to train on, by source weights: each copy's pass and place."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "pass", "place")

"""Near-duplicate texts by consistent weighted sampling.

Texts are weighted sets of five-word shingles (``weighted_shingles``). Consistent
samples of them, grouped into bands, bring together texts that may be alike; a pair is
linked only if the weighted Jaccard similarity of the two whole texts reaches the
threshold. Linked texts, and all that are linked to them in turn, form one class.

Equal texts are one text here: they share a digest, are compared once and cost no pairs.
All other texts that share a band's bucket are compared with one another, each two of them
once, in the first bucket they share. A large bucket is dealt into parts, and each two parts
are compared by a task of their own, which sums what all their texts share in tables and
returns a row per text, not per pair. So only the work inside a group of similar texts grows
with its square. A pair that shares no bucket is missed: about 2 in 1000 at the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillscope.llm.weighted_shingles import (FREQUENCY_GROUPS, band_keys, frequency_group, numbered, samples,
                                             shared_weight, weights, word_hashes)
from tillscope.session import checkpoint_root

#: Bands and samples in each.
BANDS, ROWS = 12, 4
THRESHOLD = 0.8
#: A part of a bucket has about this many texts and characters at most.
PART_TEXTS, PART_CHARS = 1000, 1 << 24


def text_digest(text: str | Column) -> Column:
    """16 bytes that stand for a text; NULL for NULL and empty texts, which resemble nothing."""
    column = F.col(text) if isinstance(text, str) else text
    return F.when(F.length(column) > 0, F.unhex(F.md5(column)))


def word_rarity(texts: DataFrame) -> np.ndarray:
    """The inverse document frequency of each group of words, over all rows of the one
    column ``text``. Only the groups' counts come to the driver: a fixed number."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(FREQUENCY_GROUPS + 1, np.int64)
        for batch in batches:
            for words in word_hashes(batch["text"]):
                counts[np.unique(frequency_group(words))] += 1
            counts[-1] += len(batch)
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"word_group": found, "n": counts[found]})

    totals = texts.mapInPandas(counted, "word_group int, n long").groupBy("word_group").agg(F.sum("n").alias("n"))
    counts = np.zeros(FREQUENCY_GROUPS + 1)
    for row in totals.collect():
        counts[row.word_group] = row.n
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _buckets(texts: DataFrame, rarity) -> DataFrame:
    """(bucket, node, parts, buckets) of every text that shares a bucket with another one:
    how many parts the bucket is dealt into, and all buckets of the text. Of buckets with the
    same texts one is kept."""

    @F.pandas_udf("array<long>")
    def bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([band_keys(samples(*weights(words, rarity.value), BANDS * ROWS), BANDS)
                             if len(words) else [] for words in word_hashes(batch)], dtype=object)

    entries = texts.select(F.explode(bands("text")).alias("bucket"), "node", F.length("text").alias("chars")).distinct().checkpoint()
    mark = lambda seed: F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"mark_{seed}")
    parts = F.ceil(F.greatest(F.count("*") / PART_TEXTS, F.sum("chars") / PART_CHARS)).cast("int")
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size"), parts.alias("parts"), mark(0), mark(1)) \
        .where("size > 1").groupBy("mark_0", "mark_1").agg(F.min(F.struct("bucket", "parts")).alias("kept")).select("kept.*")
    by_node = Window.partitionBy("node")  # a node has one row per band
    return entries.join(shared, "bucket").select("bucket", "node", "parts", F.collect_list("bucket").over(by_node).alias("buckets"))


def _first_linked(alike: np.ndarray) -> np.ndarray:
    """For each row of a table of links, the first row that it reaches over any of them."""
    first = np.arange(len(alike))
    while True:
        lower = np.minimum(first, np.where(alike, first, len(alike)).min(axis=1))
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _links(members: DataFrame, texts: DataFrame, rarity, threshold: float) -> DataFrame:
    """(node, centre, links): for each two parts of a bucket, the texts with links that no
    earlier bucket has, how many, and one text for all that are linked there."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c] for c in batch)))
        for (bucket, low, high), cell in groupby(rows, key=lambda row: row[:3]):
            part, node, buckets, text = (list(column) for column in list(zip(*cell))[3:])
            n = len(node)
            owner, keys = np.repeat(np.arange(n), [len(b) for b in buckets]), np.concatenate(buckets)
            earlier = keys < bucket
            new = shared_weight(owner[earlier], keys[earlier], np.ones(earlier.sum()), n) == 0
            new &= ~np.eye(n, dtype=bool) if low == high else np.not_equal.outer(part, part)
            needed = new.any(axis=1)
            if not needed.any():
                continue
            sets = [numbered(words, rarity.value) for words in word_hashes([t if x else "" for t, x in zip(text, needed)])]
            owner = np.repeat(np.arange(n), [len(shingles) for shingles, _ in sets])
            shingles, weight = (np.concatenate(x) for x in zip(*sets))
            common = shared_weight(owner, shingles, weight, n)
            whole = np.bincount(owner, weight, n)
            alike = new & (common > 0) & (common >= threshold * (np.add.outer(whole, whole) - common))
            links, first = alike.sum(axis=1), _first_linked(alike)
            yield pd.DataFrame([(node[i], node[first[i]], links[i]) for i in np.flatnonzero(links)],
                               columns=["node", "centre", "links"])

    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    cell = ["bucket", "low", "high"]
    return members.join(texts, "node").withColumn("part", part) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                "part", "node", "buckets", "text") \
        .repartition(*cell).sortWithinPartitions(*cell).mapInPandas(compared, "node binary, centre binary, links long")


def _components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node reaches, found by
    passing smaller labels along links and following labels of labels."""
    both = links.select("node", F.col("centre").alias("other")) \
        .union(links.select(F.col("centre").alias("node"), F.col("node").alias("other"))).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), "component"), "other") \
            .groupBy("node").agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("before"),
                                                 F.least("component", "near").alias("step"))
        after = lower.join(labels.select(F.col("node").alias("step"), F.col("component").alias("jump")), "step") \
            .select("node", "before", F.least("step", "jump").alias("component")).checkpoint()
        labels = after.select("node", "component")
        if after.where("component != before").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: its id, ``digest`` of its text, ``class_id`` (the smallest
    id of its class), ``n_links`` (verified links of its text to other texts) and
    ``class_digest`` (the text of that smallest id).

    NULL and empty texts are classes of their own, also among themselves. Texts without
    any word are alike only if equal. NULL ids count as larger than any other.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_digest(text_col).alias("node"))
    rarity = spark.sparkContext.broadcast(word_rarity(rows.select("text")))
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("id").alias("first")).checkpoint()
    members = _buckets(rows.where("node is not null").select("text", "node"), rarity).checkpoint()
    wanted = members.select("node").distinct().join(nodes, "node")
    # The id beside the digest spreads the rows of a text with very many copies.
    texts = rows.alias("r").join(wanted.alias("w"), (F.col("r.node") == F.col("w.node"))
                                 & F.col("r.id").eqNullSafe(F.col("w.first"))) \
        .select("r.node", "r.text").dropDuplicates(["node"]).checkpoint()
    links = _links(members, texts, rarity, threshold).checkpoint()
    linked = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    components = _components(links.where("node != centre")).join(linked, "node")
    placed = nodes.join(components, "node", "left") \
        .select("node", "first", F.coalesce("component", "node").alias("component"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"))
    order = F.struct(F.col("first").isNull(), F.col("first").alias("first"), F.col("node").alias("node"))
    heads = placed.groupBy("component").agg(F.min(order).alias("head")) \
        .select("component", F.col("head.first").alias("class_id"), F.col("head.node").alias("class_digest"))
    classes = placed.join(heads, "component").select("node", "class_id", "class_digest", "n_links")
    return rows.select("id", "node").join(classes, "node", "left").select(
        F.col("id").alias(id_col), F.col("node").alias("digest"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "class_digest")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each class is kept: the one with
    the smallest id. Rows with NULL or empty text all stay."""
    classes = near_duplicate_classes(docs, id_col, text_col, threshold)
    kept = classes.where("digest = class_digest") \
        .select(F.col("digest").alias("_digest"), F.col("class_id").alias("_kept")).distinct()
    marked = docs.withColumn("_digest", text_digest(text_col))
    chosen = marked.join(kept, (marked["_digest"] == kept["_digest"]) & marked[id_col].eqNullSafe(kept["_kept"])) \
        .drop(kept["_digest"]).dropDuplicates(["_digest"]).select(docs.columns)
    return chosen.union(marked.where("_digest is null").select(docs.columns))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and its text's links to other texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_classes(docs).select("doc_id", "class_id", "n_links")

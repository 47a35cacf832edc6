"""Hard negatives: for an anchor and a positive of its own label, vectors of other labels
whose inner products with the anchor come close to the positive's.

The anchors of a block are joined into a minimum spanning tree. Scores at a parent anchor
bound those at its child: they differ by at most the length of the edge times the length of
the scored vector. Only vectors whose bounds reach into the window that is asked for are
scored again; the others hand wider bounds on. So anchors that lie close together share
most of the work, and the results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Rows of one block: of anchors, of vectors, and of vectors whose bounds are held at once.
ANCHOR_ROWS, VECTOR_ROWS, SLICE_ROWS = 2048, 1 << 15, 512
#: Where more of the pairs than this are open, all are scored by one product of matrices.
DENSE = 0.1


class Level(NamedTuple):
    """Anchors of the same depth, their parents, and the lengths of the edges between them."""
    members: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def spanning_tree(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The minimum spanning tree of ``anchors``: for each its parent, the length of the edge to it,
    and its depth. The first one is the root and its own parent."""
    parents, depth = np.zeros(len(anchors), np.int64), np.zeros(len(anchors), np.int64)
    edges = np.linalg.norm(anchors - anchors[0], axis=1)
    outside = edges.copy()
    outside[0] = np.inf
    for _ in range(len(anchors) - 1):
        new = int(np.argmin(outside))
        depth[new] = depth[parents[new]] + 1
        outside[new] = np.inf
        gaps = np.linalg.norm(anchors - anchors[new], axis=1)
        closer = (gaps < outside) & np.isfinite(outside)
        parents[closer], edges[closer], outside[closer] = new, gaps[closer], gaps[closer]
    return parents, edges, depth


def levels(parents: np.ndarray, edges: np.ndarray, depth: np.ndarray) -> list[Level]:
    """The tree level by level, from the children of the root on."""
    return [Level(members, parents[members], edges[members]) for level in range(1, int(depth.max(initial=0)) + 1)
            for members in [np.flatnonzero(depth == level)]]


def scores_within(anchors: np.ndarray, tree: list[Level], vectors: np.ndarray, wanted: np.ndarray,
                  low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Inner products (anchor, vector), exact for every ``wanted`` pair whose product lies from
    ``low`` to ``high`` of its anchor; others may be NaN."""
    lengths = np.linalg.norm(vectors, axis=1)
    found = np.full(wanted.shape, np.nan)
    lower, upper = np.empty(wanted.shape), np.empty(wanted.shape)
    lower[0] = upper[0] = found[0] = vectors @ anchors[0]
    for members, parents, edges in tree:
        reach = edges[:, None] * lengths * (1 + 1e-9) + 1e-6
        bottom, top = lower[parents] - reach, upper[parents] + reach
        open_pairs = wanted[members] & (top >= low[members, None]) & (bottom <= high[members, None])
        if open_pairs.mean() > DENSE:
            bottom = top = found[members] = anchors[members] @ vectors.T
        else:
            i, j = np.nonzero(open_pairs)
            exact = np.einsum("ij,ij->i", anchors[members[i]], vectors[j])
            found[members[i], j] = bottom[i, j] = top[i, j] = exact
        lower[members], upper[members] = bottom, top
    return found


def first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, highest first, ties by id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


class Block:
    """Vectors with ids and labels, as they come in a group of rows."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = np.stack(rows["vector"]).astype(np.float64)


class Anchors(Block):
    """A block of anchors with their tree."""

    def __init__(self, rows: pd.DataFrame):
        super().__init__(rows := rows.sort_values("place"))
        self.tree = levels(*(rows[c].to_numpy() for c in ("parent", "edge", "depth")))
        self.rows = rows

    @staticmethod
    def with_tree(rows: pd.DataFrame) -> pd.DataFrame:
        parents, edges, depth = spanning_tree(np.stack(rows["vector"]))
        return rows.assign(place=np.arange(len(rows)), parent=parents, edge=edges, depth=depth)


def nearest_of_label(anchors: Anchors, rows: Block, k: int) -> Iterator[tuple]:
    """(anchor, positive, score): the ``k`` best other rows of each anchor's own label."""
    best_ids, best = [np.zeros(0, np.int64)] * len(anchors.ids), [np.zeros(0)] * len(anchors.ids)
    low, high = np.full(len(anchors.ids), -np.inf), np.full(len(anchors.ids), np.inf)
    for start in range(0, len(rows.ids), SLICE_ROWS):
        part = slice(start, start + SLICE_ROWS)
        wanted = (anchors.labels[:, None] == rows.labels[part]) & (anchors.ids[:, None] != rows.ids[part])
        found = scores_within(anchors.vectors, anchors.tree, rows.vectors[part], wanted, low, high)
        open_pairs = wanted & (found >= low[:, None])
        for i in np.flatnonzero(open_pairs.any(axis=1)):
            j = np.flatnonzero(open_pairs[i])
            ids, scores = np.concatenate([best_ids[i], rows.ids[part][j]]), np.concatenate([best[i], found[i, j]])
            kept = first(scores, ids, k)
            best_ids[i], best[i] = ids[kept], scores[kept]
            if len(kept) == k:
                low[i] = best[i][-1]
    for anchor, ids, scores in zip(anchors.ids, best_ids, best):
        for other, score in zip(ids, scores):
            yield anchor, other, score


def below_positives(anchors: Anchors, positives: list[tuple[np.ndarray, np.ndarray]], rows: Block, k: int,
                    share: tuple[int, int]) -> Iterator[tuple]:
    """(anchor, positive, positive's score, negative, score): for each positive the ``k`` best rows
    of other labels whose scores lie within ``share`` percent of the positive's score."""
    scored = [scores for _, scores in positives]
    bars = [scores * share[0] / 100 for scores in scored]  # below these, nothing is wanted any more
    low = np.array([min(bar, default=np.inf) for bar in bars]) - 1e-6
    high = np.array([max(scores * share[1] / 100, default=-np.inf) for scores in scored]) + 1e-6
    best = [[(np.zeros(0, np.int64), np.zeros(0))] * len(scores) for scores in scored]
    for start in range(0, len(rows.ids), SLICE_ROWS):
        part = slice(start, start + SLICE_ROWS)
        wanted = anchors.labels[:, None] != rows.labels[part]
        found = scores_within(anchors.vectors, anchors.tree, rows.vectors[part], wanted, low, high)
        open_pairs = wanted & (found >= low[:, None]) & (found <= high[:, None])
        for i in np.flatnonzero(open_pairs.any(axis=1)):
            near = np.flatnonzero(open_pairs[i])
            near_ids, near_scores = rows.ids[part][near], found[i, near]
            for p, positive in enumerate(scored[i]):
                inside = (100 * near_scores >= share[0] * positive) & (100 * near_scores <= share[1] * positive)
                ids = np.concatenate([best[i][p][0], near_ids[inside]])
                scores = np.concatenate([best[i][p][1], near_scores[inside]])
                kept = first(scores, ids, k)
                best[i][p] = ids[kept], scores[kept]
                if len(kept) == k:
                    bars[i][p] = scores[kept[-1]]
            low[i] = bars[i].min() - 1e-6
    for anchor, (names, scores), lists in zip(anchors.ids, positives, best):
        for positive, score, found_for in zip(names, scores, lists):
            for other, other_score in zip(*found_for):
                yield anchor, positive, score, other, other_score


def _each(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        share: tuple[int, int] = (30, 90), scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), all long but the
    int ``rank``.

    An anchor, a row where ``is_anchor`` holds, has as positives the ``positives`` other rows of
    its label with the highest scores. For each of them, the ``negatives`` best rows of other
    labels are returned whose scores lie from ``share[0]`` to ``share[1]`` percent of the
    positive's. Ties go to smaller ids. Components are multiplied by ``scale`` and rounded down,
    so that scores are whole numbers (exact below 2**53) and the same on every machine.

    Rows without id or label, and vectors that are NULL, not finite or not of the most frequent
    dimension, take no part. Ids are unique. An anchor without a positive, or a positive without
    a negative in its window (always so where its score is below 0), has no rows.

    All vectors meet all anchors, in blocks dealt out by a hash of the ids.
    """
    spark = rows.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                         F.transform(vector, lambda x: F.floor(x * scale).cast("double")).alias("vector"),
                         F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")) \
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    sizes = usable.groupBy(F.size("vector").alias("dimension")) \
        .agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors")) \
        .where("dimension > 0").orderBy(F.desc("n"), "dimension").head(1)
    dimension, count, anchor_count = sizes[0] if sizes else (0, 0, 0)
    usable = usable.where(F.size("vector") == dimension)

    blocks = max(-(-count // VECTOR_ROWS), min(spark.sparkContext.defaultParallelism, -(-count // SLICE_ROWS)), 1)
    parts = max(-(-anchor_count // ANCHOR_ROWS), 1)
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    dealt = usable.drop("is_anchor").withColumn("block", deal(blocks)).withColumn("part", _each(parts)).groupBy("block", "part")
    anchors = usable.where("is_anchor").drop("is_anchor").withColumn("part", deal(parts)).groupBy("part").applyInPandas(
        Anchors.with_tree, "id long, label string, vector array<double>, part int, place long, parent long, edge double, depth long")
    # Columns take new names of their own: both sides of the groups below come from the same rows.
    spread = lambda df: df.select(*(F.col(c).alias(c) for c in df.columns), _each(blocks).alias("block")).groupBy("block", "part")

    def table(search: Callable[[Anchors, Block], Iterator[tuple]], columns: list[str]):
        def searched(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
            found = search(Anchors(some), Block(others)) if len(some) and len(others) else []
            return pd.DataFrame(found, columns=columns).astype("int64")
        return searched

    def near(some: Anchors, others: Block) -> Iterator[tuple]:
        return nearest_of_label(some, others, positives)

    def below(some: Anchors, others: Block) -> Iterator[tuple]:
        known = [[] if found is None else found for found in some.rows["positives"]]  # an anchor may have none
        known = [(np.array([p["id"] for p in ps], np.int64), np.array([p["score"] for p in ps], np.float64)) for ps in known]
        return below_positives(some, known, others, negatives, share)

    ranked = lambda df, score, other, *keys: df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other)))
    names = ["anchor_id", "positive_id", "positive_score"]
    found = spread(anchors).cogroup(dealt).applyInPandas(table(near, names), "anchor_id long, positive_id long, positive_score long")
    chosen = ranked(found, "positive_score", "positive_id", "anchor_id").where(F.col("rank") <= positives) \
        .groupBy(F.col("anchor_id").alias("id")) \
        .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    names += ["negative_id", "negative_score"]
    mined = spread(anchors.join(chosen, "id", "left")).cogroup(dealt) \
        .applyInPandas(table(below, names), ", ".join(f"{name} long" for name in names))
    return ranked(mined, "negative_score", "negative_id", "anchor_id", "positive_id").where(F.col("rank") <= negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

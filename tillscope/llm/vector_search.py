"""Nearest vectors by inner product, from randomly rotated one-bit codes.

Each vector, relative to the mean of all, is turned by a random rotation and kept as the
signs of its components, packed into bits, with a few correction scalars. Signs give an
estimate of an inner product, and the scalars a bound on its error. Only vectors whose upper
bound reaches the lower bound of the k-th best are compared exactly.

Every vector is compared with every query: both are dealt into blocks of bounded size, and
each pair of blocks is one small task whose best k per query go on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

VECTOR_ROWS, QUERY_ROWS = 8192, 2048
#: Width of the error bounds, in standard deviations of the estimate.
CONFIDENCE = 2.5
CODES = "id long, vector array<double>, code binary, size double, agreement double, offset double"


@lru_cache(maxsize=2)
def rotation(dimension: int) -> np.ndarray:
    """The same random rotation everywhere."""
    turned, corner = np.linalg.qr(np.random.Generator(np.random.PCG64(7)).normal(size=(dimension, dimension)))
    return turned * np.sign(np.diag(corner))


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs; the distance from the centre; how well the signs agree with the rotated
    direction; and the inner product of the vector's part beside the centre with the centre."""
    rest = vectors - centre
    size = np.linalg.norm(rest, axis=1)
    turned = rest @ rotation(len(centre)).T / np.maximum(size, 1e-300)[:, None]
    agreement = np.abs(turned).sum(axis=1) / np.sqrt(len(centre))
    return np.packbits(turned > 0, axis=1), size, np.where(size > 0, agreement, 1.0), rest @ centre


def estimate(codes: np.ndarray, size: np.ndarray, agreement: np.ndarray, offset: np.ndarray, queries: np.ndarray,
             centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (vector, query), and bounds on their errors."""
    dimension = len(centre)
    signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
    rest = queries - centre
    turned = (rest @ rotation(dimension).T / np.sqrt(dimension)).astype(np.float32)
    middle = (signs @ turned.T) * (size / agreement)[:, None] + offset[:, None] + queries @ centre
    spread = size * np.sqrt(np.maximum(1 - agreement ** 2, 0)) / agreement / np.sqrt(max(dimension - 1, 1))
    return middle, CONFIDENCE * spread[:, None] * np.linalg.norm(rest, axis=1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search_block(block: pd.DataFrame, queries: pd.DataFrame, centre: np.ndarray, k: int) -> Iterator[tuple]:
    """(query, vector, exact score) of the best ``k`` in one block for each query."""
    ids, vectors = block["id"].to_numpy(), np.stack(block["vector"])
    codes = np.frombuffer(b"".join(block["code"]), np.uint8).reshape(len(block), -1)
    scalars = [block[c].to_numpy() for c in ("size", "agreement", "offset")]
    names, wanted = queries["id"].to_numpy(), np.stack(queries["vector"])
    for start in range(0, len(names), 128):
        part = wanted[start:start + 128]
        middle, error = estimate(codes, *scalars, part, centre)
        lower, upper = middle - error, middle + error
        lower[ids[:, None] == names[start:start + 128]] = -np.inf
        bar = np.partition(lower, -k, axis=0)[-k] if len(ids) > k else np.full(len(part), -np.inf)
        for i, query in enumerate(part):
            near = np.flatnonzero((upper[:, i] >= bar[i]) & (ids != names[start + i]))
            scores = (vectors[near] * query).sum(axis=1)  # summed alike for every row, so that ties stay ties
            for j in _best(ids[near], scores, k):
                yield names[start + i], ids[near[j]], scores[j]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, <id_col>, score): for each query the ``k`` vectors with the largest inner
    products, found among all ``vectors`` but those with the query's own id; ties go to smaller ids.

    Rows without an id, and vectors that are NULL, zero, not finite or not of the most
    frequent dimension, take no part. Both frames need ``id_col`` and ``vector_col``.
    """
    named = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")) \
        .where(F.col("id").isNotNull() & usable(F.col("vector")))
    base, asked = named(vectors), named(queries)
    sizes = base.groupBy(F.size("vector").alias("dimension")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "dimension").head(1)
    if not sizes:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    dimension, n = sizes[0].dimension, sizes[0].n
    base, asked = (df.where(F.size("vector") == dimension) for df in (base, asked))
    means = base.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("x")).orderBy("i").collect()
    centre = np.array([row.x for row in means])

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                codes, size, agreement, offset = encode(np.stack(batch["vector"]), centre)
                yield batch.assign(code=[c.tobytes() for c in codes], size=size, agreement=agreement, offset=offset)

    def searched(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = search_block(block, wanted, centre, k) if len(block) and len(wanted) else []
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": "float64"})

    asked = asked.dropDuplicates(["id"])
    blocks, parts = -(-n // VECTOR_ROWS), max(1, -(-asked.count() // QUERY_ROWS))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    deal = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    index = base.mapInPandas(coded, CODES).withColumn("block", deal(blocks)).withColumn("part", each(parts))
    wanted = asked.withColumn("part", deal(parts)).withColumn("block", each(blocks))
    found = index.groupBy("block", "part").cogroup(wanted.groupBy("block", "part")) \
        .applyInPandas(searched, "query_id long, id long, score double")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")  # at most k rows from each block
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest embeddings of every 20th one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0))
